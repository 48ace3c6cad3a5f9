"""Extract phase: load the nine CSV exports into typed source tables."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feira.concurrency import run_parallel_settled
from feira.jobs import DEFAULT_RUN_TIME, validate_row_count
from feira.operators.dedupe import deduplicate_with_counts
from feira.operators.merge import with_created_at
from feira.operators.sieve import should_use_bloom_filter, split_duplicate_candidates
from feira.plans.cleaning import with_types
from feira.reporting import observe_sums, create_report_df
from feira.sources.csv_files import read_csv
from feira.sources.export_files import find_export_paths
from feira.sources.schemas import EXPORTS
from feira.sources.scratch import materialize, temporary_copies
from feira.sources.stored_table import Snapshot
from feira.sources.warehouse import SourceFolder

log = logging.getLogger(__name__)

# These tables keep only the first row per id. The rest load in full and are cleaned later.
DEDUPLICATED_TABLES = ("customers", "order_reviews")

PARENT_TABLES = {name: export.parents for name, export in EXPORTS.items()}
TABLE_LOAD_ORDER = tuple(TopologicalSorter(PARENT_TABLES).static_order())

REPORT_SCHEMA = (
    "table_name string, rows_read bigint, duplicates_removed bigint, rows_loaded bigint,"
    " invalid_times bigint"
)


class ExtractResult(NamedTuple):
    table_name: str
    rows_read: int
    duplicates_removed: int
    rows_loaded: int
    invalid_times: int


def build_source_table(raw_df: DataFrame, table: str, run_time: datetime) -> DataFrame:
    """Build a source table from a Parquet export, with the same result as loading it from CSV."""
    df = _parse_export_rows(raw_df.replace("", None), table).drop(
        "_copies", "_invalid_times"
    )
    return with_created_at(df, run_time)


def extract_tables(
    csv_dir: str,
    sources: SourceFolder,
    run_time: datetime,
    file_names: Mapping[str, str] | None,
    tables: Sequence[str] = TABLE_LOAD_ORDER,
) -> list[ExtractResult]:
    """Atomically overwrite each source table with its export.

    The files are parsed once, in parallel. The tables are then committed sequentially, stopping at
    the first failure.
    """

    def prepare_snapshot(table: str) -> tuple[Snapshot, ExtractResult]:
        paths = find_export_paths(sources.spark, csv_dir, table, file_names)
        raw_df = read_csv(sources.spark, paths, EXPORTS[table].schema)
        if table in DEDUPLICATED_TABLES and should_use_bloom_filter(raw_df):
            # Bloom filter deduplication takes three scans, so materialize to avoid reparsing CSV.
            raw_df = materialize(raw_df, table)
        typed_df = _parse_export_rows(raw_df, table)
        observation = Observation()
        observed_df = observe_sums(
            typed_df, observation, read="_copies", kept="1", invalid="_invalid_times"
        )
        output_df = with_created_at(
            observed_df.drop("_copies", "_invalid_times"), run_time
        )
        snapshot = sources.table(table).prepare(output_df)

        n_read = observation.get["read"]
        n_loaded = sources.table(table).snapshot(snapshot).count()
        validate_row_count(table, observation.get["kept"], n_loaded)
        return snapshot, ExtractResult(
            table, n_read, n_read - n_loaded, n_loaded, observation.get["invalid"]
        )

    with temporary_copies():
        futures = run_parallel_settled(
            sources.spark, {table: partial(prepare_snapshot, table) for table in tables}
        )
    for table in tables:
        snapshot, (_, _, n_duplicates, n_loaded, _) = futures[table].result()
        sources.table(table).commit(snapshot)
        log.info(
            "Loaded %d rows into %s and removed %d repeats.",
            n_loaded,
            table,
            n_duplicates,
        )
    return [future.result()[1] for future in futures.values()]


def ingest_csv_sources(
    spark: SparkSession,
    csv_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the nine exports and report the rows read, removed and loaded per table.

    ``invalid_times`` counts timestamps in loaded rows that failed to parse and were set to null.
    ``file_names`` specifies the file or glob for any table that cannot be discovered by name.
    """
    results = extract_tables(
        csv_dir, SourceFolder(spark, target_dir), run_time, file_names
    )
    log.info(
        "Loaded %d source rows in all.", sum(result.rows_loaded for result in results)
    )
    return create_report_df(spark, results, REPORT_SCHEMA)


def ingest_csv(
    spark: SparkSession,
    csv_dir: str,
    table: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load one export and return the stored table."""
    sources = SourceFolder(spark, target_dir)
    extract_tables(csv_dir, sources, run_time, file_names, [table])
    return sources[table]


def _parse_export_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Cast rows and deduplicate if required, adding ``_copies`` and ``_invalid_times`` counts."""
    spec = EXPORTS[table]
    timestamp_count_sql = (
        " + ".join(f"int({column} IS NOT NULL)" for column in spec.times) or "0"
    )
    typed_df = (
        raw_df.withColumn("_invalid_times", F.expr(timestamp_count_sql))
        .transform(with_types, table)
        .withColumn(
            "_invalid_times", F.expr(f"_invalid_times - ({timestamp_count_sql})")
        )
    )
    if table not in DEDUPLICATED_TABLES:
        return typed_df.withColumn("_copies", F.lit(1))
    if not should_use_bloom_filter(raw_df):
        return deduplicate_with_counts(typed_df, spec.primary_key)
    unique_df, candidates_df = split_duplicate_candidates(typed_df, spec.primary_key)
    deduplicated_df = deduplicate_with_counts(candidates_df, spec.primary_key)
    return unique_df.withColumn("_copies", F.lit(1)).unionByName(deduplicated_df)
