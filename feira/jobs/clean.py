"""Write cleaned tables and report the number of duplicate and invalid rows removed."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feira.concurrency import map_parallel
from feira.operators.dedupe import deduplicate_with_counts
from feira.plans.cleaning import (
    CLEANING_RULES,
    select_source_columns,
    normalise_columns,
)
from feira.reporting import observe_sums, create_report_df
from feira.sources.files import require_distinct_paths
from feira.sources.lake import Lake
from feira.sources.schemas import EXPORTS
from feira.sources.tables import DataFolder, Tables

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "table_name string, rows_in bigint, duplicates_removed bigint, invalid_removed bigint,"
    " rows_out bigint"
)


class Cleaned(NamedTuple):
    table_name: str
    rows_in: int
    duplicates_removed: int
    invalid_removed: int
    rows_out: int


def store_cleaned(tables: Tables, lake: Lake, table: str) -> Cleaned:
    """Clean and write one table, collecting row counts during the write to avoid a second scan."""
    rules = CLEANING_RULES[table]
    df = normalise_columns(select_source_columns(tables, table), table)
    if rules.first_row_only:
        df = deduplicate_with_counts(df, EXPORTS[table].primary_key)
    else:
        df = df.withColumn("_copies", F.lit(1))
    observation = Observation()
    df = observe_sums(
        df, observation, read="_copies", distinct="1", valid=f"int({rules.valid})"
    )
    lake.replace(table, df.filter(rules.valid).drop("_copies"))

    n_read, n_distinct, n_valid = (
        observation.get[metric] for metric in ("read", "distinct", "valid")
    )
    stats = Cleaned(table, n_read, n_read - n_distinct, n_distinct - n_valid, n_valid)
    log.info(
        "Cleaned %s: %d rows in, %d repeats and %d invalid rows removed, %d left.",
        *stats,
    )
    return stats


def clean_all_tables(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Clean and write the seven business tables, and report rows removed per table and rule."""
    require_distinct_paths(spark, data_dir, target_dir)
    tables = DataFolder(spark, data_dir)
    lake = Lake(spark, target_dir)
    results = list(
        map_parallel(
            spark, CLEANING_RULES, partial(store_cleaned, tables, lake)
        ).values()
    )
    log.info("%d cleaned rows in all.", sum(result.rows_out for result in results))
    return create_report_df(spark, results, REPORT_SCHEMA)


def clean_customers(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Keep each account's first row if it has a zip prefix, and normalize city and state.

    Writes the table and logs the number of duplicates removed.
    """
    require_distinct_paths(spark, data_dir, target_dir)
    lake = Lake(spark, target_dir)
    store_cleaned(DataFolder(spark, data_dir), lake, "customers")
    return lake["customers"].drop("line_no")
