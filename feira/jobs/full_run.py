"""Run the full four-phase ETL pipeline, from the nine CSV exports to a loaded warehouse.

Each phase writes to its own directory under the target and reads only the previous phase's output::

    extract -> sources/    stage -> staging/    transform -> star/    load -> warehouse/
"""

import logging
import time
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from feira.concurrency import map_parallel, run_parallel
from feira.functions import alias_columns
from feira.functions.numbers import to_money, to_money_or_zero
from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.extract import extract_tables
from feira.jobs.load import load
from feira.jobs.stage import stage_all
from feira.jobs.transform import transform
from feira.operators.stacking import union_with_labels
from feira.plans.order_fact import ORDER_STAR
from feira.quality.inventory import list_tables_by_size
from feira.reporting import create_report_df
from feira.sources import files, scratch
from feira.sources.lake import Lake
from feira.sources.schemas import EXPORTS
from feira.sources.tables import Tables
from feira.sources.warehouse import SourceFolder, Warehouse

log = logging.getLogger(__name__)

OPTIONAL_PHASES = ("stage", "transform", "load")
REPORT_SCHEMA = (
    "phase string, table_name string, row_count bigint, revenue decimal(18,2)"
)


def get_phases_to_run(skip: Collection[str]) -> list[str]:
    """Return the phases before the first skipped one, warning about those left without input."""
    if unknown_phases := set(skip) - set(OPTIONAL_PHASES):
        raise ValueError(f"There is no switch for {', '.join(sorted(unknown_phases))}.")
    phases, previous = ["extract"], "extract"
    for phase in OPTIONAL_PHASES:
        if phase not in skip and previous in phases:
            phases.append(phase)
        elif phase not in skip:
            log.warning(
                "Skipping the %s phase, because the %s phase is off.", phase, previous
            )
        previous = phase
    return phases


def etl_full_run(
    spark: SparkSession,
    csv_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    database: str | None = None,
    skip: Collection[str] = (),
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the phases not disabled by ``skip`` and report the row count of each table written.

    The run stops at the first failure. Each phase overwrites its previous output, so rerun the job
    to recover. ``file_names`` maps exports to files that cannot be inferred from the export name.
    """
    start_time = time.monotonic()
    phases = get_phases_to_run(skip)
    root = target_dir or scratch.new_folder(spark, "etl")
    sources = SourceFolder(spark, files.join(root, "sources"))
    staging, star = (
        Lake(spark, files.join(root, name)) for name in ("staging", "star")
    )

    extracted = extract_tables(csv_dir, sources, run_time, file_names)
    report_rows = [
        ("extract", table.table_name, table.rows_loaded, None) for table in extracted
    ]
    if "stage" in phases:
        staged = stage_all(sources, staging)
        report_rows += [
            ("stage", table.table_name, table.row_count, None) for table in staged
        ]
    if "transform" in phases:
        transform(staging, star)

    def load_star() -> list[Row]:
        warehouse = Warehouse(spark, files.join(root, "warehouse"), database)
        load(star, warehouse, run_time)
        return _collect_star_totals(warehouse)

    tasks = {"transform": partial(_collect_star_totals, star), "load": load_star}
    totals = run_parallel(
        spark, {phase: task for phase, task in tasks.items() if phase in phases}
    )
    report_rows += [(phase, *row) for phase, rows in totals.items() for row in rows]

    log.info("Ran %s in %.1f s.", ", ".join(phases), time.monotonic() - start_time)
    return create_report_df(spark, report_rows, REPORT_SCHEMA)


def reset_sources(spark: SparkSession, target_dir: str) -> DataFrame:
    """Truncate and list the nine source tables in a full run's target, preserving their schemas."""
    sources = SourceFolder(spark, files.join(target_dir, "sources"))
    map_parallel(spark, EXPORTS, sources.truncate)
    return list_tables_by_size(sources)


def _collect_star_totals(star: Tables) -> list[Row]:
    """Collect the name and row count of the five order star tables, plus the fact's revenue."""

    def compute_totals(table: str) -> DataFrame:
        is_fact = table == "fct_orders"
        revenue = (
            to_money_or_zero("sum(order_total_value)") if is_fact else to_money("NULL")
        )
        return star[table].agg(*alias_columns(row_count="count(*)", revenue=revenue))

    return union_with_labels(
        {table: compute_totals(table) for table in ORDER_STAR}, "table_name"
    ).collect()
