"""Nightly run: propagate pending order updates to both facts, their summaries and all views."""

from collections import ChainMap
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from feira.concurrency import map_parallel, run_parallel
from feira.functions import alias_columns
from feira.functions.numbers import to_money, to_money_or_zero
from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.daily_load import (
    JOB_NAME,
    ORDERS_TABLE,
    merge_orders,
    split_at_watermark,
    initialize_orders,
)
from feira.jobs.increments import (
    read_incremental_sources,
    is_populated,
    insert_missing_members,
    apply_order_updates,
)
from feira.jobs.item_merge import ensure_star_tables, merge_into_facts
from feira.jobs.item_star import SUMMARY_BUILDERS
from feira.jobs.load import invalid_references
from feira.jobs.run_log import RunLog
from feira.jobs.views import ORDER_VIEWS, refresh
from feira.operators.numbering import with_row_numbers
from feira.operators.stacking import union_with_labels
from feira.plans.history import HISTORY_START
from feira.plans.order_fact import ORDER_DIMENSIONS
from feira.quality.references import FACT_FOREIGN_KEYS
from feira.reporting import create_report_df
from feira.sources.scratch import temporary_copies
from feira.sources.tables import Tables
from feira.sources.warehouse import Warehouse

# An orders-only load also advances the run log's watermark, so the facts track their own.
WATERMARK_NAME = "carried_until"

FACT_TABLES = tuple(FACT_FOREIGN_KEYS)
MERGED_TABLES = (
    ORDERS_TABLE,
    *FACT_TABLES,
    *SUMMARY_BUILDERS,
    *ORDER_DIMENSIONS,
    "dim_calendar",
)
REPORTED_TABLES = (ORDERS_TABLE, *FACT_TABLES, *SUMMARY_BUILDERS, *ORDER_VIEWS)
REVENUE_EXPRS = {
    "fct_orders": "order_total_value",
    "fct_order_items": "total_order_value",
    "fct_customer_summary": "total_spent",
}
REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint,"
    " revenue_before decimal(18,2), revenue_after decimal(18,2)"
)


def etl_daily_run(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    database: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Propagate order updates since the last successful daily load through the whole warehouse.

    Merges the orders, both facts and both summaries, validates the facts' foreign keys, refreshes
    the views and publishes everything with fresh statistics. Success is logged only at the end, so
    an interrupted run can be rerun. Missing target tables are first initialized as of the last
    successful run. Returns each table's row count and revenue before and after.
    If the input batch lacks earlier records, ``staging_dir`` must point to the complete dataset.
    """
    tables = read_incremental_sources(spark, data_dir, staging_dir)
    warehouse = Warehouse(spark, target_dir, database)
    run_log = RunLog(warehouse, earlier=tables)
    processed_df, pending_df = split_at_watermark(
        tables["order_updates"], _get_watermark(run_log, warehouse)
    )
    before = {}

    def propagate_updates() -> int:
        _initialize_tables_at_watermark(tables, processed_df, warehouse, run_time)
        before.update(_collect_table_totals(warehouse))
        steps = {
            "orders": partial(merge_orders, pending_df, warehouse, run_time),
            "facts": lambda: merge_into_facts(
                apply_order_updates(pending_df, warehouse), tables, warehouse, run_time
            ),
        }
        n_merged = run_parallel(spark, steps)["orders"]
        map_parallel(spark, MERGED_TABLES, warehouse.publish)
        map_parallel(spark, FACT_TABLES, partial(invalid_references, warehouse))
        refresh(warehouse, warehouse, ORDER_VIEWS)
        map_parallel(spark, (*MERGED_TABLES, *ORDER_VIEWS), warehouse.analyze)
        warehouse.table(WATERMARK_NAME).replace(
            create_report_df(spark, [(run_time,)], "mark timestamp_ntz")
        )
        return n_merged

    with temporary_copies():
        run_log.run(JOB_NAME, run_time, propagate_updates)
    after = _collect_table_totals(warehouse)
    report_rows = [
        (
            table,
            before[table].rows,
            after[table].rows,
            before[table].revenue,
            after[table].revenue,
        )
        for table in REPORTED_TABLES
    ]
    return create_report_df(spark, report_rows, REPORT_SCHEMA)


def _get_watermark(run_log: RunLog, warehouse: Warehouse) -> datetime | None:
    last_success = run_log.last_success(JOB_NAME)
    if last_success and WATERMARK_NAME in warehouse:
        return min(last_success, warehouse[WATERMARK_NAME].first().mark)
    return last_success


def _initialize_tables_at_watermark(
    tables: Tables, earlier: DataFrame, warehouse: Warehouse, run_time: datetime
) -> None:
    """Create missing tables and backfill facts from a full load with the earlier updates."""
    populated_facts = [fact for fact in FACT_TABLES if is_populated(warehouse, fact)]
    if populated_facts:
        insert_missing_members(tables, warehouse, run_time)
    if ORDERS_TABLE not in warehouse:
        updated_orders = apply_order_updates(earlier, warehouse)
        if populated_facts:
            ensure_star_tables(tables, warehouse, run_time)
            merge_into_facts(updated_orders, tables, warehouse, run_time)
        initialize_orders(tables["orders"], earlier, warehouse)
    missing_tables = [table for table in REPORTED_TABLES if table not in warehouse]
    if missing_tables or len(populated_facts) < len(FACT_TABLES):
        sources = ChainMap(
            {"orders": with_row_numbers(warehouse[ORDERS_TABLE], "line_no")}, tables
        )
        ensure_star_tables(sources, warehouse, HISTORY_START)
        refresh(warehouse, warehouse, ORDER_VIEWS.keys() & missing_tables)


def _collect_table_totals(warehouse: Warehouse) -> dict[str, Row]:
    def compute_totals(table: str) -> DataFrame:
        df = warehouse[table]
        revenue_col = REVENUE_EXPRS.get(table, "total_revenue")
        revenue = (
            to_money_or_zero(f"sum({revenue_col})")
            if revenue_col in df.columns
            else to_money("NULL")
        )
        return df.agg(*alias_columns(rows="count(*)", revenue=revenue))

    totals_df = union_with_labels(
        map_parallel(warehouse.spark, REPORTED_TABLES, compute_totals), "table_name"
    )
    return {row.table_name: row for row in totals_df.collect()}
