"""Count the rows created by a day's loads."""

from collections import ChainMap
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feira.concurrency import run_parallel
from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.fact_merge import merge_order_updates, initialize_order_star
from feira.jobs.history import merge_history_changes, initialize_history
from feira.plans.history import CUSTOMER_SCD2, PRODUCT_SCD2, Scd2Spec
from feira.quality.profiles import count_rows_created_on
from feira.reporting import create_report_df
from feira.sources.schemas import EXPORTS
from feira.sources.scratch import temporary_copies
from feira.sources.tables import DataFolder, Tables
from feira.sources.warehouse import TableFolder

AUDITED_TABLES = ("dim_customers", "dim_products", "fct_orders")

# These sources affect column values in the audited tables, but not which rows exist.
UNAUDITED_SOURCES = EXPORTS.keys() - {"customers", "products", "orders"}


def rows_created_today(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the customer, product and order rows inserted on the date of ``run_time``.

    For SCD2 dimensions, each version counts as a row. Closing a version or updating an order is not
    an insert. If ``data_dir`` is a source batch rather than a warehouse, count the rows its change
    feeds would insert into a warehouse loaded from its exports on the previous day.
    """
    tables = DataFolder(spark, data_dir)
    if tables.is_delivery():
        tables = _run_trial_loads(spark, tables, run_time - timedelta(days=1), run_time)
    resolved_names = {
        name: f"{name}_history" if f"{name}_history" in tables else name
        for name in AUDITED_TABLES
    }
    return count_rows_created_on(
        {name: tables[resolved_names[name]] for name in AUDITED_TABLES}, run_time.date()
    )


def _run_trial_loads(
    spark: SparkSession, delivery: Tables, first: datetime, then: datetime
) -> Tables:
    """Build a temporary warehouse, loading the exports at ``first`` and both feeds at ``then``."""
    warehouse = TableFolder(spark)
    empty_sources = {
        table: create_report_df(spark, [], EXPORTS[table].schema)
        for table in UNAUDITED_SOURCES
    }
    delivery = ChainMap(empty_sources, delivery)

    def load_dimension(spec: Scd2Spec) -> None:
        initialize_history(spec, delivery, warehouse, first)
        merge_history_changes(spec, delivery, warehouse, then)

    def load_fact() -> None:
        initialize_order_star(delivery, warehouse, first)
        merge_order_updates(delivery, warehouse, then)

    dimension_tasks = {
        spec.table: partial(load_dimension, spec)
        for spec in (CUSTOMER_SCD2, PRODUCT_SCD2)
    }
    with temporary_copies():
        run_parallel(spark, {"fct_orders": load_fact, **dimension_tasks})
    return warehouse
