"""Partition both fact tables by purchase month, with support for reloading a single month."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.concurrency import map_parallel
from feira.functions import alias_columns
from feira.functions.numbers import to_money_or_zero, sum_money
from feira.functions.orders import PURCHASE_COL
from feira.functions.times import month_key
from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.increments import get_current_orders
from feira.jobs.item_merge import ensure_star_tables, merge_into_facts
from feira.operators.stacking import union_with_labels
from feira.plans.calendars import Period
from feira.plans.stars import item_star_in, order_star_in
from feira.sources.layout import MONTH
from feira.sources.scratch import materialize, temporary_copies
from feira.sources.tables import DataFolder, Tables
from feira.sources.warehouse import Warehouse

# From Black Friday to the end of the summer sales.
PEAK_SEASON = Period(date(2017, 11, 24), date(2018, 1, 15))

# Maps each fact table to its star schema reader and revenue column.
FACT_CONFIGS = {
    "fct_orders": (order_star_in, "order_total_value"),
    "fct_order_items": (item_star_in, "total_order_value"),
}


def partition_facts_by_month(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    database: str | None = None,
    period: Period = PEAK_SEASON,
    month: int | None = None,
) -> DataFrame:
    """Partition both facts by purchase month and return monthly totals, overall and for ``period``.

    Existing facts are recomputed with their surrogate keys preserved, either in full or only for
    ``month`` (``yyyyMM``). Only changed rows are written, and existing partition files are left
    untouched. As with any upsert, changes become visible to SQL after ``publish_warehouse``.
    """
    tables = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target_dir, database)
    with temporary_copies():
        if ensure_star_tables(tables, warehouse, run_time):
            orders_df = materialize(
                _get_orders_to_reload(tables, warehouse, month), "orders"
            )
            merge_into_facts(
                orders_df, tables, warehouse, run_time, number_by="line_no"
            )
    if month is None:
        map_parallel(spark, FACT_CONFIGS, warehouse.publish)
    totals = {
        fact_table: _compute_monthly_totals(warehouse, fact_table, period)
        for fact_table in FACT_CONFIGS
    }
    return union_with_labels(totals, "table_name")


def _get_orders_to_reload(
    tables: Tables, warehouse: Warehouse, month: int | None
) -> DataFrame:
    """Return the month's orders in the source or the facts. Deleted orders have null attributes."""

    def select_order_ids(df: DataFrame) -> DataFrame:
        return (df if month is None else df.filter(F.col(MONTH) == month)).select(
            "order_id"
        )

    orders_df = get_current_orders(tables, warehouse)
    order_ids_df = select_order_ids(
        orders_df.withColumn(MONTH, month_key(PURCHASE_COL))
    )
    for fact_table in filter(warehouse.__contains__, FACT_CONFIGS):
        order_ids_df = order_ids_df.union(select_order_ids(warehouse[fact_table]))
    return order_ids_df.distinct().join(orders_df, "order_id", "left")


def _compute_monthly_totals(
    warehouse: Warehouse, fact_table: str, period: Period
) -> DataFrame:
    open_star, revenue_col = FACT_CONFIGS[fact_table]
    monthly_aggs = alias_columns(
        row_count="count(*)",
        total_orders=(
            "count(*)" if fact_table == "fct_orders" else "count(DISTINCT order_id)"
        ),
        revenue=sum_money(revenue_col),
        first_date="min(purchase_date)",
        last_date="max(purchase_date)",
    )
    period_aggs = alias_columns(
        range_rows="count(*)", range_revenue=sum_money(revenue_col)
    )
    monthly_totals_df = open_star(warehouse).facts().groupBy(MONTH).agg(*monthly_aggs)
    period_totals_df = (
        open_star(warehouse, period).facts().groupBy(MONTH).agg(*period_aggs)
    )
    return monthly_totals_df.join(period_totals_df, MONTH, "left").select(
        *alias_columns(year=f"int({MONTH} DIV 100)", month=f"{MONTH} % 100"),
        *monthly_totals_df.columns[1:],
        *alias_columns(
            range_rows="coalesce(range_rows, 0)",
            range_revenue=to_money_or_zero("range_revenue"),
        ),
    )
