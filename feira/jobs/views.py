"""Materialized views: reports that are stored as tables and recomputed on demand."""

import logging
import time
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from feira.concurrency import map_parallel
from feira.functions import alias_columns
from feira.functions.numbers import to_money, to_money_or_zero
from feira.operators.stacking import union_with_labels
from feira.plans.stars import MaterializedOrderStar, item_star_in, order_star_in
from feira.reports import order_views, sales
from feira.sources.scratch import temporary_copies
from feira.sources.stored_table import Snapshot
from feira.sources.tables import DataFolder, Tables
from feira.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ORDER_VIEWS = {
    "mv_customer_recurrence": order_views.customer_recurrence,
    "mv_delivery_analysis": order_views.delivery_analysis,
    "mv_executive_dashboard": order_views.executive_dashboard,
    "mv_payment_analysis": order_views.payment_analysis,
    "mv_product_categories": order_views.product_categories,
    "mv_sales_by_month": order_views.sales_by_month,
    "mv_sales_by_region": order_views.sales_by_region,
    "mv_seller_performance": order_views.seller_performance,
    "mv_top_products": order_views.top_products,
}
ITEM_VIEWS = {"mv_monthly_sales": sales.monthly_sales}


def refresh(
    tables: Tables, warehouse: Warehouse, views: Collection[str]
) -> dict[str, float]:
    """Create or refresh the views, and return each view's compute time in seconds.

    Views are computed in parallel, then committed in alphabetical order. If any computation fails,
    no view is updated. Given source tables, the order fact is derived once for all views.
    """
    if unknown_views := set(views) - ORDER_VIEWS.keys() - ITEM_VIEWS.keys():
        raise ValueError(f"There is no materialized view {min(unknown_views)}.")

    def prepare_snapshot(view: str) -> tuple[Snapshot, float]:
        timer_start = time.monotonic()
        is_order_view = view in ORDER_VIEWS
        df = (
            ORDER_VIEWS[view](order_star)
            if is_order_view
            else ITEM_VIEWS[view](item_star_in(tables))
        )
        return warehouse.prepare(view, df), time.monotonic() - timer_start

    timer_start, order_star = time.monotonic(), order_star_in(tables)
    with temporary_copies():
        if "fct_orders" not in tables and len(ORDER_VIEWS.keys() & views) > 1:
            order_star = MaterializedOrderStar(order_star)
        prepared_views = map_parallel(warehouse.spark, sorted(views), prepare_snapshot)
    for view, (snapshot, _) in prepared_views.items():
        warehouse.commit(view, snapshot)
    log.info(
        "Refreshed %s in %.1f s.",
        ", ".join(prepared_views),
        time.monotonic() - timer_start,
    )
    return {view: seconds for view, (_, seconds) in prepared_views.items()}


def refresh_materialized_views(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
    views: Collection[str] = tuple(ORDER_VIEWS),
) -> DataFrame:
    """Refresh the given views (by default the nine order views) and return a summary of each.

    ``data_dir`` contains the star schema, or source tables from which it is built once for all views.
    """
    tables = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target_dir, database)
    timings = refresh(tables, warehouse, views)

    def summarize_view(position: int, view: str) -> DataFrame:
        view_df = warehouse[view]
        has_revenue = "total_revenue" in view_df.columns
        metrics = alias_columns(
            refresh_order=str(position),
            row_count="count(*)",
            revenue=(
                to_money_or_zero("sum(total_revenue)")
                if has_revenue
                else to_money("NULL")
            ),
            seconds=f"double({timings[view]})",
        )
        return view_df.agg(*metrics)

    summaries = {
        view: summarize_view(position, view)
        for position, view in enumerate(timings, start=1)
    }
    return union_with_labels(summaries, "view_name")


def mv_customer_recurrence(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and read the view of accounts by order count, with revenue and review score."""
    return _refresh_and_read_view(
        "mv_customer_recurrence", data_dir, Warehouse(spark, target_dir, database)
    )


def mv_delivery_analysis(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and read the view of actual versus estimated delivery time per purchase quarter."""
    return _refresh_and_read_view(
        "mv_delivery_analysis", data_dir, Warehouse(spark, target_dir, database)
    )


def mv_executive_dashboard(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and read the view of six KPIs, formatted as text."""
    return _refresh_and_read_view(
        "mv_executive_dashboard", data_dir, Warehouse(spark, target_dir, database)
    )


def mv_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and read the item star schema's view of orders and revenue per purchase month."""
    return _refresh_and_read_view(
        "mv_monthly_sales", data_dir, Warehouse(spark, target_dir, database)
    )


def mv_payment_analysis(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and read the view of orders, revenue, installments and review score per payment type."""
    return _refresh_and_read_view(
        "mv_payment_analysis", data_dir, Warehouse(spark, target_dir, database)
    )


def mv_product_categories(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and read the view of products, orders, revenue, weight and volume per category."""
    return _refresh_and_read_view(
        "mv_product_categories", data_dir, Warehouse(spark, target_dir, database)
    )


def mv_sales_by_month(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and read the view of orders, customers, revenue, review score and delays per month."""
    return _refresh_and_read_view(
        "mv_sales_by_month", data_dir, Warehouse(spark, target_dir, database)
    )


def mv_sales_by_region(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and read the view of orders, revenue, delivery time and delays per region."""
    return _refresh_and_read_view(
        "mv_sales_by_region", data_dir, Warehouse(spark, target_dir, database)
    )


def mv_seller_performance(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and read the view of seller orders, revenue, delivery time, review score and delays."""
    return _refresh_and_read_view(
        "mv_seller_performance", data_dir, Warehouse(spark, target_dir, database)
    )


def mv_top_products(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and read the view of the top 1,000 products by revenue."""
    return _refresh_and_read_view(
        "mv_top_products", data_dir, Warehouse(spark, target_dir, database)
    )


def _refresh_and_read_view(view: str, data_dir: str, warehouse: Warehouse) -> DataFrame:
    refresh(DataFolder(warehouse.spark, data_dir), warehouse, [view])
    return warehouse[view]
