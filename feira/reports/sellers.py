"""Seller performance reports. Each seller's metrics cover only the items they sold."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import mean, sum_money
from feira.plans.calendars import ALL_TIME, Period
from feira.plans.stars import item_star
from feira.reports import register_temp_view
from feira.reports.delivery import item_delay_metrics


def top_sellers(
    spark: SparkSession,
    data_dir: str,
    count: int = 50,
    min_orders: int = 10,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Return the top sellers by revenue among those with at least ``min_orders`` orders."""
    return (
        _group_items_by_seller(spark, data_dir, period)
        .agg(
            *alias_columns(
                num_orders="count(DISTINCT order_id)",
                num_products="count(DISTINCT product_key)",
                total_revenue=sum_money("total_order_value"),
                avg_order_value=mean("total_order_value"),
                avg_rating=mean("review_score"),
                avg_delivery_days=mean("delivery_time_days"),
            ),
            *item_delay_metrics(),
        )
        .filter(F.col("num_orders") >= min_orders)
        .orderBy(F.desc("total_revenue"), "seller_id")
        .limit(count)
    )


def v_seller_performance(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return seller sales, rating and delivery metrics, and register a temp view of this name."""
    seller_metrics = _group_items_by_seller(spark, data_dir, period).agg(
        *alias_columns(
            total_orders="count(DISTINCT order_id)",
            total_revenue=sum_money("total_order_value"),
            avg_rating=mean("review_score"),
            avg_delivery_time=mean("delivery_time_days"),
            delayed_orders="count_if(is_delayed)",
        )
    )
    return register_temp_view(
        seller_metrics.orderBy(F.desc("total_revenue")), "v_seller_performance"
    )


def _group_items_by_seller(
    spark: SparkSession, data_dir: str, period: Period
) -> GroupedData:
    items = item_star(spark, data_dir, period).facts("seller", "reviews")
    return items.groupBy("seller_id", "seller_state", "seller_region")
