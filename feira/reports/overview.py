"""Summary metrics on the order star schema, used to sanity-check a load manually."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import mean, sum_money, percent_of_total
from feira.functions.orders import IS_SALE
from feira.plans.calendars import ALL_TIME, Period
from feira.plans.stars import OrderStar, open_order_star
from feira.reports.order_views import (
    order_and_customer_counts,
    performance_metrics,
    aggregate_sales_by_member,
)

TOP_CATEGORIES = 5


def compute_summary_metrics(star: OrderStar) -> DataFrame:
    sales = star.facts("items", "reviews").filter(IS_SALE)
    return sales.agg(*order_and_customer_counts(), *performance_metrics())


def compute_status_distribution(star: OrderStar) -> DataFrame:
    return (
        star.facts()
        .groupBy("order_status")
        .count()
        .withColumn("percentage", percent_of_total("count"))
        .orderBy(F.desc("count"))
    )


def compute_top_categories(star: OrderStar) -> DataFrame:
    product_measures = alias_columns(
        orders="count(*)", revenue=sum_money("order_total_value")
    )
    return (
        aggregate_sales_by_member(star, "product", product_measures)
        .groupBy(*alias_columns(category="product_category_name_english"))
        .agg(*alias_columns(orders="sum(orders)", revenue=sum_money("revenue")))
        .orderBy(F.desc("revenue"), "category")
        .limit(TOP_CATEGORIES)
    )


def aggregate_sales_by_region(star: OrderStar) -> DataFrame:
    return (
        star.facts("customer", "items", "reviews")
        .filter(IS_SALE)
        .groupBy(*alias_columns(region="customer_region"))
        .agg(
            *alias_columns(
                orders="count(*)",
                revenue=sum_money("order_total_value"),
                avg_review_score=mean("review_score"),
            )
        )
        .orderBy(F.desc("revenue"))
    )


def order_status_distribution(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return order count and share by status. Misspelled and null statuses get their own rows."""
    return compute_status_distribution(open_order_star(spark, data_dir, period))


def top_categories_by_order_value(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the top five categories by order value, based on each order's first product."""
    return compute_top_categories(open_order_star(spark, data_dir, period))


def region_overview(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return orders, revenue and average review score by customer region."""
    return aggregate_sales_by_region(open_order_star(spark, data_dir, period))
