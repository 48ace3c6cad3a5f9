"""Sales by English product category name. An order counts once in each category it contains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import mean, sum_money
from feira.functions.orders import purchase_month
from feira.functions.times import month_name, pad_name
from feira.plans.calendars import ALL_TIME, Period
from feira.plans.stars import item_star
from feira.reports import register_temp_view

CATEGORY = "product_category_name_english"


def category_metrics(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return orders, units, revenue and mean price, freight, rating and delivery time by category."""
    return (
        item_star(spark, data_dir, period)
        .facts("product", "reviews")
        .groupBy(CATEGORY)
        .agg(
            *alias_columns(
                num_orders="count(DISTINCT order_id)",
                num_items_sold="count(*)",
                total_revenue=sum_money("total_order_value"),
                avg_price=mean("price"),
                avg_freight=mean("freight_value"),
                avg_rating=mean("review_score"),
                avg_delivery_days=mean("delivery_time_days"),
            )
        )
        .orderBy(F.desc("total_revenue"), CATEGORY)
    )


def top_categories(
    spark: SparkSession, data_dir: str, count: int = 10, period: Period = ALL_TIME
) -> DataFrame:
    """Return the top ``count`` categories by revenue including freight, breaking ties by name."""
    return (
        category_metrics(spark, data_dir, period)
        .limit(count)
        .withColumnRenamed("num_items_sold", "num_items")
        .drop("avg_freight", "avg_delivery_days")
    )


def v_top_products_by_category(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return orders, revenue and rating by category, and register a temp view of the same name."""
    ranking = category_metrics(spark, data_dir, period).selectExpr(
        CATEGORY, "num_orders AS orders_count", "total_revenue", "avg_rating"
    )
    return register_temp_view(ranking, "v_top_products_by_category")


def category_sales_by_month(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return orders, revenue excluding freight, price and rating by purchase month and category."""
    return (
        item_star(spark, data_dir, period)
        .facts("product", "reviews")
        .groupBy(*purchase_month(), CATEGORY)
        .agg(
            *alias_columns(
                num_orders="count(DISTINCT order_id)",
                total_revenue=sum_money("price"),
                avg_price=mean("price"),
                avg_rating=mean("review_score"),
            )
        )
        .withColumn("month_name", pad_name(month_name("month")))
        .selectExpr("year", "month", "month_name", "* EXCEPT (year, month, month_name)")
        .orderBy("year", "month", F.desc("total_revenue"))
    )
