"""The two aggregate fact tables of the item star."""

from pyspark.sql import DataFrame, SparkSession

from feira.functions import alias_columns
from feira.functions.numbers import SCORE_TYPE, sum_money, rounded_mean
from feira.functions.orders import purchase_month
from feira.plans.dimensions import surrogate_keys
from feira.plans.item_fact import build_item_fact_rows
from feira.sources.tables import DataFolder


def monthly_product_sales(items: DataFrame) -> DataFrame:
    """Aggregate item fact rows by product and month. The input must include ``purchase_date``.

    Each item belongs to exactly one group, so the minimum fact key uniquely identifies the group.
    """
    sales = items.groupBy("product_key", *purchase_month()).agg(
        *alias_columns(
            total_quantity="count(*)",
            total_revenue=sum_money("price"),
            total_freight=sum_money("freight_value"),
            avg_price=rounded_mean("price", "decimal(10,2)"),
            num_orders="count(DISTINCT order_id)",
            sales_monthly_key="min(order_fact_key)",
        )
    )
    return sales.selectExpr("sales_monthly_key", "* EXCEPT (sales_monthly_key)")


def customer_summary(items: DataFrame) -> DataFrame:
    """Aggregate item fact rows by customer account, weighting each order equally.

    The input must include ``purchase_date``.
    """
    order_totals = items.groupBy(
        "customer_key", "order_id", "purchase_date", "review_score"
    ).agg(*alias_columns(value=sum_money("total_order_value")))
    customer_metrics = order_totals.groupBy("customer_key").agg(
        *alias_columns(
            total_orders="count(*)",
            total_spent=sum_money("value"),
            avg_order_value=rounded_mean("value"),
            first_purchase_date="min(purchase_date)",
            last_purchase_date="max(purchase_date)",
            customer_lifetime_days="datediff(max(purchase_date), min(purchase_date))",
            avg_review_score=rounded_mean("review_score", SCORE_TYPE),
            is_repeat_customer="count(*) > 1",
        )
    )
    return customer_metrics.selectExpr("customer_key AS customer_summary_key", "*")


def fct_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, product revenue, freight, mean price and orders by product and purchase month."""
    tables = DataFolder(spark, data_dir)
    product_keys = surrogate_keys(tables, "product")
    return monthly_product_sales(
        build_item_fact_rows(tables, {"product": product_keys})
    )


def fct_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, spend, lifetime and rating for each account that bought an item."""
    tables = DataFolder(spark, data_dir)
    customer_keys = surrogate_keys(tables, "customer")
    return customer_summary(
        build_item_fact_rows(tables, {"customer": customer_keys}, reviews=True)
    )
