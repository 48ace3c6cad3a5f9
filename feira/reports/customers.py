"""Customer reports. A person is a ``customer_unique_id`` and may have multiple accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import (
    SCORE_TYPE,
    mean,
    sum_money,
    percent_of_total,
    safe_divide,
    rounded_mean,
)
from feira.functions.orders import IS_SALE, PURCHASE_COL, order_count_bucket
from feira.functions.places import region
from feira.operators.skew import find_hot_keys
from feira.operators.temporal import as_of_join
from feira.plans.calendars import ALL_TIME, Period
from feira.plans.history import CUSTOMER_SCD2
from feira.plans.stars import DerivedOrderStar, ItemStar, item_star
from feira.reports import register_temp_view
from feira.sources.tables import DataFolder

PERSON_ID = "customer_unique_id"
STATE_COLUMNS = ("customer_state", "customer_region")
PURCHASE_SEGMENTS = ("Una compra", "Dos compras", "3-5 compras", "Más de 5 compras")


def aggregate_spending_by_person(star: ItemStar, *within: str) -> DataFrame:
    """Aggregate ``orders``, ``items`` and ``spent`` by person and the ``within`` columns."""
    totals = alias_columns(
        orders="count(DISTINCT order_id)",
        items="count(*)",
        spent=sum_money("total_order_value"),
    )
    return star.facts("customer").groupBy(PERSON_ID, *within).agg(*totals)


def customer_value_by_state(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return customers, orders and revenue by state, counting a person in each of their states."""
    return (
        aggregate_spending_by_person(item_star(spark, data_dir, period), *STATE_COLUMNS)
        .groupBy(*STATE_COLUMNS)
        .agg(
            *alias_columns(
                num_unique_customers="count(*)",
                num_orders="sum(orders)",
                total_revenue=sum_money("spent"),
                avg_order_value=safe_divide("sum(spent)", "sum(items)"),
                revenue_per_customer=mean("spent"),
            )
        )
        .orderBy(F.desc("total_revenue"))
    )


def v_sales_by_state(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return orders, revenue and delivery time by state, and register a temp view of this name."""
    state_sales = (
        item_star(spark, data_dir, period)
        .facts("customer")
        .groupBy(*STATE_COLUMNS)
        .agg(
            *alias_columns(
                total_orders="count(DISTINCT order_id)",
                total_revenue=sum_money("total_order_value"),
                avg_order_value=mean("total_order_value"),
                avg_delivery_time=mean("delivery_time_days"),
            )
        )
        .orderBy(F.desc("total_revenue"))
    )
    return register_temp_view(state_sales, "v_sales_by_state")


def top_customers(
    spark: SparkSession, data_dir: str, count: int = 20, period: Period = ALL_TIME
) -> DataFrame:
    """Return the top spenders with orders, rating and lifetime, grouped by person and location."""
    group_cols = (PERSON_ID, "customer_city", *STATE_COLUMNS)
    return (
        item_star(spark, data_dir, period)
        .facts("customer", "reviews")
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                num_orders="count(DISTINCT order_id)",
                total_spent=sum_money("total_order_value"),
                avg_order_value=rounded_mean("total_order_value"),
                avg_rating=rounded_mean("review_score", SCORE_TYPE),
                first_purchase="min(purchase_date)",
                last_purchase="max(purchase_date)",
                customer_lifetime_days="datediff(max(purchase_date), min(purchase_date))",
            )
        )
        .orderBy(F.desc("total_spent"), *map(F.asc_nulls_last, group_cols))
        .limit(count)
    )


def repeat_customer_segments(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Segment customers by order count across accounts, with lifetime value and customer share."""
    return (
        aggregate_spending_by_person(item_star(spark, data_dir, period))
        .groupBy(
            *alias_columns(
                customer_segment=order_count_bucket("orders", PURCHASE_SEGMENTS)
            )
        )
        .agg(
            *alias_columns(
                num_customers="count(*)",
                avg_lifetime_value=rounded_mean("spent"),
                total_revenue=sum_money("spent"),
                fewest_orders="min(orders)",
            )
        )
        .withColumn("pct_customers", percent_of_total("num_customers"))
        .orderBy("fewest_orders")
        .drop("fewest_orders")
    )


def sales_by_state_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by customer state at purchase time, from the source tables and change feed.

    Reports that use current addresses attribute all of a customer's past sales to their new state.
    This point-in-time report also counts orders placed under an expired address version and orders
    whose customer has since left the state.
    """
    tables = DataFolder(spark, data_dir)
    # Pre-aggregating by second limits even the busiest account to 86,400 rows per day.
    sales = (
        DerivedOrderStar(tables)
        .facts("items")
        .filter(IS_SALE)
        .groupBy("customer_id", PURCHASE_COL)
        .agg(*alias_columns(orders="count(*)", revenue=sum_money("order_total_value")))
    )
    initial_addresses = CUSTOMER_SCD2.first_versions(tables)
    address_changes = CUSTOMER_SCD2.changes(tables)
    address_history = CUSTOMER_SCD2.versions(initial_addresses, address_changes, tables)
    hot_keys = find_hot_keys(tables["orders"], "customer_id") | find_hot_keys(
        address_changes, "customer_id"
    )
    return (
        as_of_join(
            sales,
            address_history.select("customer_id", "valid_from", "customer_state"),
            key="customer_id",
            at=PURCHASE_COL,
            hot=hot_keys,
        )
        .withColumn("customer_state", F.col("version.customer_state"))
        .groupBy("customer_state")
        .agg(
            *alias_columns(
                customer_region=region("customer_state"),
                total_orders="sum(orders)",
                total_revenue=sum_money("revenue"),
                orders_on_expired_version="sum(if(version = latest, 0, orders))",
                orders_moved_away="sum(if(customer_state <=> latest.customer_state, 0, orders))",
            )
        )
        .orderBy(F.desc("total_revenue"))
    )
