"""Completeness and reconciliation checks for the order and item fact tables."""

from pyspark.sql import DataFrame, SparkSession

from feira.functions import alias_columns
from feira.functions.numbers import to_money_or_zero, sum_money
from feira.functions.orders import purchase_month
from feira.operators.stacking import union_with_labels
from feira.plans.calendars import ALL_TIME, Period
from feira.plans.dimensions import DIMENSION_TABLES, listed
from feira.plans.item_fact import build_item_fact_rows
from feira.plans.order_fact import build_orders_with_dimension_keys
from feira.plans.stars import ItemStar, OrderStar, item_star_in, order_star_in
from feira.sources.tables import DataFolder, Tables

PRICE_COLUMNS = {"fct_orders": "total_items_price", "fct_order_items": "price"}


def profile_nulls(fact_df: DataFrame, price: str) -> DataFrame:
    """Return one row counting all rows (``total_registros``) and null keys, prices and scores."""
    checked_columns = {
        key: key for key in ("customer_key", "product_key", "seller_key")
    }
    checked_columns |= {"price": price, "review_score": "review_score"}
    null_counts = {
        f"{label}_null": f"count_if({column} IS NULL)"
        for label, column in checked_columns.items()
    }
    return fact_df.agg(*alias_columns(total_registros="count(*)", **null_counts))


def fact_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in each stored fact table, or derive and profile both if neither is stored."""
    tables = DataFolder(spark, data_dir)
    facts = {
        name: tables[name] for name in PRICE_COLUMNS if name in tables
    } or _derive_facts(tables)
    profiles = {
        name: profile_nulls(df, PRICE_COLUMNS[name]) for name, df in facts.items()
    }
    return union_with_labels(profiles, "table_name")


def undelivered_order_items(
    spark: SparkSession, data_dir: str, count: int = 100, period: Period = ALL_TIME
) -> DataFrame:
    """Return the first ``count`` items of any status with no delivery date, by order and item id."""
    return (
        item_star_in(DataFolder(spark, data_dir), period)
        .facts()
        .filter("delivery_date_key IS NULL")
        .select("order_id", "order_item_id", "purchase_date_key", "delivery_date_key")
        .orderBy("order_id", "order_item_id")
        .limit(count)
    )


def reconcile_facts(orders: OrderStar, items: ItemStar) -> DataFrame:
    """Reconcile the two fact tables per order and aggregate the results by purchase month."""
    item_totals = (
        items.facts()
        .groupBy("order_id")
        .agg(
            *alias_columns(
                item_rows="count(*)", item_value=sum_money("total_order_value")
            )
        )
    )
    return (
        orders.facts("items", "payments")
        .join(item_totals, "order_id", "left")
        .withColumn("item_value", to_money_or_zero("item_value"))
        .groupBy(*purchase_month())
        .agg(
            *alias_columns(
                orders="count(*)",
                orders_without_items="count_if(item_rows IS NULL)",
                order_star_revenue=sum_money("order_total_value"),
                item_star_revenue=sum_money("item_value"),
                revenue_gap=sum_money("order_total_value - item_value"),
                orders_with_gap="count_if(order_total_value <> item_value)",
                payments=sum_money("total_payment"),
                underpaid_orders="count_if(total_payment < order_total_value)",
                overpaid_orders="count_if(total_payment > order_total_value)",
            )
        )
        .orderBy("year", "month")
    )


def star_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Reconcile monthly order fact revenue against item fact revenue and payments.

    The item fact excludes duplicate items and items with unknown products or sellers, so its
    revenue can be lower but never higher.
    """
    tables = DataFolder(spark, data_dir)
    return reconcile_facts(order_star_in(tables, period), item_star_in(tables, period))


def _derive_facts(tables: Tables) -> dict[str, DataFrame]:
    """Derive both facts with provisional keys, which are null exactly where the final keys are."""
    dimensions = {
        table: listed(tables, kind) for kind, table in DIMENSION_TABLES.items()
    }
    orders = build_orders_with_dimension_keys(tables, dimensions, "items", "reviews")
    return {
        "fct_orders": orders.filter(
            "customer_key IS NOT NULL AND purchase_date IS NOT NULL"
        ),
        "fct_order_items": build_item_fact_rows(tables, {}, reviews=True),
    }
