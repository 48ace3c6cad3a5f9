"""Orders enriched with item, payment and review aggregates. Both fact tables build on these.

Child tables are aggregated to one row per order before joining. This prevents fan-out, lets orders
with millions of child rows be aggregated map-side, and gives all joins the same partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import (
    SCORE_TYPE,
    to_money_or_zero,
    sum_money,
    rounded_divide_sql,
    rounded_ratio,
)
from feira.functions.orders import PURCHASE_COL, delivery_measures
from feira.operators.skew import find_hot_keys, salted_join
from feira.plans.cleaning import clean_table, with_types
from feira.sources.tables import Tables


def build_orders_with_delivery_measures(tables: Tables) -> DataFrame:
    """Return cleaned orders with ``purchase_date`` and delivery measures."""
    measures = {"purchase_date": F.to_date(PURCHASE_COL)} | delivery_measures()
    return clean_table(tables, "orders").withColumns(measures)


def filter_valid_orders(
    orders: DataFrame, customers: DataFrame, tables: Tables
) -> DataFrame:
    """Join orders to customers, keeping only those valid for the fact tables.

    A valid order has a purchase timestamp and a matching customer.
    """
    hot_keys = find_hot_keys(tables["orders"], "customer_id")
    dated_orders = orders.filter(f"{PURCHASE_COL} IS NOT NULL")
    return salted_join(
        dated_orders, customers, "customer_id", hot_keys, spread_by="order_id"
    )


def with_customer(orders: DataFrame, customers: DataFrame, tables: Tables) -> DataFrame:
    """Left join orders to customers, unless the orders already have ``customer_key``."""
    if "customer_key" in orders.columns:
        return orders
    hot_keys = find_hot_keys(tables["orders"], "customer_id")
    return salted_join(orders, customers, "customer_id", hot_keys, "line_no", "left")


def get_missing_key_kinds(items: DataFrame) -> list[str]:
    """Return the dimension kinds whose surrogate keys are missing from ``items``.

    Seller comes first because its join is less likely to need a shuffle.
    """
    return [
        kind for kind in ("seller", "product") if f"{kind}_key" not in items.columns
    ]


def get_valid_orders_partitioned_by_id(
    tables: Tables, customers: DataFrame
) -> DataFrame:
    """Return the same orders as :func:`filter_valid_orders`, partitioned by order, not customer."""
    joined = with_customer(with_types(tables["orders"], "orders"), customers, tables)
    is_valid = f"{PURCHASE_COL} IS NOT NULL AND customer_key IS NOT NULL"
    return build_orders_with_delivery_measures({"orders": joined}).filter(is_valid)


def with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join orders to their totals.

    Both sides are already partitioned by order, so a sort-merge join is cheaper than a broadcast.
    """
    return orders.join(totals.hint("merge"), "order_id", "left")


def aggregate_order_items(tables: Tables) -> DataFrame:
    """Aggregate valid items per order, taking the product and seller from the first item."""
    items = clean_table(tables, "order_items")
    key_cols = ("product_id", "seller_id", "product_key", "seller_key")
    agg_exprs = alias_columns(
        items_count="count(*)",
        total_items_price=sum_money("price"),
        total_freight=sum_money("freight_value"),
        **{
            name: f"min_by({name}, line_no)"
            for name in key_cols
            if name in items.columns
        },
    )
    return items.groupBy("order_id").agg(*agg_exprs)


def aggregate_order_payments(tables: Tables) -> DataFrame:
    """Compute the total paid, maximum instalment count and first payment type per order."""
    agg_exprs = alias_columns(
        total_payment=sum_money("payment_value"),
        max_installments="max(payment_installments)",
        payment_type="min_by(payment_type, line_no)",
    )
    return clean_table(tables, "order_payments").groupBy("order_id").agg(*agg_exprs)


def aggregate_order_reviews(tables: Tables) -> DataFrame:
    """Compute the review count (``reviews``) and score sum (``review_points``) per order."""
    agg_exprs = alias_columns(reviews="count(*)", review_points="sum(review_score)")
    return (
        clean_table(tables, "order_reviews", in_place=True)
        .groupBy("order_id")
        .agg(*agg_exprs)
    )


def with_items(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add item totals, defaulting to 0 for orders without items."""
    return with_totals(orders, aggregate_order_items(tables)).withColumns(
        {
            "items_count": F.zeroifnull("items_count"),
            "total_items_price": to_money_or_zero("total_items_price"),
            "total_freight": to_money_or_zero("total_freight"),
            "order_total_value": to_money_or_zero("total_items_price + total_freight"),
        }
    )


def with_payments(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add payment totals, defaulting to 0 paid and one instalment for orders without payments."""
    return with_totals(orders, aggregate_order_payments(tables)).withColumns(
        {
            "total_payment": to_money_or_zero("total_payment"),
            "max_installments": F.expr("coalesce(max_installments, 1)"),
        }
    )


def with_review_score(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add the mean review score, rounded to two decimal places.

    Orders without reviews score 0, which lowers downstream averages.
    """
    score = rounded_ratio(
        "coalesce(review_points, 0)", "coalesce(reviews, 1)", SCORE_TYPE
    )
    return with_totals(orders, aggregate_order_reviews(tables)).withColumn(
        "review_score", score
    )


def with_rating(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add the mean review score rounded half up to an integer, null for orders without reviews."""
    rating = F.expr(f"int({rounded_divide_sql('review_points', 'reviews')})")
    return with_totals(orders, aggregate_order_reviews(tables)).withColumn(
        "review_score", rating
    )
