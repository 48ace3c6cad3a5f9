"""The item-grain fact table: one row per unit sold, attributed to its own product and seller."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.concurrency import map_parallel
from feira.functions.numbers import to_money
from feira.functions.orders import (
    APPROVAL_COL,
    CUSTOMER_DELIVERY_COL,
    CARRIER_DELIVERY_COL,
    IS_CANCELLED,
    PURCHASE_COL,
)
from feira.functions.times import to_date_key
from feira.operators.allocation import allocate
from feira.operators.dedupe import first_per_key
from feira.operators.skew import find_hot_keys_by_column, salted_join
from feira.plans.cleaning import clean_table
from feira.plans.dimensions import DIMENSION_TABLES, listed, surrogate_keys
from feira.plans.orders import (
    get_valid_orders_partitioned_by_id,
    aggregate_order_payments,
    get_missing_key_kinds,
    with_rating,
    with_totals,
)
from feira.sources.tables import DataFolder, Tables

DATE_KEYS = {
    "purchase_date_key": PURCHASE_COL,
    "approval_date_key": APPROVAL_COL,
    "carrier_date_key": CARRIER_DELIVERY_COL,
    "delivery_date_key": CUSTOMER_DELIVERY_COL,
}

ITEM_FACT_COLUMNS = (
    "order_fact_key",
    "order_id",
    "order_item_id",
    "customer_key",
    "product_key",
    "seller_key",
    *DATE_KEYS,
    "price",
    "freight_value",
    "payment_value",
    "total_order_value",
    "delivery_time_days",
    "estimated_delivery_time_days",
    "delivery_delay_days",
    "review_score",
    "is_delayed",
    "is_cancelled",
)


def build_item_fact_rows(
    tables: Tables,
    dimensions: Mapping[str, DataFrame],
    *,
    reviews: bool = False,
    payments: bool = False,
    also: Sequence[str] = (),
) -> DataFrame:
    """Build fact rows by joining items to their orders and to ``dimensions``, keyed by kind.

    Items are deduplicated to the first valid row per ``order_id`` and ``order_item_id``. An item
    is kept if its order has a purchase timestamp and its customer, product and seller all match.
    Kinds missing from ``dimensions`` are still checked, and supply a provisional key. The item's
    ``line_no`` becomes its ``order_fact_key``.

    ``reviews`` adds ``review_score``. ``payments`` adds ``payment_value`` and limits the output to
    the fact columns and those named in ``also``.
    """
    kinds = get_missing_key_kinds(tables["order_items"])
    hot_keys = find_hot_keys_by_column(
        tables["order_items"], "order_id", *(f"{kind}_id" for kind in kinds)
    )

    def get_lookup(kind: str) -> DataFrame:
        return dimensions[kind] if kind in dimensions else listed(tables, kind)

    # Join dimensions before deduplicating, for both items and orders. The shuffle by order_id then
    # comes last and is reused by the deduplication, the joins and all later per-order operations.
    items = clean_table(tables, "order_items")
    for kind in kinds:
        items = salted_join(
            items,
            get_lookup(kind),
            f"{kind}_id",
            hot_keys[f"{kind}_id"],
            "line_no",
            "left",
        )
    if not hot_keys["order_id"]:
        items = items.repartition("order_id")
    items = (
        first_per_key(items, ["order_id", "order_item_id"])
        .filter("product_key IS NOT NULL AND seller_key IS NOT NULL")
        .withColumn("total_order_value", to_money("price + freight_value"))
        .withColumnRenamed("line_no", "order_fact_key")
    )

    orders = get_valid_orders_partitioned_by_id(
        tables, get_lookup("customer")
    ).withColumns(
        {key: to_date_key(time_col) for key, time_col in DATE_KEYS.items()}
        | {"is_cancelled": F.expr(IS_CANCELLED)}
    )
    if reviews:
        orders = with_rating(orders, tables)
    if payments:
        orders = with_totals(orders, aggregate_order_payments(tables))
    if hot_keys["order_id"]:
        items = salted_join(
            items, orders, "order_id", hot_keys["order_id"], "order_fact_key"
        )
    else:
        items = items.join(orders.hint("merge"), "order_id")

    if not payments:
        return items
    fact_columns = [name for name in ITEM_FACT_COLUMNS if name in items.columns]
    return allocate(
        items.select(*fact_columns, *also, "total_payment"),
        "payment_value",
        key="order_id",
        amount="total_payment",
        weight="total_order_value",
        last="order_item_id",
        hot=hot_keys["order_id"],
    )


def item_fact(tables: Tables, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Build the item fact table with surrogate keys from ``dimensions``, keyed by kind."""
    return build_item_fact_rows(tables, dimensions, reviews=True, payments=True).select(
        *ITEM_FACT_COLUMNS
    )


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item with product, seller, four date keys, delivery metrics and rating."""
    tables = DataFolder(spark, data_dir)
    return item_fact(
        tables, map_parallel(spark, DIMENSION_TABLES, partial(surrogate_keys, tables))
    )


def item_payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments to its items in proportion to price plus freight.

    Shares are rounded down to the cent and the remainder goes to the order's last item, so they
    sum exactly to the amount paid. Items of an order without valid payments get no allocation.
    """
    items = build_item_fact_rows(DataFolder(spark, data_dir), {}, payments=True)
    return items.select(
        "order_id", "order_item_id", "total_order_value", "payment_value"
    )
