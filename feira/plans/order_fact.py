"""The order-grain fact table and its four dimensions.

Each order is attributed entirely to the product and seller of its first item. Use the item-grain
fact table for per-item attribution.
"""

import logging
from collections import ChainMap
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.concurrency import run_parallel
from feira.functions.orders import PURCHASE_COL
from feira.functions.times import month_key
from feira.operators.numbering import (
    BlockSizes,
    compute_block_sizes,
    with_rank_by_blocks,
)
from feira.operators.skew import NULL_HOT_KEYS, find_hot_keys_by_column, salted_join
from feira.plans.calendars import (
    build_order_star_calendar,
    build_purchase_date_lookup,
    get_purchase_date_range,
)
from feira.plans.cleaning import clean_table, with_types
from feira.plans.dimensions import (
    DIMENSION_TABLES,
    count_members,
    listed,
    members,
    with_dense_keys,
)
from feira.plans.orders import (
    build_orders_with_delivery_measures,
    get_missing_key_kinds,
    with_customer,
    with_items,
    with_payments,
    with_review_score,
)
from feira.sources.layout import MONTH
from feira.sources.tables import DataFolder, Tables

log = logging.getLogger(__name__)

ORDER_DIMENSIONS = (*DIMENSION_TABLES.values(), "dim_date")
ORDER_STAR = (*ORDER_DIMENSIONS, "fct_orders")

# Fact table columns that follow the surrogate key, order_key.
ORDER_FACT_COLUMNS = (
    "order_id",
    "customer_key",
    "product_key",
    "seller_key",
    "purchase_date_key",
    "order_status",
    "items_count",
    "total_items_price",
    "total_freight",
    "total_payment",
    "order_total_value",
    "max_installments",
    "payment_type",
    "review_score",
    "delivery_time_days",
    "estimated_delivery_time_days",
    "is_delayed",
    "delay_days",
)

TOTALS_JOINERS = {
    "items": with_items,
    "payments": with_payments,
    "reviews": with_review_score,
}

# Customer and date keys are required; product and seller keys are nullable.
MISSING_REQUIRED_KEY = "customer_key IS NULL OR purchase_date_key IS NULL"


def build_orders_with_measures(tables: Tables, *totals: str) -> DataFrame:
    """Return cleaned orders with delivery measures and the named totals from ``TOTALS_JOINERS``."""
    orders = build_orders_with_delivery_measures(tables)
    for name in totals:
        orders = TOTALS_JOINERS[name](orders, tables)
    return orders.withColumn("delay_days", F.expr("greatest(delivery_delay_days, 0)"))


def build_orders_with_dimension_keys(
    tables: Tables, dimensions: Tables, *totals: str
) -> DataFrame:
    """Return cleaned orders with the named totals and three dimension keys, null if unmatched."""
    # Swap ids for compact surrogate keys as early as possible: customers before joining the totals.
    customers = get_dimension_keys(dimensions, "customer")
    joined = with_customer(with_types(tables["orders"], "orders"), customers, tables)
    orders = build_orders_with_measures(ChainMap({"orders": joined}, tables), *totals)
    return with_item_dimension_keys(orders, dimensions, tables, spread_by="order_id")


def get_dimension_keys(dimensions: Tables, kind: str) -> DataFrame:
    return dimensions[DIMENSION_TABLES[kind]].select(f"{kind}_id", f"{kind}_key")


def with_item_dimension_keys(
    rows: DataFrame, dimensions: Tables, tables: Tables, spread_by: str
) -> DataFrame:
    """Add seller and product keys, null if unmatched, unless the items already have them."""
    kinds = get_missing_key_kinds(tables["order_items"])
    hot_keys = (
        find_hot_keys_by_column(
            tables["order_items"], *(f"{kind}_id" for kind in kinds)
        )
        if kinds
        else {}
    )
    for kind in kinds:
        # Salt null keys too: any number of orders may lack items, and so a product and seller.
        lookup = get_dimension_keys(dimensions, kind)
        keys_to_salt = hot_keys[f"{kind}_id"] | NULL_HOT_KEYS
        rows = salted_join(rows, lookup, f"{kind}_id", keys_to_salt, spread_by, "left")
    return rows


def build_order_fact_rows(tables: Tables, dimensions: Tables) -> DataFrame:
    """Build a fact row per cleaned order, with month and ``line_no``. Unmatched keys are null."""
    orders = build_orders_with_dimension_keys(tables, dimensions, *TOTALS_JOINERS)
    dates = build_purchase_date_lookup(dimensions["dim_date"])
    month = month_key("purchase_date").alias(MONTH)
    return orders.join(dates, "purchase_date", "left").select(
        "line_no", *ORDER_FACT_COLUMNS, month
    )


def log_dropped_orders(count: int) -> None:
    level = logging.WARNING if count else logging.INFO
    log.log(level, "Dropped %d orders for lack of a customer or date key.", count)


def compute_order_block_sizes(tables: Tables, customers: DataFrame) -> BlockSizes:
    """Compute the block sizes needed to assign ``order_key``, without reading child tables."""
    lookup = customers.select("customer_id", "customer_key")
    orders = with_customer(clean_table(tables, "orders", in_place=True), lookup, tables)
    is_dropped = f"customer_key IS NULL OR {PURCHASE_COL} IS NULL"
    block_sizes = compute_block_sizes(
        orders.selectExpr(f"if({is_dropped}, NULL, line_no) AS place"), "place"
    )
    log_dropped_orders(
        orders.filter(is_dropped).count()
        if block_sizes is None
        else block_sizes.counts.get(None, 0)
    )
    return block_sizes


def build_order_fact(tables: Tables, dimensions: Tables) -> DataFrame:
    """Build the fact table from orders with a customer and a date, keyed 1 to n in source order.

    ``dim_date`` must cover all their purchase dates.
    """
    return _build_fact_with_order_key(
        tables,
        dimensions,
        compute_order_block_sizes(tables, dimensions["dim_customers"]),
    )


def build_order_star_tables(
    spark: SparkSession, tables: Tables, names: Collection[str] = ORDER_STAR
) -> dict[str, DataFrame]:
    """Build the named order star tables as lazy DataFrames, evaluated once when written.

    Only the four lightweight counts needed for the dense keys run eagerly, in parallel.
    """
    tasks = {kind: partial(count_members, tables, kind) for kind in DIMENSION_TABLES}
    tasks["order"] = lambda: compute_order_block_sizes(
        tables, listed(tables, "customer")
    )
    block_sizes = run_parallel(spark, tasks)

    star = {"dim_date": build_order_star_calendar(get_purchase_date_range(tables))}
    lookups = dict(star)
    for kind, table in DIMENSION_TABLES.items():
        lookups[table] = with_dense_keys(listed(tables, kind), kind, block_sizes[kind])
        if table in names:
            star[table] = with_dense_keys(
                members(tables, kind, in_place=True), kind, block_sizes[kind]
            )
    star["fct_orders"] = _build_fact_with_order_key(
        tables, lookups, block_sizes["order"]
    )
    return {name: star[name] for name in names}


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with item, payment and review totals, delivery times and keys."""
    (fact,) = build_order_star_tables(
        spark, DataFolder(spark, data_dir), ["fct_orders"]
    ).values()
    return fact.drop(MONTH)


def _build_fact_with_order_key(
    tables: Tables, dimensions: Tables, block_sizes: BlockSizes
) -> DataFrame:
    orders = build_order_fact_rows(tables, dimensions).filter(
        f"NOT ({MISSING_REQUIRED_KEY})"
    )
    return with_rank_by_blocks(orders, "order_key", "line_no", block_sizes).drop(
        "line_no"
    )
