"""Views over the raw source tables, before any cleaning."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feira.functions import alias_columns
from feira.functions.numbers import to_money
from feira.functions.orders import (
    CUSTOMER_DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_COL,
)
from feira.operators.dedupe import first_per_key
from feira.operators.skew import find_hot_keys, salted_join
from feira.plans.cleaning import with_types
from feira.sources.tables import DataFolder, Tables


class SourceView(NamedTuple):
    reads: tuple[str, ...]
    rows: Callable[[Tables], DataFrame]


def orders_complete(tables: Tables) -> DataFrame:
    orders = first_per_key(with_types(tables["orders"], "orders"), ["order_id"])
    customers = first_per_key(tables["customers"], ["customer_id"]).drop("line_no")
    hot_keys = find_hot_keys(tables["orders"], "customer_id")
    return salted_join(
        orders, customers, "customer_id", hot_keys, spread_by="order_id"
    ).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_status",
        PURCHASE_COL,
        CUSTOMER_DELIVERY_COL,
        ESTIMATED_DELIVERY_COL,
    )


def order_items_detail(tables: Tables) -> DataFrame:
    items = tables["order_items"]
    products = first_per_key(tables["products"], ["product_id"]).drop("line_no")
    hot_keys = find_hot_keys(items, "product_id")
    return salted_join(
        items, products, "product_id", hot_keys, spread_by="line_no"
    ).select(
        "line_no",
        "order_id",
        "order_item_id",
        "product_id",
        "product_category_name",
        "seller_id",
        "price",
        "freight_value",
        *alias_columns(total_value=to_money("price + freight_value")),
    )


SOURCE_VIEWS = {
    "v_orders_complete": SourceView(("orders", "customers"), orders_complete),
    "v_order_items_detail": SourceView(("order_items", "products"), order_items_detail),
}


def v_orders_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that match a customer, with the customer's raw person id, city and state."""
    return _register_source_view("v_orders_complete", DataFolder(spark, data_dir))


def v_order_items_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that match a product, with the product category and price plus freight."""
    return _register_source_view("v_order_items_detail", DataFolder(spark, data_dir))


def _register_source_view(name: str, tables: Tables) -> DataFrame:
    """Register the named view as a session-scoped temp view and return its DataFrame."""
    df = SOURCE_VIEWS[name].rows(tables)
    df.createOrReplaceTempView(name)
    return df
