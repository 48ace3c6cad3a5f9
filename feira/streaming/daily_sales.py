"""Incrementally aggregate daily sales from the order and order item streams.

A stream-stream join would need a watermark or unbounded state, and could not retract an order
superseded by a late row with a lower ``line_no``. Instead, both streams update one stored row per
order. Each micro-batch subtracts its orders' previous rows from the totals and adds the new ones,
so the history is scanned for the affected orders but never shuffled or re-aggregated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import MONEY_TYPE, to_money, to_money_or_zero, sum_money
from feira.functions.orders import IS_SALE, PURCHASE_COL
from feira.plans.cleaning import CLEANING_RULES, normalise_columns
from feira.sources import files
from feira.sources.warehouse import TableFolder
from feira.streaming.landing import (
    MAX_FILES_PER_TRIGGER,
    read_table_stream,
    run_table_stream,
    get_checkpoint_dir,
)

# Per-order state: lowest line_no seen, purchase date (null unless a sale) and running item totals.
ORDER_SALES_SCHEMA = (
    f"order_id string, line_no bigint, purchase_date date, items bigint, revenue {MONEY_TYPE},"
    " batch_id bigint"
)
DAILY_SALES_SCHEMA = (
    f"purchase_date date, total_orders bigint, total_items_sold bigint, total_revenue {MONEY_TYPE},"
    " batch_id bigint"
)


def build_sales_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union orders and items into one schema. Only orders set ``line_no``, and only items ``value``."""
    purchase_date_expr = f"if({IS_SALE}, date({PURCHASE_COL}), NULL) AS purchase_date"
    order_events = normalise_columns(orders, "orders").selectExpr(
        "order_id", "line_no", purchase_date_expr
    )
    valid_items = items.filter(CLEANING_RULES["order_items"].valid)
    item_events = valid_items.selectExpr("order_id", "price + freight_value AS value")
    return order_events.unionByName(item_events, allowMissingColumns=True)


def apply_batch(target: TableFolder, events: DataFrame, batch_id: int) -> None:
    """Update the daily totals, then the per-order state. Each step skips already applied batches."""
    order_changes = _compute_order_changes(target, events, batch_id).persist()
    try:
        totals = target.get("daily_sales", DAILY_SALES_SCHEMA)
        # A batch that empties the totals leaves no batch_id to check. Replaying it is still safe:
        # it can only subtract orders from days that have none, and those days are not stored.
        if totals.filter(F.col("batch_id") == batch_id).isEmpty():
            target.replace(
                "daily_sales", _update_daily_totals(totals, order_changes, batch_id)
            )
        target.upsert("order_sales", order_changes.drop("old"))
    finally:
        order_changes.unpersist()


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Maintain order, unit and revenue totals per purchase date, including arbitrarily late data.

    Canceled and unavailable orders are excluded. Items are counted once their order has arrived.
    """
    target = TableFolder(spark, target_dir)
    if "order_sales" in target and not files.exists(
        spark, get_checkpoint_dir(target, "daily_sales")
    ):
        raise FileNotFoundError(
            f"{target.root} has totals, but no record of the files in them."
        )
    events = build_sales_events(
        read_table_stream(spark, data_dir, "orders", files_per_batch),
        read_table_stream(spark, data_dir, "order_items", files_per_batch),
    )
    run_table_stream(target, "daily_sales", events, partial(apply_batch, target), every)
    return target.get("daily_sales", DAILY_SALES_SCHEMA).drop("batch_id")


def _compute_order_changes(
    target: TableFolder, events: DataFrame, batch_id: int
) -> DataFrame:
    """Return the updated row for each order in the batch, with its previous row in struct ``old``."""
    batch_aggregates = events.groupBy("order_id").agg(
        *alias_columns(
            new_line="min(line_no)",
            new_date="min_by(purchase_date, line_no)",
            new_items="count(value)",
            new_revenue=to_money_or_zero("sum(value)"),
        )
    )
    state_table = target.table("order_sales")
    existing_orders = (
        state_table.lookup(batch_aggregates)
        if state_table.exists()
        else target.get("order_sales", ORDER_SALES_SCHEMA)
    )
    is_earliest_line = "old.line_no IS NULL OR new_line < old.line_no"
    return (
        batch_aggregates.join(
            existing_orders.selectExpr("order_id", "struct(*) AS old"),
            "order_id",
            "left",
        )
        .filter(f"old IS NULL OR old.batch_id < {batch_id}")
        .select(
            "order_id",
            *alias_columns(
                line_no="least(new_line, old.line_no)",
                purchase_date=f"if({is_earliest_line}, new_date, old.purchase_date)",
                items="new_items + coalesce(old.items, 0)",
                revenue=to_money("new_revenue + coalesce(old.revenue, 0)"),
                batch_id=f"{batch_id}L",
            ),
            "old",
        )
    )


def _update_daily_totals(
    totals: DataFrame, orders: DataFrame, batch_id: int
) -> DataFrame:
    additions = "purchase_date, 1, items, revenue"
    retractions = "old.purchase_date, -1, -old.items, -old.revenue"
    return (
        totals.drop("batch_id")
        .union(orders.selectExpr(f"stack(2, {additions}, {retractions})"))
        .filter("purchase_date IS NOT NULL")
        .groupBy("purchase_date")
        .agg(
            *alias_columns(
                total_orders="sum(total_orders)",
                total_items_sold="sum(total_items_sold)",
                total_revenue=sum_money("total_revenue"),
                batch_id=f"{batch_id}L",
            )
        )
        .filter("total_orders > 0")
    )
