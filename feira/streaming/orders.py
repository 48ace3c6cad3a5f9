"""Streaming jobs that maintain the order tables.

Both tables deduplicate an order's rows by a precedence rule. Batches can therefore be written
without reading the table, and neither arrival order nor replays affect the result.
"""

from pyspark.sql import DataFrame, SparkSession

from feira.plans.cleaning import clean_table, normalise_columns
from feira.plans.order_states import get_initial_states, get_latest_updates
from feira.sources.tables import DataFolder
from feira.sources.warehouse import TableFolder
from feira.streaming.landing import (
    MAX_FILES_PER_TRIGGER,
    read_table_stream,
    run_table_stream,
)


def stream_orders_ingest(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Ingest and clean order exports as they arrive, keeping the first row for each order.

    The first row is the one with the lowest ``line_no``, regardless of arrival order.
    """
    target = TableFolder(spark, target_dir)
    raw_orders = read_table_stream(spark, data_dir, "orders", files_per_batch)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        target.upsert("landed_orders", clean_table({"orders": batch}, "orders"))

    run_table_stream(target, "landed_orders", raw_orders, upsert_batch, every)
    return target.get("landed_orders", normalise_columns(raw_orders, "orders").schema)


def stream_order_upserts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Upsert each order's latest state from the change feed, handling late and duplicate events.

    A new table is seeded with the exported orders, which have no ``update_id`` or ``changed_at``.
    """
    target = TableFolder(spark, target_dir)
    if "order_states" not in target:
        target.replace("order_states", get_initial_states(DataFolder(spark, data_dir)))

    def upsert_batch(batch: DataFrame, _: int) -> None:
        target.upsert("order_states", get_latest_updates(batch))

    updates = read_table_stream(spark, data_dir, "order_updates", files_per_batch)
    run_table_stream(target, "order_states", updates, upsert_batch, every)
    return target["order_states"]
