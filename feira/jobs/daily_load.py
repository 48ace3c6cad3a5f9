"""Daily incremental load: upsert the order updates received since the last load."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feira.functions.times import timestamp
from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.run_log import RunLog
from feira.operators.merge import AUDIT_COLUMNS, merge_action_at, with_audit_timestamps
from feira.plans.history import HISTORY_START
from feira.plans.order_states import (
    ORDER_STATE_COLUMNS,
    get_latest_states,
    get_latest_updates,
)
from feira.reporting import observe_sums
from feira.sources.schemas import ORDER_VALUE_COLUMNS
from feira.sources.scratch import materialize, temporary_copies
from feira.sources.stored_table import StoredTable
from feira.sources.tables import DataFolder
from feira.sources.warehouse import TableFolder

log = logging.getLogger(__name__)

JOB_NAME = "daily_load"
ORDERS_TABLE = "orders"


def get_order_upserts(
    stored: StoredTable, updates_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the latest update for each order, unless the stored row is at least as recent.

    A newer update with unchanged values is still upserted, so that late-arriving updates are
    compared against it, but the order's ``updated_at`` is preserved.
    """
    latest_df = materialize(get_latest_updates(updates_df), "updates")
    row_image = F.struct(*ORDER_VALUE_COLUMNS)
    sequence_key = F.struct("changed_at", "update_id")
    existing_df = stored.lookup(latest_df).select(
        "order_id",
        row_image.alias("_image"),
        sequence_key.alias("_position"),
        *AUDIT_COLUMNS,
    )
    run_ts = timestamp(run_time)
    return (
        latest_df.join(existing_df, "order_id", "left")
        .filter(F.isnull("_position.changed_at") | (sequence_key > F.col("_position")))
        .select(
            *ORDER_STATE_COLUMNS,
            F.coalesce("created_at", run_ts).alias("created_at"),
            F.when(F.equal_null(row_image, "_image"), F.col("updated_at"))
            .otherwise(run_ts)
            .alias("updated_at"),
        )
    )


def split_at_watermark(
    updates_df: DataFrame, watermark: datetime | None
) -> tuple[DataFrame, DataFrame]:
    """Split updates into (processed, pending) at the start time of the last successful load."""
    log.info("Loading the updates received after %s.", watermark)
    is_pending = (
        F.lit(True)
        if watermark is None
        else F.col("received_at") > timestamp(watermark)
    )
    return updates_df.filter(~is_pending), updates_df.filter(is_pending)


def initialize_orders(
    export_df: DataFrame, earlier: DataFrame, target: TableFolder
) -> None:
    """Create the orders table as of the watermark if it does not exist."""
    if ORDERS_TABLE not in target:
        target.replace(
            ORDERS_TABLE,
            with_audit_timestamps(get_latest_states(export_df, earlier), HISTORY_START),
        )


def merge_orders(pending: DataFrame, target: TableFolder, run_time: datetime) -> int:
    """Upsert the pending updates and return the number of orders affected."""
    upserts_df = get_order_upserts(target.table(ORDERS_TABLE), pending, run_time)
    observation = Observation()
    target.upsert(ORDERS_TABLE, observe_sums(upserts_df, observation, orders="1"))
    log.info("Merged the updates of %d orders.", observation.get["orders"])
    return observation.get["orders"]


def daily_incremental_load(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the order updates received since the last successful daily load.

    Failed and incomplete runs do not advance the watermark, and upserts are idempotent, so an
    interrupted load can be rerun. If the target has no orders table, it is first initialized as of
    the watermark. Returns all orders, each with the ``action`` taken by this run.
    """
    tables = DataFolder(spark, data_dir)
    target = TableFolder(spark, target_dir)
    run_log = RunLog(target, earlier=tables)
    processed_df, pending_df = split_at_watermark(
        tables["order_updates"], run_log.last_success(JOB_NAME)
    )

    def merge_pending() -> int:
        initialize_orders(tables["orders"], processed_df, target)
        return merge_orders(pending_df, target, run_time)

    with temporary_copies():
        run_log.run(JOB_NAME, run_time, merge_pending)
    action = merge_action_at(run_time).alias("action")
    return target[ORDERS_TABLE].select(
        "order_id", *ORDER_VALUE_COLUMNS, *AUDIT_COLUMNS, action
    )
