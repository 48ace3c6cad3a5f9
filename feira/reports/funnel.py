"""Order conversion funnel from purchase to delivery."""

from pyspark.sql import DataFrame, SparkSession

from feira.functions import alias_columns
from feira.functions.numbers import percent_of_rows
from feira.functions.orders import (
    APPROVAL_COL,
    CUSTOMER_DELIVERY_COL,
    CARRIER_DELIVERY_COL,
    IS_CANCELLED_OR_UNAVAILABLE,
    PURCHASE_COL,
)
from feira.plans.order_states import get_latest_states
from feira.sources.tables import DataFolder


def order_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, approved, shipped, delivered and lost orders by purchase month.

    Uses each order's latest state from the export and its change feed. An order that reached a
    stage counts toward all earlier stages, even if their timestamps are missing. It converts if
    it is delivered and not lost (cancelled or unavailable).
    """
    tables = DataFolder(spark, data_dir)
    has_converted = f"{CUSTOMER_DELIVERY_COL} IS NOT NULL AND ({IS_CANCELLED_OR_UNAVAILABLE}) IS NOT TRUE"
    return (
        get_latest_states(tables["orders"], tables["order_updates"])
        .filter(f"{PURCHASE_COL} IS NOT NULL")
        .groupBy(
            *alias_columns(year=f"year({PURCHASE_COL})", month=f"month({PURCHASE_COL})")
        )
        .agg(
            *alias_columns(
                placed="count(*)",
                approved=f"count(coalesce({CUSTOMER_DELIVERY_COL}, {CARRIER_DELIVERY_COL}, {APPROVAL_COL}))",
                shipped=f"count(coalesce({CUSTOMER_DELIVERY_COL}, {CARRIER_DELIVERY_COL}))",
                delivered=f"count({CUSTOMER_DELIVERY_COL})",
                lost=f"count_if({IS_CANCELLED_OR_UNAVAILABLE})",
                conversion_pct=percent_of_rows(has_converted),
            )
        )
        .orderBy("year", "month")
    )
