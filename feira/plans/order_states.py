"""Derive each order's latest state from the source snapshot and the change feed.

Each message contains the full order, so the latest one overwrites all earlier values, even with
nulls. Messages are ordered by event time, not arrival time.
"""

from pyspark.sql import DataFrame

from feira.operators.dedupe import first_in_place, first_per_key
from feira.plans.cleaning import clean_table, normalise_columns
from feira.sources.schemas import NEWEST_FIRST, ORDER_VALUE_COLUMNS
from feira.sources.tables import Tables

ORDER_STATE_COLUMNS = ("order_id", *ORDER_VALUE_COLUMNS, "update_id", "changed_at")


def get_initial_states(tables: Tables) -> DataFrame:
    """Return the cleaned orders as initial states, which any update supersedes."""
    null_cols = (
        "bigint(NULL) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
    )
    return clean_table(tables, "orders").selectExpr(
        "order_id", *ORDER_VALUE_COLUMNS, *null_cols
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest normalised update for each order in the feed."""
    latest = first_per_key(
        normalise_columns(updates, "orders"), ["order_id"], NEWEST_FIRST
    )
    return latest.select(*ORDER_STATE_COLUMNS)


def get_latest_states(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each order's latest update, or else its first source row with a null ``update_id``."""
    states = normalise_columns(
        orders.unionByName(updates, allowMissingColumns=True), "orders"
    )
    return first_in_place(states, ["order_id"], f"{NEWEST_FIRST}, line_no").select(
        *ORDER_STATE_COLUMNS
    )
