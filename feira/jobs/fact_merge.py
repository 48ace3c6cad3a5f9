"""Incrementally merge changed orders into the order fact, preserving its surrogate keys."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feira.concurrency import run_parallel
from feira.functions.orders import PURCHASE_COL
from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.increments import (
    read_incremental_sources,
    is_populated,
    prune_dimensions,
    insert_missing_members,
    apply_order_updates,
    get_orders_with_children,
)
from feira.operators.merge import compute_upserts, key_after, with_audit_timestamps
from feira.operators.numbering import with_row_numbers
from feira.plans.calendars import (
    get_date_range,
    build_order_star_calendar,
    build_purchase_date_lookup,
    get_purchase_date_range,
)
from feira.plans.feeds import get_messages_for_updated_keys
from feira.plans.order_fact import (
    MISSING_REQUIRED_KEY,
    build_order_fact_rows,
    build_order_fact,
    log_dropped_orders,
)
from feira.sources.scratch import materialize, temporary_copies
from feira.sources.tables import Tables
from feira.sources.warehouse import TableFolder

MERGED_MEASURES = (
    "order_status",
    "items_count",
    "order_total_value",
    "total_payment",
    "review_score",
    "delivery_time_days",
    "is_delayed",
    "delay_days",
)


@temporary_copies()
def store_first_order_fact(
    tables: Tables, star: TableFolder, run_time: datetime
) -> None:
    """Load the order fact and date dimension using existing member keys, unless the fact has rows."""
    if not is_populated(star, "fct_orders"):
        star.replace(
            "dim_date",
            with_audit_timestamps(
                build_order_star_calendar(get_purchase_date_range(tables)), run_time
            ),
        )
        star.replace(
            "fct_orders",
            with_audit_timestamps(build_order_fact(tables, star), run_time),
        )


def initialize_order_star(
    tables: Tables, star: TableFolder, run_time: datetime
) -> None:
    insert_missing_members(tables, star, run_time)
    store_first_order_fact(tables, star, run_time)


def merge_order_fact(
    sources: Tables, star: TableFolder, run_time: datetime, number_by: str = "order_id"
) -> None:
    """Recompute the fact rows for a set of orders and apply the inserts, updates and deletes.

    ``sources`` contains only those orders and their child records. New orders get surrogate keys
    after the current maximum, ordered by ``number_by``.
    """
    fact_df = star["fct_orders"]
    orders_df = sources["orders"]
    tasks = {
        "next_key": partial(key_after, fact_df, "order_key"),
        "days": partial(add_missing_days, star, orders_df, run_time),
    }
    next_key = run_parallel(star.spark, tasks)["next_key"]

    derived_df = materialize(
        build_order_fact_rows(sources, prune_dimensions(sources, star)),
        "derived_orders",
    )
    log_dropped_orders(derived_df.filter(MISSING_REQUIRED_KEY).count())
    valid_df = derived_df.filter(f"NOT ({MISSING_REQUIRED_KEY})")
    existing_df = star.table("fct_orders").lookup(orders_df)
    changes_df = compute_upserts(
        valid_df,
        existing_df,
        ["order_id"],
        "order_key",
        next_key,
        run_time,
        [number_by],
    )
    star.upsert("fct_orders", changes_df)


def merge_order_updates(
    tables: Tables, star: TableFolder, run_time: datetime, since: datetime | None = None
) -> None:
    """Merge a batch's order change feed, limited to orders updated after ``since`` if given."""
    with temporary_copies():
        updates_df = get_messages_for_updated_keys(
            tables["order_updates"], "order_id", since, spread_by="update_id"
        )
        merge_order_fact(
            get_orders_with_children(apply_order_updates(updates_df, star), tables),
            star,
            run_time,
        )


def add_missing_days(star: TableFolder, orders: DataFrame, run_time: datetime) -> None:
    """Extend the date dimension to cover these orders, assigning keys after the current maximum."""
    dim_date_df = star["dim_date"]
    required_dates_df = orders.selectExpr(f"date({PURCHASE_COL}) AS full_date").union(
        dim_date_df.select("full_date")
    )
    new_dates_df = build_order_star_calendar(
        get_date_range(required_dates_df, "full_date")
    ).join(dim_date_df, "full_date", "left_anti")
    if not new_dates_df.isEmpty():
        keyed_df = with_row_numbers(
            new_dates_df,
            "date_key",
            ["full_date"],
            first=key_after(dim_date_df, "date_key"),
        )
        star.upsert("dim_date", with_audit_timestamps(keyed_df, run_time))


def fct_orders_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: datetime | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Merge order updates into the order fact and return the resulting orders.

    Existing orders keep their surrogate keys, and late-arriving orders get keys after the current
    maximum. Orders that no longer have a purchase timestamp or customer are deleted and logged.
    Missing dimension members are loaded first, as are the exported orders if the target has none.
    If the batch omits earlier records, ``staging_dir`` must point to the full set of records.
    """
    tables = read_incremental_sources(spark, data_dir, staging_dir)
    star = TableFolder(spark, target_dir)
    initialize_order_star(tables, star, run_time)
    merge_order_updates(tables, star, run_time, since)
    orders_df = star["fct_orders"].join(
        build_purchase_date_lookup(star["dim_date"]), "purchase_date_key"
    )
    return orders_df.select(
        "order_id", "order_key", "customer_key", "purchase_date", *MERGED_MEASURES
    )
