"""Incrementally load a new delivery into staging and both star schemas, preserving existing keys."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.concurrency import map_parallel
from feira.functions import alias_columns
from feira.functions.numbers import to_money_or_zero, sum_money
from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.increments import get_current_orders
from feira.jobs.item_merge import ensure_star_tables, merge_into_facts
from feira.jobs.load import invalid_references
from feira.operators.merge import (
    merge_action_at,
    with_created_at,
    with_audit_timestamps,
)
from feira.operators.sieve import prefilter_by_keys
from feira.operators.skew import filter_by_keys
from feira.operators.stacking import union_all
from feira.plans.calendars import build_purchase_date_lookup
from feira.plans.cleaning import with_types
from feira.plans.order_states import get_initial_states
from feira.plans.source_views import SOURCE_VIEWS
from feira.quality.references import FACT_FOREIGN_KEYS
from feira.reporting import create_report_df
from feira.sources import files, scratch
from feira.sources.lake import Lake
from feira.sources.schemas import EXPORTS
from feira.sources.tables import DataFolder, Tables
from feira.sources.warehouse import TableFolder

# Geolocation is excluded because it has no key to deduplicate redelivered rows on.
APPENDED_TABLES = [table for table in EXPORTS if table != "geolocation"]

REPORT_KEY_COLUMNS = (
    "order_id",
    "order_key",
    "customer_key",
    "product_key",
    "seller_key",
    "purchase_date",
)
REPORT_VALUE_COLUMNS = (
    "order_status",
    "items_count",
    "order_total_value",
    "total_payment",
    "review_score",
)


def load_new_exports(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append a delivery to the target's ``staging`` lake and merge it into both star schemas.

    Line numbers must continue from previous deliveries. New dimension members get surrogate keys
    after the existing ones, and records with a late-arriving member or order are included once it
    arrives. A missing star schema is built. The load is idempotent. Returns all orders with their
    item totals and the merge ``action`` applied by the run at ``run_time``.
    """
    root = target_dir or scratch.new_folder(spark, "etl")
    source = DataFolder(spark, data_dir)
    staging = Lake(spark, files.join(root, "staging"))
    star = TableFolder(spark, files.join(root, "warehouse"))
    if not any(table in source for table in APPENDED_TABLES):
        raise FileNotFoundError(f"{data_dir} holds no export.")
    delivery = {
        table: (
            source[table]
            if table in source
            else create_report_df(spark, [], EXPORTS[table].schema)
        )
        for table in APPENDED_TABLES
    }

    with scratch.temporary_copies():
        map_parallel(
            spark, APPENDED_TABLES, partial(append_records, delivery, staging, run_time)
        )
        if ensure_star_tables(staging, star, run_time):
            affected_orders = scratch.materialize(
                _find_affected_orders(delivery, staging, star), "orders"
            )
            merge_into_facts(
                affected_orders, staging, star, run_time, number_by="line_no"
            )
    if "orders" in star:
        new_orders = get_initial_states(staging).join(
            star["orders"], "order_id", "left_anti"
        )
        star.upsert("orders", with_audit_timestamps(new_orders, run_time))
    map_parallel(spark, FACT_FOREIGN_KEYS, partial(invalid_references, star))
    for name, view in SOURCE_VIEWS.items():
        view.rows(staging).createOrReplaceTempView(name)
    return _report_loaded_orders(star, run_time)


def append_records(
    delivery: Tables, staging: Lake, run_time: datetime, table: str
) -> None:
    """Append new records to staging. Fails if a line number is already staged with another ID."""
    export = EXPORTS[table]
    incoming_df = with_created_at(
        with_types(delivery[table].select(export.schema.names), table), run_time
    )
    if table not in staging:
        staging.replace(table, incoming_df)
        return
    join_keys = (
        ["line_no"] if "line_no" in incoming_df.columns else list(export.primary_key)
    )
    record_id = F.struct(
        *(F.expr(f"nullif(string({name}), '')") for name in export.primary_key)
    )
    staged_df = prefilter_by_keys(
        staging[table], incoming_df.select(*join_keys)
    ).select(*join_keys, record_id.alias("_staged"))
    joined_df = incoming_df.join(staged_df, join_keys, "left")
    conflict_error = F.raise_error(
        f"A line number of {table} has already been staged with another id."
    )
    is_new = F.when(F.isnull("_staged"), True).when(
        record_id == F.col("_staged"), False
    )
    staging.append(
        table,
        joined_df.filter(is_new.otherwise(conflict_error)).select(incoming_df.columns),
    )


def _find_affected_orders(
    delivery: Tables, staging: Lake, star: TableFolder
) -> DataFrame:
    """Return orders the delivery references directly or through a customer, product or seller.

    The delivery alone determines the selection, so a retry after a partial run finds the same orders.
    """
    orders = scratch.materialize(get_current_orders(staging, star), "orders")
    referencing_dfs = {"customer": orders} | dict.fromkeys(
        ("product", "seller"), staging["order_items"]
    )
    affected_dfs = [df for df in delivery.values() if "order_id" in df.columns] + [
        filter_by_keys(
            df, delivery[f"{dimension}s"].select(f"{dimension}_id"), "line_no"
        )
        for dimension, df in referencing_dfs.items()
    ]
    order_ids = scratch.materialize(
        union_all(df.select("order_id") for df in affected_dfs).distinct(), "ids"
    )
    return prefilter_by_keys(orders, order_ids).join(order_ids, "order_id", "left_semi")


def _report_loaded_orders(star: TableFolder, run_time: datetime) -> DataFrame:
    item_aggs = alias_columns(
        item_rows="count(*)", item_value=sum_money("total_order_value")
    )
    return (
        star["fct_orders"]
        .join(build_purchase_date_lookup(star["dim_date"]), "purchase_date_key")
        .join(
            star["fct_order_items"].groupBy("order_id").agg(*item_aggs),
            "order_id",
            "left",
        )
        .select(
            *REPORT_KEY_COLUMNS,
            *REPORT_VALUE_COLUMNS,
            *alias_columns(
                item_rows="coalesce(item_rows, 0)",
                item_value=to_money_or_zero("item_value"),
                action=merge_action_at(run_time),
            ),
        )
    )
