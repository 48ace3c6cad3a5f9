"""Shared helpers for incremental fact loads: maintain dimensions and select orders to recompute."""

import logging
from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feira.concurrency import map_parallel
from feira.operators.merge import key_after, with_audit_timestamps
from feira.operators.numbering import with_row_numbers
from feira.operators.sieve import prefilter_by_keys
from feira.operators.sizes import fits_broadcast
from feira.operators.skew import filter_candidate_rows
from feira.plans.cleaning import clean_table, with_types
from feira.plans.dimensions import (
    DIMENSION_TABLES,
    dimension,
    listed,
    members,
    surrogate_keys,
)
from feira.plans.history import mark_as_current
from feira.plans.order_fact import get_dimension_keys, with_item_dimension_keys
from feira.plans.order_states import get_latest_updates
from feira.plans.orders import with_customer
from feira.sources.schemas import EXPORTS, FEEDS, ORDER_VALUE_COLUMNS
from feira.sources.scratch import materialize, temporary_copies
from feira.sources.tables import DataFolder, Tables
from feira.sources.warehouse import TableFolder

log = logging.getLogger(__name__)

# Stores the latest message per order across all batches, since a feed may not retain old messages.
LATEST_MESSAGES_TABLE = "order_messages"

REVIEW_COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")


def read_incremental_sources(
    spark: SparkSession, data_dir: str, staging_dir: str | None
) -> Tables:
    """Read a batch's change feeds and the source tables needed to recompute its orders.

    The source tables must contain all records to date. If the batch has only the latest records,
    pass ``staging_dir`` to read the staged tables instead.
    """
    batch = DataFolder(spark, data_dir)
    if not staging_dir:
        return batch
    staging = DataFolder(spark, staging_dir)
    exports = {table: staging[table] for table in EXPORTS if table in staging}
    return exports | {table: batch[table] for table in FEEDS if table in batch}


def is_populated(star: TableFolder, table: str) -> bool:
    """Return whether the table exists and has rows. A fact truncated by a reload must be rebuilt."""
    return table in star and not star[table].isEmpty()


def insert_missing_members(
    tables: Tables, star: TableFolder, run_time: datetime
) -> None:
    """Insert new customers, products and sellers into the dimensions, preserving existing keys."""

    def load_dimension(entity: str) -> None:
        table = DIMENSION_TABLES[entity]
        if table in star:
            _insert_new_members(tables, star, entity, run_time)
        elif entity == "product" and "category_translation" not in tables:
            log.warning(
                "Without category names, dim_products is stored with its keys alone."
            )
            star.replace(
                table, with_audit_timestamps(surrogate_keys(tables, entity), run_time)
            )
        else:
            star.replace(
                table, with_audit_timestamps(dimension(tables, entity), run_time)
            )

    with temporary_copies():
        map_parallel(star.spark, DIMENSION_TABLES, load_dimension)


def apply_order_updates(updates_df: DataFrame, star: TableFolder) -> DataFrame:
    """Upsert the latest update messages and return the current state of each affected order."""
    latest_df = materialize(get_latest_updates(updates_df), "updates")
    has_prior_messages = LATEST_MESSAGES_TABLE in star
    star.upsert(LATEST_MESSAGES_TABLE, latest_df)
    if has_prior_messages:
        latest_df = materialize(
            star.table(LATEST_MESSAGES_TABLE).lookup(latest_df), "updates"
        )
    return _messages_to_orders(latest_df)


def get_current_orders(tables: Tables, star: TableFolder) -> DataFrame:
    """Return each order from its latest stored message, falling back to the cleaned export."""
    source_df = clean_table(tables, "orders", in_place=True)
    if LATEST_MESSAGES_TABLE not in star:
        return source_df
    updated_df = _messages_to_orders(star[LATEST_MESSAGES_TABLE])
    return source_df.join(updated_df, "order_id", "left_anti").unionByName(updated_df)


def get_orders_with_children(
    orders_df: DataFrame, tables: Tables
) -> dict[str, DataFrame]:
    """Return source tables limited to these orders and their related items, payments and reviews.

    Child tables omit timestamp and comment columns, which the facts do not use. They may include a
    few rows of other orders, which are dropped by the join to these orders when facts are built.
    """

    def filter_child_table(table: str) -> DataFrame:
        source_df = tables[table].drop(*EXPORTS[table].times, *REVIEW_COMMENT_COLUMNS)
        candidates_df = filter_candidate_rows(
            source_df, orders_df.select("order_id"), spread_by="line_no"
        )
        if table == "order_reviews":
            # Whether a review is kept depends on all rows with its review_id, even in other orders.
            review_ids_df = materialize(candidates_df.select("review_id"), "review_ids")
            candidates_df = filter_candidate_rows(
                source_df, review_ids_df, spread_by="line_no"
            )
        return materialize(candidates_df, table)

    child_tables = ("order_items", "order_payments", "order_reviews")
    return {"orders": orders_df} | map_parallel(
        orders_df.sparkSession, child_tables, filter_child_table
    )


def prune_dimensions(sources: Tables, star: Tables) -> Tables:
    """Return the star with dimensions pruned to approximately the IDs and keys the sources need."""

    def prune_dimension(entity: str) -> DataFrame:
        source_df = sources["orders" if entity == "customer" else "order_items"]
        keys_df = get_dimension_keys(star, entity)
        return (
            keys_df
            if f"{entity}_key" in source_df.columns
            else prefilter_by_keys(keys_df, source_df.select(f"{entity}_id"))
        )

    return ChainMap(
        {table: prune_dimension(entity) for entity, table in DIMENSION_TABLES.items()},
        star,
    )


def resolve_surrogate_keys(tables: Tables, star: Tables) -> Tables:
    """Replace natural keys in the source tables with surrogate keys, looked up once for both facts.

    A table is left unchanged if all its dimensions can be broadcast, as its joins need no shuffle.
    """
    entities_by_table = {"orders": ["customer"], "order_items": ["product", "seller"]}

    def resolve_table_keys(table: str) -> DataFrame:
        df, export = tables[table], EXPORTS[table]
        df = df.select(*(name for name in export.schema.names if name in df.columns))
        if table == "orders":
            df = with_customer(
                with_types(df, table), get_dimension_keys(star, "customer"), tables
            )
        else:
            df = with_item_dimension_keys(
                df.drop(*export.times), star, tables, spread_by="line_no"
            )
        return materialize(
            df.drop(*(f"{entity}_id" for entity in entities_by_table[table])),
            f"keyed_{table}",
        )

    def needs_shuffle(table: str) -> bool:
        return not all(
            fits_broadcast(get_dimension_keys(star, entity))
            for entity in entities_by_table[table]
        )

    spark = tables["orders"].sparkSession
    tables_to_resolve = [table for table in entities_by_table if needs_shuffle(table)]
    return (
        ChainMap(map_parallel(spark, tables_to_resolve, resolve_table_keys), tables)
        if tables_to_resolve
        else tables
    )


def _insert_new_members(
    tables: Tables, star: TableFolder, entity: str, run_time: datetime
) -> None:
    table = DIMENSION_TABLES[entity]
    natural_key = f"{entity}_id"
    surrogate_key = f"{entity}_key"
    existing_df = star[table]
    if f"{entity}s" not in tables:
        return
    unmatched_df = listed(tables, entity).join(existing_df, natural_key, "left_anti")
    new_ids_df = materialize(unmatched_df.select(natural_key), "new_ids")
    if new_ids_df.isEmpty():
        return
    has_only_keys = (
        entity == "product" and "product_category_name" not in existing_df.columns
    )
    filtered_tables = ChainMap(
        {f"{entity}s": prefilter_by_keys(tables[f"{entity}s"], new_ids_df)}, tables
    )
    source_df = (listed if has_only_keys else members)(filtered_tables, entity)
    new_members_df = source_df.join(
        prefilter_by_keys(existing_df, new_ids_df), natural_key, "left_anti"
    )
    keyed_df = with_row_numbers(
        new_members_df,
        surrogate_key,
        order_by=[surrogate_key],
        first=key_after(existing_df, surrogate_key),
    )
    star.upsert(
        table, with_audit_timestamps(mark_as_current(keyed_df, run_time), run_time)
    )


def _messages_to_orders(messages_df: DataFrame) -> DataFrame:
    return messages_df.selectExpr(
        "update_id AS line_no", "order_id", *ORDER_VALUE_COLUMNS
    )
