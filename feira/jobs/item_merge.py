"""Incrementally merge changed orders into the item fact and its two summary tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.concurrency import map_parallel, run_parallel
from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.fact_merge import merge_order_fact, store_first_order_fact
from feira.jobs.increments import (
    read_incremental_sources,
    is_populated,
    prune_dimensions,
    insert_missing_members,
    resolve_surrogate_keys,
    apply_order_updates,
    get_orders_with_children,
)
from feira.jobs.item_star import (
    SUMMARY_BUILDERS,
    fill_calendar,
    get_calendar_ranges,
    build_item_fact_for_star,
)
from feira.operators.merge import compute_upserts, key_after, with_audit_timestamps
from feira.operators.skew import find_hot_keys, filter_by_keys, salted_join
from feira.plans.calendars import get_purchase_date_range
from feira.plans.feeds import get_messages_for_updated_keys
from feira.plans.item_fact import ITEM_FACT_COLUMNS
from feira.plans.stars import item_star_in
from feira.sources.layout import MONTH
from feira.sources.schemas import TABLE_KEYS
from feira.sources.scratch import materialize, temporary_copies
from feira.sources.tables import Tables
from feira.sources.warehouse import TableFolder

# Keys of summary rows that a fact update may invalidate. Recorded before the update and cleared
# after the summaries are refreshed, so an interrupted run leaves no rows permanently stale.
STALE_SUMMARIES_TABLE = "stale_summaries"
STALE_KEY_COLUMNS = ("customer_key", "product_key", f"{MONTH} AS month")


def store_first_item_fact(
    tables: Tables, star: TableFolder, run_time: datetime
) -> None:
    """Load the item fact and each summary table if missing or empty, using existing member keys."""
    if not is_populated(star, "fct_order_items"):
        fill_calendar(star, get_calendar_ranges(star.spark, tables), run_time)
        star.replace(
            "fct_order_items",
            with_audit_timestamps(build_item_fact_for_star(tables, star), run_time),
        )

    def initialize_summary(table: str) -> None:
        if not is_populated(star, table):
            star.replace(
                table,
                with_audit_timestamps(
                    SUMMARY_BUILDERS[table](item_star_in(star).facts()), run_time
                ),
            )

    map_parallel(star.spark, SUMMARY_BUILDERS, initialize_summary)


def ensure_star_tables(tables: Tables, star: TableFolder, run_time: datetime) -> bool:
    """Load missing dimension members and facts. Return True if either fact was already populated."""
    had_populated_fact = is_populated(star, "fct_orders") or is_populated(
        star, "fct_order_items"
    )
    insert_missing_members(tables, star, run_time)
    with temporary_copies():
        sources = tables if had_populated_fact else resolve_surrogate_keys(tables, star)
        tasks = {
            "orders": partial(store_first_order_fact, sources, star, run_time),
            "items": partial(store_first_item_fact, sources, star, run_time),
        }
        run_parallel(star.spark, tasks)
    return had_populated_fact


def merge_item_fact(sources: Tables, star: TableFolder, run_time: datetime) -> None:
    """Recompute and merge the items for a set of orders, then refresh the affected summary rows.

    ``sources`` contains only those orders and their child records.
    """
    order_ids_df = sources["orders"].select("order_id")
    pruned_star = prune_dimensions(sources, star)
    tasks = {
        "wanted": lambda: materialize(
            build_item_fact_for_star(sources, pruned_star), "derived_items"
        ),
        "stored": lambda: materialize(
            filter_by_keys(star["fct_order_items"], order_ids_df, "order_fact_key"),
            "stored_items",
        ),
        "days": partial(
            fill_calendar, star, get_purchase_date_range(sources), run_time
        ),
    }
    derived_df, existing_df, _ = run_parallel(star.spark, tasks).values()
    affected_keys_df = derived_df.selectExpr(*STALE_KEY_COLUMNS).union(
        existing_df.selectExpr(*STALE_KEY_COLUMNS)
    )
    star.replace(
        STALE_SUMMARIES_TABLE,
        affected_keys_df.union(
            star.get(STALE_SUMMARIES_TABLE, affected_keys_df.schema)
        ).distinct(),
    )
    merge_rows(
        star, "fct_order_items", "order_fact_key", derived_df, existing_df, run_time
    )

    tasks = {
        "products": partial(_refresh_product_months, star, run_time),
        "customers": partial(_refresh_customers, star, run_time),
    }
    run_parallel(star.spark, tasks)
    star.truncate(STALE_SUMMARIES_TABLE)


def merge_into_facts(
    orders: DataFrame,
    tables: Tables,
    star: TableFolder,
    run_time: datetime,
    number_by: str = "order_id",
) -> None:
    """Merge the given order states into each fact table that exists in the star."""
    sources = get_orders_with_children(orders, tables)
    if "fct_orders" in star and "fct_order_items" in star:
        sources = resolve_surrogate_keys(sources, prune_dimensions(sources, star))
    tasks = {
        "fct_orders": partial(merge_order_fact, sources, star, run_time, number_by),
        "fct_order_items": partial(merge_item_fact, sources, star, run_time),
    }
    run_parallel(
        star.spark,
        {fact_table: task for fact_table, task in tasks.items() if fact_table in star},
    )


def merge_rows(
    star: TableFolder,
    table: str,
    key: str,
    wanted: DataFrame,
    stored: DataFrame,
    run_time: datetime,
) -> None:
    """Sync the ``stored`` subset of a table to ``wanted``. Matched rows keep their ``key``."""
    next_key = key_after(star[table], key)
    changes_df = compute_upserts(
        wanted.drop(key), stored, TABLE_KEYS[table], key, next_key, run_time
    )
    star.upsert(table, changes_df)


def item_fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: datetime | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Merge order updates into the item fact and both summary tables, and return the items.

    Each item is joined to its monthly product totals and customer totals. Existing rows keep their
    surrogate keys. If the target has no item star, it is first loaded from the exports.
    If the batch omits earlier records, ``staging_dir`` must point to the full set of records.
    """
    tables = read_incremental_sources(spark, data_dir, staging_dir)
    star = TableFolder(spark, target_dir)
    with temporary_copies():
        insert_missing_members(tables, star, run_time)
        store_first_item_fact(tables, star, run_time)
        updates_df = get_messages_for_updated_keys(
            tables["order_updates"], "order_id", since, spread_by="update_id"
        )
        merge_item_fact(
            get_orders_with_children(apply_order_updates(updates_df, star), tables),
            star,
            run_time,
        )

    items_df = star["fct_order_items"].withColumn(
        "product_month", _product_month_key(MONTH)
    )
    monthly_totals_df = star["fct_sales_monthly"].select(
        _product_month_key("100 * year + month"),
        F.col("total_quantity").alias("month_quantity"),
        F.col("total_revenue").alias("month_revenue"),
    )
    customer_totals_df = star["fct_customer_summary"].selectExpr(
        "customer_key",
        "total_orders AS customer_orders",
        "total_spent AS customer_spent",
    )
    joined_df = items_df
    for totals_df in (monthly_totals_df, customer_totals_df):
        join_key = totals_df.columns[0]
        joined_df = salted_join(
            joined_df,
            totals_df,
            join_key,
            find_hot_keys(items_df, join_key),
            "order_fact_key",
            "left",
        )
    return joined_df.select(
        *ITEM_FACT_COLUMNS,
        *monthly_totals_df.columns[1:],
        *customer_totals_df.columns[1:],
    )


def _product_month_key(month: str) -> Column:
    """Combine the product key and a ``yyyyMM`` month into a single numeric join key."""
    return F.expr(f"1000000L * product_key + ({month})").alias("product_month")


def _refresh_product_months(star: TableFolder, run_time: datetime) -> None:
    stale_keys_df = star[STALE_SUMMARIES_TABLE].select(_product_month_key("month"))

    def filter_by_stale_keys(df: DataFrame, month: str, salt_col: str) -> DataFrame:
        keyed_df = df.withColumn("product_month", _product_month_key(month))
        return filter_by_keys(keyed_df, stale_keys_df, salt_col).drop("product_month")

    stale_months = [
        row.month
        for row in star[STALE_SUMMARIES_TABLE].select("month").distinct().collect()
    ]
    items_df = item_star_in(star).facts().filter(F.col(MONTH).isin(stale_months))
    summary_df = SUMMARY_BUILDERS["fct_sales_monthly"](
        filter_by_stale_keys(items_df, MONTH, "order_fact_key")
    )
    existing_df = filter_by_stale_keys(
        star["fct_sales_monthly"], "100 * year + month", "sales_monthly_key"
    )
    merge_rows(
        star,
        "fct_sales_monthly",
        "sales_monthly_key",
        summary_df,
        existing_df,
        run_time,
    )


def _refresh_customers(star: TableFolder, run_time: datetime) -> None:
    stale_keys_df = star[STALE_SUMMARIES_TABLE].select("customer_key")
    items_df = filter_by_keys(
        item_star_in(star).facts(), stale_keys_df, "order_fact_key"
    )
    summary_df = SUMMARY_BUILDERS["fct_customer_summary"](items_df)
    existing_df = filter_by_keys(
        star["fct_customer_summary"], stale_keys_df, "customer_summary_key"
    )
    merge_rows(
        star,
        "fct_customer_summary",
        "customer_summary_key",
        summary_df,
        existing_df,
        run_time,
    )
