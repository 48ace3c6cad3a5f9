"""Update the SCD Type 2 dimensions from their change feed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.concurrency import run_parallel
from feira.functions.times import timestamp
from feira.jobs import DEFAULT_RUN_TIME
from feira.operators.merge import (
    AUDIT_COLUMNS,
    compute_upserts,
    key_after,
    with_audit_timestamps,
)
from feira.operators.skew import filter_by_keys
from feira.plans.feeds import get_messages_for_updated_keys
from feira.plans.history import (
    CUSTOMER_SCD2,
    HISTORY_START,
    PRODUCT_SCD2,
    SELLER_SCD2,
    Scd2Spec,
)
from feira.sources.scratch import materialize, temporary_copies
from feira.sources.tables import DataFolder, Tables
from feira.sources.warehouse import TableFolder


def initialize_history(
    history: Scd2Spec, tables: Tables, target: TableFolder, run_time: datetime
) -> None:
    """Write each exported member's initial version if the dimension does not exist yet."""
    if history.table not in target:
        target.replace(
            history.table,
            with_audit_timestamps(history.first_versions(tables), run_time),
        )


def merge_history_changes(
    history: Scd2Spec,
    tables: Tables,
    target: TableFolder,
    run_time: datetime,
    since: datetime | None = None,
    new_members_df: DataFrame | None = None,
) -> None:
    """Recompute the version history of changed members and write only the rows that differ.

    History is derived from the change messages of all batches, stored alongside the dimension.
    A late-arriving change can therefore split, shorten or delete closed versions, while remaining
    versions keep their surrogate keys. ``since`` limits processing to members with a message after
    that time. ``new_members_df`` contains initial versions that have not been written yet.
    """
    natural_key = history.member_id
    dimension_df = target[history.table]
    pending_df = get_messages_for_updated_keys(
        history.changes(tables), natural_key, since, spread_by="change_id"
    )
    changes_df = materialize(pending_df.dropDuplicates(["change_id"]), "changes")
    affected_ids_df = changes_df.select(natural_key)
    has_prior_messages = history.messages in target
    if new_members_df is not None:
        affected_ids_df = affected_ids_df.union(new_members_df.select(natural_key))
    tasks = {
        "messages": partial(target.upsert, history.messages, changes_df),
        "next_key": partial(key_after, dimension_df, history.key),
    }
    next_key = run_parallel(target.spark, tasks)["next_key"]
    if has_prior_messages:
        changes_df = filter_by_keys(
            target[history.messages], affected_ids_df, spread_by="change_id"
        )

    existing_df = filter_by_keys(dimension_df, affected_ids_df, spread_by=history.key)
    initial_versions_df = _filter_initial_versions(existing_df)
    if new_members_df is not None:
        initial_versions_df = initial_versions_df.drop(*AUDIT_COLUMNS).unionByName(
            new_members_df
        )
    versions_df = history.versions(initial_versions_df, changes_df, tables)
    target.upsert(
        history.table,
        compute_upserts(
            versions_df,
            existing_df,
            [natural_key, "valid_from"],
            history.key,
            next_key,
            run_time,
        ),
    )


def update_history(
    history: Scd2Spec,
    tables: Tables,
    target: TableFolder,
    run_time: datetime,
    since: datetime | None = None,
) -> None:
    """Update an SCD2 dimension with a batch's changes and newly exported members."""
    with temporary_copies():
        new_members_df = None
        if history.table in target and f"{history.kind}s" in tables:
            existing_df = _filter_initial_versions(target[history.table])
            source_df = history.first_versions(tables)
            new_members_df = materialize(
                source_df.join(existing_df, history.member_id, "left_anti"), "members"
            )
        initialize_history(history, tables, target, run_time)
        merge_history_changes(history, tables, target, run_time, since, new_members_df)


def dim_customers_history(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Update and return the SCD2 history of every customer's zip, city and state."""
    return _update_history(CUSTOMER_SCD2, spark, data_dir, target_dir, run_time, since)


def dim_sellers_history(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Update and return the SCD2 history of every seller's zip, city and state."""
    return _update_history(SELLER_SCD2, spark, data_dir, target_dir, run_time, since)


def dim_products_history(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Update and return the SCD2 history of every product's category and weight."""
    return _update_history(PRODUCT_SCD2, spark, data_dir, target_dir, run_time, since)


def _filter_initial_versions(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(F.col("valid_from") == timestamp(HISTORY_START))


def _update_history(
    history: Scd2Spec,
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None,
    run_time: datetime,
    since: datetime | None,
) -> DataFrame:
    tables = DataFolder(spark, data_dir)
    target = TableFolder(spark, target_dir)
    update_history(history, tables, target, run_time, since)
    return target[history.table].drop(*AUDIT_COLUMNS)
