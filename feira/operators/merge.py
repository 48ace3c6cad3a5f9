"""Compute the minimal changes to sync a stored table with its source, with audit timestamps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions.times import timestamp
from feira.operators.numbering import with_row_numbers
from feira.sources.stored_table import DELETED_COLUMN

AUDIT_COLUMNS = ("created_at", "updated_at")


def with_created_at(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumn("created_at", timestamp(run_time))


def with_audit_timestamps(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, timestamp(run_time)))


def merge_action_at(run_time: datetime) -> Column:
    """Derive a row's merge action for the run at ``run_time`` from its audit timestamps."""
    return (
        F.when(F.col("created_at") == timestamp(run_time), "inserted")
        .when(F.col("updated_at") == timestamp(run_time), "updated")
        .otherwise("unchanged")
    )


def compute_upserts(
    source: DataFrame,
    stored: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    next_key: int,
    run_time: datetime,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows to upsert so that ``stored`` matches ``source``, omitting unchanged rows.

    Both inputs must cover the same subset of a table, with one row per ``natural_key``. An updated
    row keeps its surrogate key, ``created_at`` and any column missing from ``source``, and gets a
    new ``updated_at``. Inserted rows get surrogate keys starting at ``next_key``, ordered by
    ``order_by`` (whose columns need not be stored) or, by default, by natural key. Stored rows
    missing from ``source`` are returned with the ``_deleted`` flag set.
    """
    value_cols = [
        name
        for name in source.columns
        if name in stored.columns and name not in natural_key
    ]
    other_cols = [name for name in source.columns if name not in value_cols]
    new_values = source.select(*other_cols, F.struct(*value_cols).alias("_wanted"))
    changes = (
        stored.join(new_values, list(natural_key), "full")
        .withColumn("_is_stored", F.isnotnull(surrogate_key))
        .filter(~(F.col("_is_stored") & F.equal_null("_wanted", F.struct(*value_cols))))
        .withColumns(
            {name: F.expr(f"_wanted.{name}") for name in value_cols}
            | {
                "created_at": F.coalesce("created_at", timestamp(run_time)),
                "updated_at": timestamp(run_time),
                DELETED_COLUMN: F.isnull("_wanted"),
            }
        )
        .drop("_wanted")
    )
    # Sort inserts first so that their surrogate keys are consecutive.
    return (
        with_row_numbers(
            changes,
            "_number",
            ["_is_stored", *(order_by or natural_key)],
            first=next_key,
        )
        .withColumn(surrogate_key, F.coalesce(surrogate_key, "_number"))
        .drop("_number", "_is_stored")
    )


def key_after(stored: DataFrame, surrogate_key: str) -> int:
    """Return the next surrogate key: the stored maximum plus one, or 1 if there is none."""
    return (stored.agg(F.max(surrogate_key)).first()[0] or 0) + 1
