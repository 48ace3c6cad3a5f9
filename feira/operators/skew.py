"""Detect hot keys and mitigate join skew with salting.

Adaptive query execution only splits a skewed partition if both join sides come directly from a
shuffle. That is not the case right after a deduplication or aggregation, so salting is needed.
"""

from collections.abc import Collection
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions import quoted
from feira.operators.sieve import (
    fits_bloom_filter,
    should_use_bloom_filter,
    prefilter_by_keys,
)
from feira.operators.sizes import fits_broadcast, hash_if_small, get_shuffle_partitions

# Maps each hot key of a column to its number of salt buckets.
HotKeys = dict[str | int | None, int]

# A key is hot once it would fill about a quarter of an average shuffle partition on its own. The
# sample is sized so that such a key appears SAMPLE_HITS times, giving it BASE_SALT_BUCKETS buckets.
HOT_KEYS_PER_PARTITION = 4
SAMPLE_HITS = 25
BASE_SALT_BUCKETS = 4

# Null keys never match, so no lookup rows are replicated regardless of the bucket count.
NULL_HOT_KEYS: HotKeys = {None: 4**10}


def find_hot_keys_by_column(df: DataFrame, *keys: str) -> dict[str, HotKeys]:
    """Return the values frequent enough to need salting in each key column, possibly including null.

    One sampled scan covers all columns, which must share a type. A table small enough to broadcast
    is not scanned at all. The sample size, number of hot keys and salt bucket counts scale with the
    number of shuffle partitions, not with table size. Hot keys only affect partitioning, so false
    positives and false negatives never change results.
    """
    hot_keys = {key: {} for key in keys}
    if fits_broadcast(df):
        return hot_keys
    sample_size = SAMPLE_HITS * HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df)
    frequent_values = (
        df.select(*keys)
        .sample(sample_size / max(df.count(), sample_size), seed=0)
        .unpivot([], list(keys), "key", "value")
        .groupBy("key", "value")
        .count()
        .filter(f"count >= {SAMPLE_HITS}")
    )
    for key, value, hits in frequent_values.collect():
        # Round up to a power of four to limit the number of distinct bucket counts.
        hot_keys[key][value] = BASE_SALT_BUCKETS * 4 ** ceil(log(hits / SAMPLE_HITS, 4))
    return hot_keys


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Return the hot keys of a single column. See :func:`find_hot_keys_by_column`."""
    return find_hot_keys_by_column(df, key)[key]


def null_safe_isin(key: str, values: Collection[str | int | None]) -> Column:
    """Build an ``IN`` predicate that treats null as a regular value."""
    string_literals = [quoted(value) for value in values if isinstance(value, str)]
    in_list = ", ".join(
        string_literals or (str(value) for value in values if value is not None)
    )
    in_predicate = f"{key} IN ({in_list})" if in_list else "false"
    return F.expr(f"if({key} IS NULL, {None in values}, {in_predicate})")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    hot_keys: HotKeys,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have one row per key, salting the ``hot_keys``.

    A hot key's rows are assigned to salt buckets by a hash of ``spread_by``, and its lookup row is
    replicated to each bucket. Unlike a random salt, the hash is deterministic on recomputation.
    Falls back to a plain join if there are no hot keys or Spark will broadcast ``lookup``.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, on, how)
    lookup = hash_if_small(lookup)
    if not hot_keys:
        return df.join(lookup, on, how)
    num_buckets = _salt_bucket_count(on, hot_keys)
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_buckets).cast("int")
    )
    replicated = lookup.filter(f"{on} IS NOT NULL").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, spread_by: str) -> DataFrame:
    """Semi-join ``df`` to the single-column ``keys_df``, shuffling few unmatched rows."""
    (key,) = keys_df.columns
    if fits_broadcast(keys_df):
        return df.join(keys_df, key, "left_semi")
    hot_keys = find_hot_keys(df, key)
    return salted_join(
        prefilter_by_keys(df, keys_df),
        keys_df.distinct(),
        key,
        hot_keys,
        spread_by,
        "left_semi",
    )


def filter_candidate_rows(
    df: DataFrame, keys_df: DataFrame, spread_by: str
) -> DataFrame:
    """Return a superset of :func:`filter_by_keys`, for callers that apply an exact join later.

    No rows are shuffled as long as the keys fit a Bloom filter. A small table is returned
    unfiltered to avoid shuffling a large key set.
    """
    if not fits_broadcast(keys_df):
        if fits_broadcast(df):
            return df
        if should_use_bloom_filter(df) and fits_bloom_filter(keys_df):
            return prefilter_by_keys(df, keys_df)
    return filter_by_keys(df, keys_df, spread_by)


def _salt_bucket_count(key: str, hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for a row, which is 1 unless its key is hot."""
    cases = (
        F.when(
            null_safe_isin(
                key, [value for value in hot_keys if hot_keys[value] == count]
            ),
            count,
        )
        for count in sorted(set(hot_keys.values()), reverse=True)
    )
    return F.coalesce(*cases, F.lit(1))
