"""Deduplicate by key, using an explicit ordering instead of physical row position.

Each task deduplicates locally before the shuffle, so a key with millions of duplicates reaches its
reducer as one row per task. The window-based variants rely on Spark's partial ``WindowGroupLimit``
for this. Null is treated as a regular key, and rows that tie in the ordering must be identical.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.operators.sieve import should_use_bloom_filter, split_duplicate_candidates


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: str = "line_no"
) -> DataFrame:
    """Return the first row per key, sorted by the SQL ``ORDER BY`` expression ``order``."""
    rank = F.expr(f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order})")
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def first_in_place(
    rows: DataFrame, key: Sequence[str], order: str = "line_no"
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, for callers that do not need partitioning by key.

    Only key hashes and duplicate candidates are shuffled, at the cost of three scans.
    """
    if not should_use_bloom_filter(rows):
        return first_per_key(rows, key, order)
    unique_rows, candidates = split_duplicate_candidates(rows, key)
    return unique_rows.unionByName(first_per_key(candidates, key, order))


def deduplicate_with_counts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest ``line_no`` per key, adding the key's row count as ``_copies``."""
    return (
        rows.groupBy(*key)
        .agg(*alias_columns(_first="min_by(struct(*), line_no)", _copies="count(*)"))
        .select("_first.*", "_copies")
    )
