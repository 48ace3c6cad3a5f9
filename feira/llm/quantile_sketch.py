"""Mergeable quantile sketches stored as DataFrames of bucket counts.

Implements DDSketch (Masson et al., 2019): values are counted in geometrically growing buckets,
which bounds the relative error of each quantile. Sketches are merged by summing counts, so the
result is independent of partitioning and task retries.
"""

from collections.abc import Sequence
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.columns import prefix_scan

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Smaller values are clamped to this minimum. The range up to 1e9 needs fewer than 2,100 buckets.
MIN_INDEXABLE_VALUE = 1e-9


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the row ``count`` per key and ``bucket``. Values must be non-null and non-negative."""
    bucket = F.ceil(
        F.log(F.greatest(value_col, F.lit(MIN_INDEXABLE_VALUE)))
        / log(BUCKET_GROWTH_FACTOR)
    )
    return df.groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into coarser groups. Equivalent to building them from the original rows."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each key's value ``count`` and an array of ``quantiles`` at ``probabilities``."""

    def estimate_quantile(probability: Column) -> Column:
        bucket_index = F.size(
            F.filter(
                "reached",
                lambda running_count: running_count / F.col("count") < probability,
            )
        )
        return (
            F.pow(BUCKET_GROWTH_FACTOR, F.get("buckets.bucket", bucket_index))
            * 2
            / (1 + BUCKET_GROWTH_FACTOR)
        )

    return (
        sketches.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets"))
        .withColumn("reached", prefix_scan(F.col("buckets.count"), add))
        .withColumn("count", F.array_max("reached"))
        .select(
            *keys,
            "count",
            F.transform(F.lit(list(probabilities)), estimate_quantile).alias(
                "quantiles"
            )
        )
    )
