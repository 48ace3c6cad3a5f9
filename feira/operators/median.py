"""Compute exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.operators.sizes import fits_broadcast
from feira.sources.scratch import materialize

BIN_BITS = 18

# True if the range of ``_rows`` ranks ending at ``_through`` contains either middle rank.
CONTAINS_MEDIAN_RANK = "2 * _through >= count AND 2 * (_through - _rows) <= count"


def exact_median(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` and ``median`` of a non-null integer column for each non-null key.

    Spark's ``median`` holds all of a group's values in one task. This uses two passes instead: a
    per-group histogram locates the bins containing the two middle ranks, and only the values in
    those bins are ranked. A bin spans 2**18 integers, so for values of up to 36 bits no window
    partition exceeds 2**18 rows, regardless of group size.
    """
    binned = df.withColumn("_bin", F.shiftright(value_col, BIN_BITS))
    bin_key = [*key, "_bin"]
    group_window = Window.partitionBy(*key)
    median_bins = materialize(
        binned.groupBy(*bin_key)
        .agg(*alias_columns(_rows="count(*)"))
        .withColumn("_through", F.sum("_rows").over(group_window.orderBy("_bin")))
        .withColumn("count", F.sum("_rows").over(group_window))
        .filter(CONTAINS_MEDIAN_RANK)
        .selectExpr(*bin_key, "count", "_through - _rows AS _before"),
        "middle_bins",
    )
    if fits_broadcast(median_bins):
        binned = binned.join(median_bins, bin_key, "left_semi")

    bin_window = Window.partitionBy(*bin_key).orderBy(value_col)
    return (
        binned.groupBy(*bin_key, value_col)
        .agg(*alias_columns(_rows="count(*)"))
        .join(median_bins, bin_key)
        .withColumn("_through", F.col("_before") + F.sum("_rows").over(bin_window))
        .filter(CONTAINS_MEDIAN_RANK)
        .groupBy(*key)
        .agg(*alias_columns(count="max(count)", median=f"avg({value_col})"))
    )
