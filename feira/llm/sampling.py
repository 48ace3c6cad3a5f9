"""Deterministic, size-limited stratified sampling for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.llm.copies import materialize_compact
from feira.operators.dedupe import first_per_key
from feira.operators.sizes import broadcast_if_small

# Cutoff levels per doubling of the sample key, so a sample is at most about 9% below its limit.
LEVELS_PER_DOUBLING = 8


def sample_bottom_k_per_class(
    df: DataFrame, label_col: str, sample_key: Column, max_per_class: int
) -> DataFrame:
    """Return up to ``max_per_class`` rows per class, taking the lowest ``sample_key`` values.

    Smaller classes are returned in full. Cutoffs come from a histogram of the sample keys alone, so
    no class is ranked in a single task and only sampled rows are shuffled. Rows are deduplicated by
    class and sample key. Rows with a null label are dropped.
    """
    keyed_df = df.filter(F.isnotnull(label_col)).withColumn("_draw", sample_key)
    level = F.ceil(LEVELS_PER_DOUBLING * F.log2(F.col("_draw") + 2.0**-60))
    cutoffs = materialize_compact(
        keyed_df.select(label_col, "_draw")
        .distinct()
        .groupBy(label_col, level.alias("_level"))
        .count()
        .withColumn(
            "_so_far",
            F.sum("count").over(Window.partitionBy(label_col).orderBy("_level")),
        )
        .filter(F.col("_so_far") <= max_per_class)
        .groupBy(label_col)
        .agg(F.max("_level").alias("_level")),
        "cutoffs",
    )
    sampled_df = keyed_df.join(broadcast_if_small(cutoffs), label_col).filter(
        level <= F.col("_level")
    )
    return first_per_key(
        sampled_df, [label_col, "_draw"], ", ".join(df.columns)
    ).select(df.columns)
