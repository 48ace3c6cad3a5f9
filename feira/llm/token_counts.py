"""Exact document length histogram, for quantiles and truncation stats at any context limit.

The corpus is tokenized once. Tasks pre-aggregate by length before the shuffle, and a corpus of n
tokens has fewer than sqrt(2n) + 1 distinct lengths, so all downstream steps run on a small table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm.copies import materialize_compact

# Suffix sums are computed within bands of 2**7 lengths, then across the band totals.
BAND_BITS = 7


def compute_length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its document count ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` sum over lengths greater than or equal to this one.
    ``total_docs`` and ``total_tokens`` are corpus totals. ``quantile`` is the fraction of documents
    at or below this length, and ``truncated_tokens`` is the total if all are truncated to it.
    ``token_counts`` has one row per document, including duplicates; a null length counts as 0.
    """
    lengths = token_counts.selectExpr("bigint(coalesce(n_tokens, 0)) AS n_tokens")
    bins = materialize_compact(
        lengths.groupBy("n_tokens").agg(*alias_columns(n_docs="count(*)")), "lengths"
    )
    banded = bins.selectExpr(
        "*", "n_tokens * n_docs AS tokens", f"shiftright(n_tokens, {BAND_BITS}) AS band"
    )
    higher_bands_window = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_bands_window = higher_bands_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = banded.groupBy("band").agg(
        *alias_columns(n_docs="sum(n_docs)", tokens="sum(tokens)")
    )
    cross_band_sums = alias_columns(
        docs_above=F.coalesce(F.sum("n_docs").over(higher_bands_window), F.lit(0)),
        tokens_above=F.coalesce(F.sum("tokens").over(higher_bands_window), F.lit(0)),
        total_docs=F.sum("n_docs").over(all_bands_window),
        total_tokens=F.sum("tokens").over(all_bands_window),
    )
    within_band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    return (
        banded.join(band_totals.select("band", *cross_band_sums), "band")
        .withColumn(
            "docs_at_least",
            F.col("docs_above") + F.sum("n_docs").over(within_band_window),
        )
        .withColumn(
            "tokens_at_least",
            F.col("tokens_above") + F.sum("tokens").over(within_band_window),
        )
        .selectExpr(
            "n_tokens",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
            "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
            "total_docs",
            "total_tokens",
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each requested ``share`` of the documents."""
    quantile_structs = (
        F.struct(
            *alias_columns(
                share=f"{probability}D",
                n_tokens=f"min(if(quantile >= {probability}D, n_tokens, NULL))",
            )
        )
        for probability in probabilities
    )
    return histogram.agg(F.array(*quantile_structs).alias("answers")).select(
        F.inline("answers")
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``."""

    def build_totals_struct(limit: int) -> Column:
        docs_over_limit, their_tokens = (
            f"coalesce(max(if(n_tokens > {limit}, {total_col}, 0)), 0)"
            for total_col in ("docs_at_least", "tokens_at_least")
        )
        tokens_lost = f"({their_tokens} - {limit} * {docs_over_limit})"
        tokens_kept = f"coalesce(max(total_tokens), 0) - {tokens_lost}"
        return F.struct(
            *alias_columns(
                context_limit=f"{limit}L",
                docs_cut=docs_over_limit,
                tokens_kept=tokens_kept,
                tokens_lost=tokens_lost,
            )
        )

    return histogram.agg(
        F.array(*map(build_totals_struct, limits)).alias("answers")
    ).select(F.inline("answers"))
