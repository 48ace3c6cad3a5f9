"""Upsample or downsample the documents of each source to reach the target mixture proportions.

Uses only the DataFrame API. Only the per-source totals are shuffled by source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm.columns import group_key, deterministic_uniform, word_count
from feira.llm.copies import materialize_compact
from feira.operators.numbering import with_row_numbers
from feira.operators.sizes import fits_broadcast
from feira.operators.skew import find_hot_keys, salted_join
from feira.sources.scratch import materialize_and_clean_up

# Either a mapping from source to weight (0 for unlisted sources), or a sequence of weights cycled
# over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# One long document can push a small source far from its target, so try this many seeds per source
# and keep the one whose sampled size is closest.
NUM_CANDIDATE_SEEDS = 16


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``source_size`` and ``target`` in words, sampling ``rate`` and ``seed`` per ``source``.

    A budget of ``volume`` times the total word count is allocated to the sources by weight. Each
    source is capped at ``max_rate`` times its own size, and the excess is redistributed to the
    others by weight. Null is treated as a regular source. A source with no words has rate 0.
    """

    def build_plan() -> DataFrame:
        doc_sizes = materialize_compact(
            docs.select(*_sampling_columns(), F.col("source").cast("string")), "sizes"
        )
        totals = doc_sizes.groupBy("key", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = _assign_source_weights(totals, weights)
        allocation = F.col("weight") * _solve_words_per_weight(
            sources, volume, max_rate
        )
        source_rates = sources.withColumn(
            "target", F.least(allocation, max_rate * F.col("source_size"))
        )
        source_rates = source_rates.withColumn(
            "rate", F.expr("coalesce(try_divide(target, source_size), 0)")
        )
        return source_rates.join(
            _select_best_seeds(doc_sizes, source_rates, seed), "key"
        ).select("source", "source_size", "target", "rate", "seed")

    return materialize_and_clean_up(build_plan, "mix")


def sample_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct, with its ``size``, its source's plan and ``copies``.

    A document gets ``floor(rate)`` copies, plus one more with probability equal to the fractional
    part of the rate. Sampling uses a hash of the ID and text, so results are consistent across
    reruns and duplicate rows. Documents whose source is not in the plan are dropped.
    """
    keyed_docs = docs.select(F.struct("*").alias("doc"), *_sampling_columns())
    with_plan = _join_sources(keyed_docs, plan.withColumn("key", group_key("source")))
    return with_plan.withColumn("copies", _sample_copy_count(F.col("seed"))).drop(
        "key", "identity"
    )


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row, unchanged, as many times as :func:`sample_copy_counts` specifies."""
    repeated = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return sample_copy_counts(docs, plan).select("doc", repeated).select("doc.*")


def _sampling_columns() -> list[Column]:
    doc_hash = F.xxhash64("doc_id", "text")
    return alias_columns(
        key=group_key("source"), identity=doc_hash, size=word_count("text")
    )


def _sample_copy_count(seed: Column) -> Column:
    base_copies = F.floor("rate")
    return base_copies + (
        deterministic_uniform("identity", seed) < F.col("rate") - base_copies
    ).cast("long")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    hot_keys = {} if fits_broadcast(sources) else find_hot_keys(df, "key")
    return salted_join(df, sources, "key", hot_keys, "identity")


def _assign_source_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return materialize_compact(totals, "sources").withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(0.0))
        )
    with_null_flag = totals.withColumn("is_null", F.isnull("source"))
    weight_cycle = F.lit([float(weight) for weight in weights])
    numbered = with_row_numbers(with_null_flag, "place", ["is_null", "source"], first=0)
    return numbered.withColumn("weight", weight_cycle[F.col("place") % len(weights)])


def _solve_words_per_weight(
    sources: DataFrame, volume: float, max_rate: float
) -> float:
    """Find the words per unit weight by water-filling, so uncapped sources absorb the excess."""
    cap = max_rate * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (updated := (volume * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = updated


def _select_best_seeds(
    doc_sizes: DataFrame, source_rates: DataFrame, seed: int
) -> DataFrame:
    candidate_seeds = [
        F.lit(seed * NUM_CANDIDATE_SEEDS + offset).cast("long")
        for offset in range(NUM_CANDIDATE_SEEDS)
    ]
    seed_errors = (
        F.struct(
            F.abs(
                F.sum(F.col("size") * _sample_copy_count(candidate)) - F.max("target")
            ),
            candidate.alias("seed"),
        )
        for candidate in candidate_seeds
    )
    return (
        _join_sources(doc_sizes, source_rates.select("key", "target", "rate"))
        .groupBy("key")
        .agg(F.array_min(F.array(*seed_errors))["seed"].alias("seed"))
    )
