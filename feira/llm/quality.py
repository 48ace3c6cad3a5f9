"""Quality filters with adaptive thresholds per language and source instead of fixed cut-offs.

Long words are normal in German and symbols are normal in source code. So every signal gets a
quantile sketch per language and source, and a document fails if it is far outside its group's
interquartile range (IQR). Unlike a fixed percentile cut-off, this drops almost nothing from a clean
corpus. Everything here uses the DataFrame API, and no text is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm import quantile_sketch
from feira.llm.columns import (
    WORD_PATTERN,
    group_key,
    evaluate_once,
    null_to_empty,
    words,
)
from feira.llm.copies import materialize_compact
from feira.operators.sizes import fits_broadcast
from feira.operators.skew import find_hot_keys, salted_join
from feira.sources.scratch import materialize_and_clean_up

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3
QUARTILES = (0.25, 0.75)

# Base rule for all groups: a document fails with fewer words or a higher share of repeated words.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of text metrics that flags high outliers, and low outliers too if ``two_sided``.

    ``min_spread`` is a lower bound on the IQR. Without it, a group in which nearly all documents
    have no symbols would reject any document that has one.
    """

    formula: str
    min_spread: float
    two_sided: bool = False


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars / n_words", 0.4, two_sided=True),
    "symbols": QualitySignal("n_symbols / n_words", 0.03),
    "capitals": QualitySignal("n_capitals / word_chars", 0.05),
    "repeated_lines": QualitySignal("n_dup_lines / n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words / n_words", 0.1),
}


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return the output of :func:`compute_text_metrics` with ``failed_signals`` and a ``kept`` flag.

    A signal fails if it is more than ``iqr_multiplier`` times the IQR outside the quartiles. Only
    documents that pass the base rule count towards the quartiles. A group with fewer than
    ``min_documents`` of those falls back to its language's quartiles, then to the corpus's. A null
    language or source is a regular value.
    """
    return _fit_and_apply_thresholds(
        compute_text_metrics(docs), iqr_multiplier, min_documents
    )


def drop_low_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    evaluated = _fit_and_apply_thresholds(
        compute_text_metrics(docs, F.struct("*").alias("doc")),
        iqr_multiplier,
        min_documents,
    )
    return evaluated.filter("kept").select("doc.*")


def compute_text_metrics(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the text metrics and ``base_failed`` for each row."""
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    text_columns = alias_columns(text=text, words=words(text), lines=lines)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        docs.select("doc_id", "lang", "source", *extra_columns, *text_columns)
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("text", "words", "lines")
        .withColumn("base_failed", F.expr(base_failed))
    )


def fit_thresholds(
    metrics: DataFrame, iqr_multiplier: float, min_documents: int
) -> DataFrame:
    """Return, per ``group``, a map from each signal to its ``low`` and ``high`` thresholds."""
    formulas = F.array(*(F.expr(signal.formula) for signal in QUALITY_SIGNALS.values()))
    values = F.map_from_arrays(F.lit(list(QUALITY_SIGNALS)), formulas)
    signals = metrics.filter("NOT base_failed").select(
        *alias_columns(language=group_key("lang"), group=group_key("lang", "source")),
        F.explode(values).alias("signal", "value"),
    )
    sketches = materialize_compact(
        quantile_sketch.build_sketch(signals, ["signal", "language", "group"], "value"),
        "sketches",
    )

    def estimate_quartiles(name: str, min_count: int, *keys: str) -> DataFrame:
        estimates = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, QUARTILES
        )
        return estimates.select(
            *keys, F.when(F.col("count") >= min_count, F.col("quantiles")).alias(name)
        )

    quartiles = F.coalesce("of_group", "of_language", "of_corpus")
    min_spreads = (
        F.when(F.col("signal") == name, QUALITY_SIGNALS[name].min_spread)
        for name in QUALITY_SIGNALS
    )
    margin = iqr_multiplier * F.greatest(quartiles[1] - quartiles[0], *min_spreads)
    bounds = F.struct(
        *alias_columns(low=quartiles[0] - margin, high=quartiles[1] + margin)
    )
    return (
        estimate_quartiles("of_group", min_documents, "signal", "language", "group")
        .join(
            estimate_quartiles("of_language", min_documents, "signal", "language"),
            ["signal", "language"],
        )
        # Corpus-level quartiles have one row per signal, so they are safe to broadcast.
        .join(F.broadcast(estimate_quartiles("of_corpus", 0, "signal")), "signal")
        .groupBy("group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias(
                "fences"
            )
        )
    )


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Check each row against its group's thresholds. If there are none, only the base rule applies."""

    def flag_outlier(name: str) -> Column:
        value = F.expr(QUALITY_SIGNALS[name].formula)
        bounds = F.col("fences")[name]
        is_outlier = (value > bounds["high"]) | (
            (value < bounds["low"]) & QUALITY_SIGNALS[name].two_sided
        )
        return F.when(~F.col("base_failed"), F.when(is_outlier, name))

    grouped = metrics.withColumn("group", group_key("lang", "source"))
    hot_keys = {} if fits_broadcast(thresholds) else find_hot_keys(grouped, "group")
    return (
        salted_join(grouped, thresholds, "group", hot_keys, "doc_id", "left")
        .withColumn(
            "failed_signals",
            F.array_compact(F.array(*map(flag_outlier, QUALITY_SIGNALS))),
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_signals) = 0"))
        .drop("group", "fences")
    )


def _fit_and_apply_thresholds(
    metrics: DataFrame, iqr_multiplier: float, min_documents: int
) -> DataFrame:
    metrics = materialize_compact(metrics, "measures")
    thresholds = materialize_and_clean_up(
        lambda: fit_thresholds(metrics, iqr_multiplier, min_documents), "fences"
    )
    return apply_thresholds(metrics, thresholds)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once, in O(n log n) time.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted by a short
    hash, with their position in the low bits. Only those with equal hashes are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        def filter_sorted(sorted_values: Column) -> Column:
            def is_duplicate(value: Column, index: Column) -> Column:
                return key(value).isin(
                    *(key(F.get(sorted_values, index + offset)) for offset in (-1, 1))
                )

            return F.filter(sorted_values, is_duplicate)

        return evaluate_once(F.sort_array(values), filter_sorted)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            *alias_columns(text=F.concat_ws(" ", *get_ngram(start)), start=start)
        )

    starts = F.sequence(F.lit(0), F.size(all_words) - REPEAT_NGRAM_SIZE)
    hashed = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = F.transform(
        find_duplicates(hashed, lambda packed: F.shiftright(packed, 32)), unpack_ngram
    )
    repeat_starts = find_duplicates(candidates, lambda candidate: candidate["text"])[
        "start"
    ]
    covered = F.flatten(
        F.transform(
            repeat_starts,
            lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1),
        )
    )
    return F.when(
        F.size(all_words) > REPEAT_NGRAM_SIZE, F.size(F.array_distinct(covered))
    ).otherwise(0)
