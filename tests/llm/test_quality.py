"""Test quality metrics against a pure-Python reference, and per-group quality thresholds."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from feira.llm import quantile_sketch, queries
from feira.llm.quality import drop_low_quality, evaluate_quality
from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_corpus,
    generate_words,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_counts_match_reference_over_full_text(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "c\n", "\n", " \n", "<é> ", "\r\n", "🙂", "d\t", "a b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x x x",
        "x x x x",
        " ".join(generate_words(rng, 150_000)),
        "la " * 50_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    quality_df = evaluate_quality(make_corpus(spark, rows))
    assert_same_rows(
        quality_df.select(*COUNT_COLUMNS, "base_failed").collect(),
        [compute_expected_counts(*row) for row in rows],
    )
    assert quality_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_uses_group_thresholds_with_fallback_to_broader_group(strained):
    rng = Random(2)

    def make_text(suffix: str = "") -> str:
        return " ".join(word + suffix for word in generate_words(rng, 80))

    baseline_rows = [(make_text(), "en", "news") for _ in range(400)] + [
        (make_text("#"), "en", None) for _ in range(40)
    ]
    baseline_rows += [(make_text("ungen"), "de", "news") for _ in range(40)]
    expected_failures = {
        (make_text("#"), "en", "news"): ["symbols"],
        (make_text("#"), "en", None): [],
        (make_text("ungen"), "en", "news"): ["word_length"],
        (make_text("ungen"), "de", "rare"): [],
        (make_text(), "de", "news"): ["word_length"],
        (make_text().upper(), None, "rare"): ["capitals"],
    }
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*expected_failures, *baseline_rows])
    ]
    quality_df = evaluate_quality(make_corpus(strained, rows), min_documents=30)
    rejected = collect_by_key(quality_df.filter("NOT kept"), "doc_id", "failed_signals")
    assert rejected == {
        doc_id: signals
        for doc_id, signals in enumerate(expected_failures.values())
        if signals
    }


def test_drop_low_quality_preserves_all_columns(spark):
    valid_row = (1, " ".join(generate_words(Random(3), 60)))
    docs = make_corpus(spark, [valid_row, valid_row, (2, "too short"), (3, None)])
    assert drop_low_quality(docs).collect() == docs.filter("doc_id = 1").collect()


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 5000)
    probabilities = [0.1, 0.5, 0.99]
    df = spark.createDataFrame(enumerate(values.tolist()), "id int, value double")
    sketches_df = quantile_sketch.build_sketch(
        df.selectExpr("id % 7 AS part", "value"), ["part"], "value"
    )
    count, estimates = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(sketches_df, []), [], probabilities
    ).first()
    exact = np.quantile(values, probabilities, method="inverted_cdf")
    assert (count, estimates) == (
        5000,
        pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert evaluate_quality(make_corpus(spark, [])).isEmpty()


def test_quality_rules_query_agrees_with_quality_labels(spark, large_shop):
    result_df = queries.quality_rules(spark, large_shop)
    assert_no_python_udfs(result_df)
    labeled_df = result_df.filter("NOT base_failed").join(
        queries.read_table(spark, large_shop, "labels"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05
