"""Test the conditional random field against brute-force enumeration and on held-out data."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from feira.llm import queries
from feira.llm.columns import deterministic_uniform
from feira.llm.crf import forward_backward
from feira.llm.languages import fit_language_model, identify_languages
from feira.llm.sampling import sample_bottom_k_per_class
from tests.comparing import collect_by_key
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_words

# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдеab"}


def generate_text(language: str, num_words: int, seed: int) -> str:
    return " ".join(generate_words(Random(seed), num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(lang, 60, doc_id) + " both", lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 30)
    ]
    edge_cases = [
        (200, "unlabelled", None),
        (201, None, "dd"),
        (None, "abc", "aa"),
        rows[0],
    ]
    return fit_language_model(make_corpus(spark, rows + edge_cases))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5])
    scores = rng.normal(size=(13, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((13, 3))
    transition_counts = np.zeros((3, 3))
    for chain in np.split(np.arange(13), [2, 7, 8]):
        paths = list(product(range(3), repeat=len(chain)))
        weights = np.exp(
            [
                scores[chain, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[chain, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability

    posterior = forward_backward(scores, lengths, transitions)
    non_start_positions = np.setdiff1d(np.arange(13), [0, 2, 7, 8])
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions(
        transitions, non_start_positions
    ) == pytest.approx(transition_counts)


def test_detects_language_switches_and_labels_ambiguous_words_by_context(spark, model):
    parts = [
        generate_text("aa", 9, 901),
        "both",
        generate_text("aa", 10, 902),
        generate_text("cc", 4, 903),
        "both",
    ]
    text = " ".join([*parts, generate_text("cc", 5, 904)])
    prediction = identify_languages(make_corpus(spark, [(1, text)]), model).first()
    assert prediction.spans == [("aa", 0, 20), ("cc", 20, 30)]
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(2 / 3, abs=0.02),
    )


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_text('aa', 9_000, 1)} {generate_text('bb', 20_000, 2)} {'a' * 300_000}"
    assert (
        identify_languages(make_corpus(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        make_corpus(spark, enumerate(EDGE_CASE_TEXTS)), model
    )
    undetermined = collect_by_key(
        predictions.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == {0: 0, 1: 0, 2: 0, 6: 0}
    assert (
        identify_languages(make_corpus(spark, [(None, None)] * 2), model).count() == 2
    )
    assert identify_languages(make_corpus(spark, []), model).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    predictions = identify_languages(
        make_corpus(spark, [(1, "word")]), fit_language_model(make_corpus(spark, []))
    )
    assert predictions.collect() == [(1, "und", 0.0, [])]


def test_bottom_k_sampling_selects_lowest_values_per_class(spark):
    df = spark.range(3000).selectExpr("id % 1500 AS id", "id % 1500 < 7 AS is_rare")
    ranked_rows = (
        df.distinct()
        .select("*", deterministic_uniform("id").alias("draw"))
        .orderBy("draw")
        .collect()
    )
    sampled_ids = sorted(
        row.id
        for row in sample_bottom_k_per_class(
            df, "is_rare", deterministic_uniform("id"), 400
        ).collect()
    )
    assert 360 <= (majority_count := len(sampled_ids) - 7) <= 400
    assert sampled_ids == sorted(
        [
            *range(7),
            *[row.id for row in ranked_rows if not row.is_rare][:majority_count],
        ]
    )


def test_held_out_accuracy_exceeds_threshold(spark, medium_shop):
    docs = queries.read_table(spark, medium_shop, "documents")
    held_out = (
        queries.language_id(spark, medium_shop).filter("held_out").join(docs, "doc_id")
    )
    count, accuracy = held_out.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert count > 250 and accuracy > 0.98
