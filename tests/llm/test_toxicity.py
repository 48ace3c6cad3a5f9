"""Test toxicity classification accuracy on held-out data. All abusive text here is synthetic."""

from random import Random

import numpy as np
import pytest

from feira.llm import queries
from feira.llm.label_model import fit_label_model
from feira.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_words


def make_posts(generate_toxic_words) -> list[tuple]:
    """Build (doc_id, text) rows in which every fifth text ends with toxic words."""
    rng = Random(1)
    return [
        (
            doc_id,
            " ".join(
                generate_words(rng, 60)
                + (generate_toxic_words(rng) if doc_id % 5 == 0 else [])
            ),
        )
        for doc_id in range(300)
    ]


def get_flagged_ids(docs, model) -> set:
    return {
        row.doc_id
        for row in score_toxicity(docs, model).filter("score >= 0.7").collect()
    }


def test_label_model_recovers_precisions_and_downweights_correlated_voter():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.3
    vote_rates = np.where(
        true_labels[:, None],
        [0.9, 0.8, 0.8, 0.7, 0.9, 0.6],
        [0.05, 0.1, 0.05, 0.1, 0.1, 0.3],
    )
    vote_matrix = (rng.random(vote_rates.shape) < vote_rates).astype(int)
    votes, counts = np.unique(
        np.column_stack([vote_matrix, vote_matrix[:, 5]]), axis=0, return_counts=True
    )
    model = fit_label_model(votes, counts, np.full(len(votes), np.nan), np.full(7, 0.3))

    precisions = [true_labels[column == 1].mean() for column in vote_matrix.T]
    assert model.precisions()[:6] == pytest.approx(precisions, abs=0.05)
    assert model.parents[6] == 5 or model.parents[5] == 6
    odds = (
        0.3
        / 0.7
        * (0.1 * 0.2 * 0.2 * 0.7 * 0.9 * 0.6)
        / (0.95 * 0.9 * 0.95 * 0.1 * 0.1 * 0.3)
    )
    (posterior,) = model.posteriors(np.array([[0, 0, 0, 1, 1, 1, 1]]))
    assert posterior == pytest.approx(odds / (1 + odds), abs=0.08)


def test_small_labeled_sample_overrides_prior_in_large_corpus():
    votes = np.array([[1, 0], [0, 1]] * 3)
    labels = np.array([np.nan, np.nan, 0, 0, 1, 1])
    counts = np.array([9e9, 1e9, 900, 90, 0, 10])
    model = fit_label_model(votes, counts, labels, np.array([-4.0, 3.0]), trust=1)
    assert model.precisions() == pytest.approx([0, 0.1], abs=0.05)


def test_builtin_voters_train_classifier_without_labels(spark):
    rows = make_posts(
        lambda rng: rng.sample(["You idiot!", "STUPID", "shut up,", "loser"], 2)
    )
    docs = make_corpus(spark, rows)
    model = fit_toxicity_model(
        docs, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert get_flagged_ids(docs, model) == set(range(0, 300, 5))
    assert model.voter_report()["insults"][0] > 0.9


def test_induces_stem_from_labels_and_handles_edge_case_rows(strained):
    rows = make_posts(
        lambda rng: [f"zorx{suffix}" for suffix in generate_words(rng, 3)]
    )
    duplicates = [(doc_id, rows[0][1]) for doc_id in range(1000, 1150)]
    edge_case_rows = [
        (2000, " ".join(generate_words(Random(2), 30_000))),
        (None, "plain"),
        rows[1],
    ]
    docs = make_corpus(
        strained,
        [*rows, *duplicates, *enumerate(EDGE_CASE_TEXTS, 3000), *edge_case_rows],
    )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    labels_df = strained.createDataFrame(
        [*label_rows, (0, 0), (151, None), (None, 1)], ["doc_id", "toxic"]
    )

    model = fit_toxicity_model(docs, labels_df)
    induced_terms = [
        term
        for voter in model.voters
        if "induced" in voter.name
        for term in voter.terms
    ]
    assert induced_terms == ["zorx.+"]
    assert get_flagged_ids(docs, model) == {*range(0, 300, 5), *range(1000, 1150)}
    assert get_flagged_ids(
        make_corpus(strained, [(1, edge_case_rows[0][1] + " Zorxing!")]), model
    ) == {1}
    non_toxic_df = drop_toxic(docs, model, 0.7)
    assert (non_toxic_df.columns, non_toxic_df.count()) == (
        docs.columns,
        240 + len(EDGE_CASE_TEXTS) + 3,
    )


def test_falls_back_to_priors_without_training_data(spark):
    empty_df = make_corpus(spark, [])
    model = fit_toxicity_model(
        empty_df, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert score_toxicity(empty_df, model).isEmpty()
    assert get_flagged_ids(
        make_corpus(spark, [(1, "you idiot"), (2, "thank you"), (3, None)]), model
    ) == {1}


def test_held_out_precision_and_recall_exceed_thresholds(spark, large_shop):
    labels_df = queries.read_table(spark, large_shop, "labels")
    held_out_df = (
        queries.toxicity(spark, large_shop).filter("held_out").join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.9
    )
