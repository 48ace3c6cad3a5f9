"""Score toxicity with weak supervision, following Ratner et al., "Data Programming" (2016).

1. Voters (labeling functions based on word lists and patterns) run on every document. Additional
   word lists are induced from labeled documents, if any.
2. A generative label model learns the voters' accuracies and dependencies from their votes, and
   assigns each document a probability of being toxic.
3. A linear classifier over words and votes is trained on those soft labels and produces the score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feira.llm.batches import (
    BatchColumns,
    to_list_array,
    filter_texts,
    hash_each,
    map_text_batches,
    lengths_to_offsets,
    find_run_boundaries,
    select_texts,
)
from feira.llm.columns import deterministic_uniform
from feira.llm.copies import materialize_compact
from feira.llm.label_model import LabelModel, fit_label_model, sigmoid
from feira.llm.sampling import sample_bottom_k_per_class
from feira.llm.toxicity_voters import (
    BUILT_IN_VOTERS,
    HARMLESS,
    HARMLESS_HUNCH,
    TextBatch,
    Voter,
    cast_votes,
    induce_voters,
)
from feira.operators.sizes import broadcast_if_small
from feira.reporting import create_report_df
from feira.sources.scratch import temporary_copies

PRIOR_STRENGTH = 1.0
NUM_WORD_FEATURES = 2**15

# Regularization is mostly L1, so the many benign words in a long text do not affect its score.
REGRESSION_PARAMS = {"regParam": 0.005, "elasticNetParam": 0.9, "maxIter": 30}
TRAINING_TASKS = 6


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``weights`` has one entry per hashed word, then one per vote."""

    voters: Sequence[Voter]
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def voter_report(self) -> dict[str, tuple[float, str]]:
        """Return each voter's estimated precision and the parent voter it depends on."""
        names = [HARMLESS, *(voter.name for voter in self.voters)]
        parents = (names[parent] for parent in self.label_model.parents)
        return dict(zip(names, zip(self.label_model.precisions().tolist(), parents)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = BUILT_IN_VOTERS,
    examples_per_class: int = 5000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Fit a model on a corpus and ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    ``labels`` may be small or empty. Null labels are ignored, and conflicts resolve to toxic.
    Votes are counted over all documents. The induced word lists (at most ``max_terms`` terms) and
    the classifier are each fitted on at most ``examples_per_class`` documents per class.
    """
    texts = select_texts(docs)
    with temporary_copies():
        valid_labels = materialize_compact(
            labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
            .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .join(texts.select("doc_id").distinct(), "doc_id"),
            "labels",
        )
        examples = texts.join(
            _sample(valid_labels, "toxic", "doc_id", examples_per_class), "doc_id"
        )
        voters = [*voters, *induce_voters(examples, max_terms)]

        keyed_texts = texts.withColumn("key", F.xxhash64("text"))
        votes_df = materialize_compact(
            _with_vote_bitmask(keyed_texts, voters).join(
                valid_labels, "doc_id", "left"
            ),
            "votes",
        )
        label_model, posteriors = _compute_posteriors(votes_df, voters)
        targets = (
            votes_df.join(broadcast_if_small(posteriors), "votes")
            .groupBy("key")
            .agg(F.coalesce(F.max("toxic"), F.max("posterior")).alias("target"))
            .withColumn("leaning", F.col("target") >= 0.5)
        )
        sampled_targets = _sample(
            materialize_compact(targets, "targets"),
            "leaning",
            "key",
            examples_per_class,
        )
        training_df = (
            keyed_texts.join(sampled_targets, "key").select("text", "target").distinct()
        )
        return ToxicityModel(voters, label_model, *_fit_classifier(training_df, voters))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on the text.

    Null or empty text is scored as text that triggers no voter.
    """

    def score_batch(batch: pa.RecordBatch) -> BatchColumns:
        return {
            "doc_id": batch["doc_id"],
            "score": _predict_scores(batch["text"], model),
        }

    return map_text_batches(
        select_texts(docs), score_batch, "doc_id bigint, score double"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows scoring below ``threshold``, preserving all columns. Does not shuffle."""
    return filter_texts(docs, lambda texts: _predict_scores(texts, model) < threshold)


def _sample(
    df: DataFrame, label_col: str, key_col: str, max_per_class: int
) -> DataFrame:
    sampled_df = sample_bottom_k_per_class(
        df, label_col, deterministic_uniform(key_col), max_per_class
    )
    return broadcast_if_small(materialize_compact(sampled_df, "sample"))


def _with_vote_bitmask(keyed_texts: DataFrame, voters: Sequence[Voter]) -> DataFrame:
    """Apply the voters and pack each row's votes into an integer bitmask."""
    if len(voters) > 62:
        raise ValueError("There can be at most 62 voters, induced ones included.")

    def compute_bitmasks(batch: pa.RecordBatch) -> BatchColumns:
        votes = cast_votes(TextBatch(batch["text"]), voters)
        bitmasks = votes @ (1 << np.arange(votes.shape[1]))
        return {"doc_id": batch["doc_id"], "key": batch["key"], "votes": bitmasks}

    return map_text_batches(
        keyed_texts, compute_bitmasks, "doc_id bigint, key bigint, votes bigint"
    )


def _compute_posteriors(
    votes_df: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each distinct ``votes`` bitmask.

    The number of distinct bitmasks is limited by the voter count, regardless of corpus size.
    """
    vote_counts = (
        votes_df.groupBy("votes", "toxic").count().orderBy("votes", "toxic").toArrow()
    )
    bitmasks = vote_counts["votes"].to_numpy()
    prior_weights = _get_prior_weights(voters)
    votes = bitmasks[:, None] >> np.arange(len(prior_weights)) & 1
    labels = vote_counts["toxic"].cast(pa.float64()).to_numpy()
    model = fit_label_model(
        votes, vote_counts["count"].to_numpy(), labels, prior_weights, PRIOR_STRENGTH
    )
    rows = list(dict(zip(bitmasks.tolist(), model.posteriors(votes).tolist())).items())
    return model, create_report_df(
        votes_df.sparkSession, rows, "votes bigint, posterior double"
    )


def _get_prior_weights(voters: Sequence[Voter]) -> np.ndarray:
    return np.array([HARMLESS_HUNCH, *(voter.hunch for voter in voters)])


def _fit_classifier(
    training_df: DataFrame, voters: Sequence[Voter]
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels, weighting toxic by ``target`` and clean by the rest.

    Falls back to the prior weights unless the training data contains both classes.
    """

    def vectorize(batch: pa.RecordBatch) -> BatchColumns:
        rows, features, values = _extract_features(batch["text"], voters)
        order = np.lexsort((features, rows))
        num_rows = len(batch)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=num_rows))
        sparse_fields = [
            np.zeros(num_rows, np.int8),
            np.full(num_rows, NUM_WORD_FEATURES + 1 + len(voters), np.int32),
            to_list_array(features[order].astype(np.int32), offsets),
            to_list_array(values[order], offsets),
        ]
        vectors = pa.StructArray.from_arrays(sparse_fields, VectorUDT.sqlType().names)
        return {"features": vectors, "target": batch["target"]}

    schema = StructType().add("features", VectorUDT()).add("target", "double")
    vectors = materialize_compact(
        map_text_batches(training_df, vectorize, schema), "vectors"
    )
    if vectors.select(F.col("target") >= 0.5).distinct().count() < 2:
        return (
            np.concatenate([np.zeros(NUM_WORD_FEATURES), _get_prior_weights(voters)]),
            0.0,
        )
    weighted_examples = vectors.repartition(TRAINING_TASKS).selectExpr(
        "features", "stack(2, 1D, target, 0D, 1 - target) AS (label, weight)"
    )
    classifier = LogisticRegression(weightCol="weight", **REGRESSION_PARAMS).fit(
        weighted_examples
    )
    return classifier.coefficients.toArray(), classifier.intercept


def _extract_features(
    texts: pa.Array, voters: Sequence[Voter]
) -> tuple[np.ndarray, ...]:
    """Return sparse (row, feature, value) arrays. Word features are L2-normalized per text."""
    text_batch = TextBatch(texts)
    words = text_batch.words
    word_features = (hash_each(words.vocabulary) % NUM_WORD_FEATURES).astype(np.int64)
    flat_indices = np.sort(
        words.rows * NUM_WORD_FEATURES + word_features[words.entries]
    )
    rows, features = np.divmod(
        flat_indices[find_run_boundaries(flat_indices)[:-1]], NUM_WORD_FEATURES
    )
    vote_rows, voter_indices = np.nonzero(cast_votes(text_batch, voters))
    return (
        np.concatenate([rows, vote_rows]),
        np.concatenate([features, NUM_WORD_FEATURES + voter_indices]),
        np.concatenate([np.bincount(rows)[rows] ** -0.5, np.ones(len(voter_indices))]),
    )


def _predict_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    rows, features, values = _extract_features(texts, model.voters)
    return sigmoid(
        model.intercept
        + np.bincount(rows, model.weights[features] * values, len(texts))
    )
