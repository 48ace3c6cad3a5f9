"""Detect and redact personal data (PII) by aggregating the votes of weak labelers.

Spark counts how often each combination of evidence occurs in the corpus. The number of combinations
is bounded by the recognizers and labelers, regardless of corpus size. From those counts,
expectation-maximisation estimates each labeler's reliability (Dawid and Skene, 1979), and a
logistic span classifier is trained on the resulting probabilities. It is applied as a column
expression, so texts never leave the JVM and are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm.columns import evaluate_once, prefix_scan
from feira.llm.label_model import sigmoid
from feira.llm.personal_data_labelers import (
    DIGIT_CLASSES,
    RECOGNIZERS,
    LABELERS,
    LENGTH_CLASSES,
    find_candidate_spans,
)

# Prior on each labeler's reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.9, 20

# Clip each recognizer's prevalence away from 0 and 1 so that the votes can still override it.
MIN_PREVALENCE = 0.05

EM_STEPS = 100
NEWTON_STEPS = 25
L2_PENALTY = 1.0

# Number of distinct values of each categorical feature in a span's evidence.
FEATURE_CARDINALITIES = {
    "finder": len(RECOGNIZERS),
    "length_class": LENGTH_CLASSES,
    "digit_class": DIGIT_CLASSES,
}


@dataclass(frozen=True)
class SpanClassifier:
    """Fitted labeler ``reliabilities`` and logistic ``weights`` for votes and categorical features."""

    reliabilities: dict[str, float]
    weights: dict[str, list[float]]

    def log_odds(self, evidence: Column) -> Column:
        weighted_votes = (
            evidence["votes"][i] * weight
            for i, weight in enumerate(self.weights["votes"])
        )
        return sum(weighted_votes) + sum(
            F.lit(self.weights[name])[evidence[name]] for name in FEATURE_CARDINALITIES
        )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on all candidate spans, keeping the prior reliabilities if there are none."""
    evidence = docs.select(
        F.explode(find_candidate_spans("text")).alias("span")
    ).select("span.evidence.*")
    evidence_counts = sorted(evidence.groupBy(*evidence.columns).count().collect())
    counts = np.array([row["count"] for row in evidence_counts], float)
    votes = np.array([row["votes"] for row in evidence_counts], float).reshape(
        -1, len(LABELERS)
    )
    indicators = [
        _one_hot_encode(evidence_counts, name) for name in FEATURE_CARDINALITIES
    ]
    is_base = np.array([row["is_base"] for row in evidence_counts], bool)

    reliabilities, prevalences, posteriors = _run_em(
        votes, indicators[0], is_base, counts
    )
    shape_weights = np.zeros(LENGTH_CLASSES + DIGIT_CLASSES)
    prior_weights = np.concatenate(
        [_logit(reliabilities), _logit(prevalences), shape_weights]
    )
    weights = _fit_logistic_regression(
        np.hstack([votes, *indicators]), posteriors, counts, prior_weights
    )
    weight_groups = np.split(
        weights, np.cumsum([len(LABELERS), *FEATURE_CARDINALITIES.values()])[:-1]
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        {
            name: group.tolist()
            for name, group in zip(["votes", *FEATURE_CARDINALITIES], weight_groups)
        },
    )


def detect_pii_spans(text: Column | str, classifier: SpanClassifier) -> Column:
    """Return a sorted array of PII spans, each with ``start``, ``end``, ``kind`` and ``is_base``.

    Offsets are in code points, and the end is exclusive. Base spans are email addresses, IP
    addresses, card numbers and international phone numbers that pass validation; they are always
    reported. The classifier adds others. Spans may overlap. A null text has no spans.
    """
    pii_types = F.lit([recognizer.kind for recognizer in RECOGNIZERS])

    def is_pii(span: Column) -> Column:
        return span["evidence"]["is_base"] | (classifier.log_odds(span["evidence"]) > 0)

    def format_span(span: Column) -> Column:
        kind = pii_types[span["evidence"]["finder"]]
        is_base = span["evidence"]["is_base"]
        return F.struct(
            *alias_columns(
                start=span["start"], end=span["end"], kind=kind, is_base=is_base
            )
        )

    return F.sort_array(
        F.transform(F.filter(find_candidate_spans(text), is_pii), format_span)
    )


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` found by :func:`detect_pii_spans`."""
    return docs.select("doc_id", detect_pii_spans("text", classifier).alias("spans"))


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without PII, including
    nulls, and all other columns are unchanged.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        masked = evaluate_once(
            F.split(text, ""), lambda characters: _mask_spans(characters, spans)
        )
        return F.when(F.size(spans) > 0, masked).otherwise(text)

    return docs.withColumn(
        "text", evaluate_once(detect_pii_spans(text, classifier), redact)
    )


def _mask_spans(characters: Column, spans: Column) -> Column:
    """Mask spans by slicing a character array, since each substring call would rescan the text."""

    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(characters, start + 1, end - start), "")

    def join_segments(max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            prefix = slice_text(max_ends[index], span["start"])
            return F.when(
                span["start"] >= max_ends[index], F.concat(prefix, placeholder)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    return evaluate_once(
        prefix_scan(F.array_prepend(spans["end"], 0), F.greatest), join_segments
    )


def _one_hot_encode(rows: list[Row], feature: str) -> np.ndarray:
    return np.eye(FEATURE_CARDINALITIES[feature])[[row[feature] for row in rows]]


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _run_em(
    votes: np.ndarray,
    recognizer_one_hot: np.ndarray,
    is_base: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability, each recognizer's PII prevalence and each row's posterior."""
    reliabilities = np.full(len(LABELERS), PRIOR_RELIABILITY)
    prevalences = np.full(len(RECOGNIZERS), 0.5)
    for _ in range(EM_STEPS):
        predicted = sigmoid(
            recognizer_one_hot @ _logit(prevalences) + votes @ _logit(reliabilities)
        )
        posteriors = np.where(is_base, 1.0, predicted)
        positives = counts * posteriors
        negatives = counts * (1 - posteriors)
        correct_votes = (
            positives @ (votes > 0)
            + negatives @ (votes < 0)
            + PRIOR_RELIABILITY * PRIOR_VOTES
        )
        reliabilities = np.maximum(
            correct_votes / (counts @ (votes != 0) + PRIOR_VOTES), 0.5
        )
        positive_rates = (positives @ recognizer_one_hot + 1) / (
            counts @ recognizer_one_hot + 2
        )
        prevalences = np.clip(positive_rates, MIN_PREVALENCE, 1 - MIN_PREVALENCE)
    return reliabilities, prevalences, posteriors


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit weights to soft targets by damped Newton steps, L2-regularized towards ``prior_weights``."""
    weights = prior_weights.copy()
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (targets - predicted)) - L2_PENALTY * (
            weights - prior_weights
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights
