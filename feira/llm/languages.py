"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its character n-grams and its entry in a lexicon of frequent
words. Learned transition weights penalise language switches, so a word shared by two languages is
labelled from its context. Training documents have one label each, so the CRF is trained on
synthetic code-switched sequences built by concatenating passages from different documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.batches import (
    TEXT_BYTES_PER_BATCH,
    VALID_UTF8_EXPR,
    BatchColumns,
    Words,
    to_list_array,
    map_text_batches,
    mix,
    lengths_to_offsets,
    find_run_boundaries,
    select_texts,
)
from feira.llm.columns import deterministic_uniform
from feira.llm.copies import materialize_compact
from feira.llm.crf import forward_backward
from feira.llm.sampling import sample_bottom_k_per_class
from feira.sources.scratch import temporary_copies

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
MAX_AFFIX_LENGTH = 5
NUM_HASHED_FEATURES = 2**17
LEXICON_SIZE = 20_000

# Matches up to twelve words. Very long words are split, which bounds the size of the sample.
PASSAGE_PATTERN = r"\S{1,64}+(?:\s{1,8}+\S{1,64}+){0,11}"
PASSAGES_PER_CHAIN = 3

EPOCHS = 30
LEARNING_RATE = 0.2
TRANSITION_LEARNING_RATE = 1.0
L2_PENALTY = 2.0

PREDICTION_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, "
    "spans array<struct<lang string, start bigint, end bigint>>"
)

# Parallel arrays of vocabulary indices and feature indices, for one feature type.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. ``weights`` is indexed [language, feature] and ``transitions`` [from, to]."""

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> Iterator[Features]:
        lengths = pc.utf8_length(vocabulary).to_numpy()
        encoded = "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        code_points = np.frombuffer(encoded, np.uint32)
        vocab_ids = np.repeat(np.arange(len(lengths)), lengths)
        offsets = lengths_to_offsets(lengths)
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, MAX_AFFIX_LENGTH + 1):
            ngram_hashes = mix(ngram_hashes[:-1] ^ code_points[size - 1 :])
            eligible_ids = np.flatnonzero(lengths >= size)
            yield eligible_ids, _hash_to_feature_index(
                ngram_hashes[offsets[eligible_ids]] >> 20
            )
            yield eligible_ids, _hash_to_feature_index(
                ngram_hashes[offsets[eligible_ids + 1] - size] >> 40
            )
            if size <= MAX_NGRAM_LENGTH:
                ngram_starts = np.flatnonzero(
                    vocab_ids[: len(ngram_hashes)] == vocab_ids[size - 1 :]
                )
                yield vocab_ids[ngram_starts], _hash_to_feature_index(
                    ngram_hashes[ngram_starts]
                )
        lexicon_ids = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        yield np.flatnonzero(lexicon_ids >= 0), NUM_HASHED_FEATURES + lexicon_ids[
            lexicon_ids >= 0
        ]

    def scores(self, words: Words, features: Iterable[Features]) -> np.ndarray:
        """Return emission scores: the sum of feature weights for each word and language."""
        totals = np.zeros((len(self.languages), len(words.vocabulary)), np.float32)
        for vocab_ids, feature_ids in features:
            for total, weights in zip(totals, self.weights):
                total += np.bincount(
                    vocab_ids, weights[feature_ids], minlength=len(total)
                )
        return np.ascontiguousarray(totals.T)[words.entries]


def fit_language_model(
    labelled: DataFrame,
    documents_per_language: int = 1000,
    passages_per_language: int = 4000,
) -> LanguageModel:
    """Fit the CRF on rows with a ``doc_id``, a ``text`` and a non-null ``lang``.

    Training uses at most ``passages_per_language`` passages of up to twelve words, sampled from
    anywhere in at most ``documents_per_language`` documents. Duplicate passages count once.
    """
    docs = labelled.selectExpr(
        "doc_id", "string(lang) AS lang", f"{VALID_UTF8_EXPR} AS text"
    )
    with temporary_copies():
        sample_key = deterministic_uniform(
            "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
        )
        sampled_docs = sample_bottom_k_per_class(
            docs, "lang", sample_key, documents_per_language
        )
        passage_col = F.explode(
            F.regexp_extract_all("text", F.lit(PASSAGE_PATTERN), 0)
        ).alias("text")
        passages = materialize_compact(
            sampled_docs.select("lang", passage_col).filter(
                F.col("text").rlike(r"\p{L}")
            ),
            "passages",
        )
        sample = sample_bottom_k_per_class(
            passages, "lang", deterministic_uniform("text"), passages_per_language
        )
        table = sample.withColumn("order", F.xxhash64("lang", "text")).toArrow()
    table = table.sort_by("order")
    return _train_crf(table["text"].combine_chunks(), table["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` and the language ``spans`` for each row.

    Each text is labelled as one sequence. ``lang_pred`` is the language with the highest expected
    fraction of words, with ties broken alphabetically, and ``score`` is that fraction. Spans use
    word positions, end exclusive. Texts that are null or have no letters get ``und`` with score 0,
    as do all texts if the model has no languages.
    """
    languages = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(batch: pa.RecordBatch) -> BatchColumns:
        words = Words.split(batch["text"]).letters_only()
        lengths = words.per_text()
        scores = model.scores(words, model.features(words.vocabulary))
        marginals = forward_backward(scores, lengths, model.transitions).marginals()
        expected_counts = np.stack(
            [words.per_text(column) for column in marginals.T], axis=1
        )
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": languages[
                np.where(lengths > 0, expected_counts.argmax(axis=1), -1)
            ],
            "score": np.minimum(
                expected_counts.max(axis=1) / np.maximum(lengths, 1), 1.0
            ),
            "spans": _build_language_spans(words, marginals.argmax(axis=1), languages),
        }

    if not model.languages:
        unknown = F.struct("doc_id", F.lit(UNDETERMINED), F.lit(0), F.array())
        return select_texts(docs).select(
            F.inline(F.array(unknown.cast(f"struct<{PREDICTION_SCHEMA}>")))
        )
    # Task memory scales with words times languages, so use smaller batches for more languages.
    text_bytes = min(
        TEXT_BYTES_PER_BATCH, 4 * TEXT_BYTES_PER_BATCH // len(model.languages)
    )
    return map_text_batches(
        select_texts(docs), predict_batch, PREDICTION_SCHEMA, text_bytes
    )


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (NUM_HASHED_FEATURES - 1)).view(np.int64)


def _build_language_spans(
    words: Words, labels: np.ndarray, languages: np.ndarray
) -> pa.ListArray:
    boundaries = find_run_boundaries(words.rows, labels)
    first_indices = boundaries[:-1]
    last_indices = boundaries[1:] - 1
    fields = [
        pa.array(languages[labels[first_indices]], pa.string()),
        words.positions[first_indices],
        words.positions[last_indices] + 1,
    ]
    spans_per_text = np.bincount(words.rows[first_indices], minlength=words.n_texts)
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return to_list_array(spans, lengths_to_offsets(spans_per_text))


def _train_crf(passages: pa.Array, passage_languages: list[str]) -> LanguageModel:
    """Maximise the L2-regularised log-likelihood of the concatenated passages with AdaGrad."""
    languages, passage_labels = np.unique(
        np.array(passage_languages, object), return_inverse=True
    )
    words = Words.split(passages).letters_only()
    word_counts = np.bincount(words.entries)
    frequent_ids = np.argsort(-word_counts, kind="stable")[
        : min(LEXICON_SIZE, np.sum(word_counts > 1))
    ]
    weights = np.zeros(
        (len(languages), NUM_HASHED_FEATURES + len(frequent_ids)), np.float32
    )
    transitions = np.zeros((len(languages), len(languages)))
    model = LanguageModel(
        languages.tolist(), words.vocabulary.take(frequent_ids), weights, transitions
    )
    if not model.languages:
        return model

    features = list(model.features(words.vocabulary))
    labels = passage_labels[words.rows]
    sequence_ids = words.rows // PASSAGES_PER_CHAIN
    to_indices = np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1]) + 1
    observed_transitions = np.zeros_like(transitions)
    np.add.at(observed_transitions, (labels[to_indices - 1], labels[to_indices]), 1)
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    for _ in range(EPOCHS):
        posterior = forward_backward(
            model.scores(words, features), np.bincount(sequence_ids), transitions
        )
        weight_grad = -L2_PENALTY * weights
        for label, probs in enumerate(posterior.marginals().T):
            errors = np.bincount(
                words.entries, (labels == label) - probs, len(words.vocabulary)
            )
            for vocab_ids, feature_ids in features:
                weight_grad[label] += np.bincount(
                    feature_ids, errors[vocab_ids], weights.shape[1]
                )
        transition_grad = observed_transitions - posterior.expected_transitions(
            transitions, to_indices
        )
        transition_grad -= L2_PENALTY * transitions
        _apply_adagrad_step(weights, weight_grad, weight_accumulator, LEARNING_RATE)
        _apply_adagrad_step(
            transitions,
            transition_grad,
            transition_accumulator,
            TRANSITION_LEARNING_RATE,
        )
    return model


def _apply_adagrad_step(
    params: np.ndarray, grad: np.ndarray, accumulator: np.ndarray, learning_rate: float
) -> None:
    accumulator += grad**2
    params += learning_rate * grad / np.sqrt(accumulator)
