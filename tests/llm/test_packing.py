"""Round-trip tests for sequence packing: every token is packed exactly once, with no overlaps."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

from feira.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    fill_sequences,
    pack_sequences,
    summarize_packing,
)
from feira.llm.tokenizing import Tokenizer, count_tokens, encode_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_words

TOKEN_COUNTS_SCHEMA = "doc_id bigint, n_tokens bigint"


def validate_and_unpack(chunks: list, costs: dict) -> Counter:
    """Validate the packed sequences and return a Counter of their ``(doc_id, length)`` pairs."""
    sequence_lengths = defaultdict(int)
    doc_lengths = defaultdict(int)
    non_empty_chunks = [chunk for chunk in chunks if chunk.n_tokens]
    for chunk in sorted(non_empty_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.n_tokens
    for chunk in non_empty_chunks:
        assert chunk.filled == sequence_lengths[chunk.sequence_id]
        assert chunk.capacity == min(
            length for length in costs if length >= chunk.filled
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == doc_lengths[chunk.doc_id, chunk.copy]
            and chunk.start % max(costs) == 0
        )
        doc_lengths[chunk.doc_id, chunk.copy] += chunk.n_tokens
    return Counter((doc_id, length) for (doc_id, _), length in doc_lengths.items())


def test_best_fit_uses_smallest_gap_or_opens_cheapest_sequence():
    # Length 10 has the lowest cost per token, until the remaining tokens fit in length 4.
    sequence_ids, offsets = pack_best_fit(
        [14, 7, 6, 6, 4, 3, 2, 2], {4: 6, 10: 10, 16: 20}
    )
    assert sequence_ids == [0, 1, 2, 3, 2, 1, 0, 3]
    assert offsets == [0, 0, 0, 0, 6, 7, 14, 6]
    assert pack_best_fit([3, 3], {4: 4, 10: 20})[0] == [0, 1]
    assert pack_best_fit([3, 3], {4: 9, 10: 10})[0] == [0, 0]


def test_packs_every_token_once_with_low_padding(spark):
    rng = Random(1)
    rows = [(doc_id, int(rng.lognormvariate(6.5, 1.2))) for doc_id in range(3000)]
    rows += [
        *[rows[0]] * 1500,
        (None, 40),
        (5000, 0),
        (5001, 8192),
        (5002, 8193),
        (5003, 300_000),
    ]
    token_counts = spark.createDataFrame(
        [*rows, (6000, None)], TOKEN_COUNTS_SCHEMA
    ).selectExpr("*", "0 AS start")
    packed = pack_sequences(token_counts, pieces_per_shard=1000)
    chunks = packed.collect()
    assert validate_and_unpack(chunks, SEQUENCE_COSTS) == Counter([*rows, (6000, 0)])
    assert all((chunk.sequence_id is None) == (chunk.n_tokens == 0) for chunk in chunks)
    assert Counter(
        pack_sequences(token_counts.repartition(5), SEQUENCE_COSTS, 1000).collect()
    ) == Counter(chunks)

    summary = summarize_packing(packed).collect()
    assert sum(row.tokens for row in summary) == sum(length for _, length in rows)
    assert sum(row.padding for row in summary) < 0.05 * sum(
        row.tokens for row in summary
    )


def test_filled_sequences_match_encoded_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(Random(count), count)) for count in range(60)),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, "no id")]
    packed = pack_sequences(count_tokens(make_corpus(spark, rows)), {16: 20, 64: 64})
    actual_chunks = Counter()
    for _, tokens, offsets in fill_sequences(
        packed, encode_tokens(make_corpus(spark, rows)), -1
    ).collect():
        assert len(tokens) in (16, 64)
        bounds = [*offsets, len(tokens) - tokens.count(-1)]
        actual_chunks.update(
            tuple(tokens[start:end]) for start, end in pairwise(bounds)
        )

    encoded = map(Tokenizer().encode, (text or "" for _, text in rows))
    expected_chunks = (
        tuple(doc_tokens[i : i + 64])
        for doc_tokens in encoded
        for i in range(0, len(doc_tokens), 64)
    )
    assert actual_chunks == Counter(expected_chunks)


def test_sequence_shrinks_to_smallest_sufficient_capacity(spark):
    packed = pack_sequences(
        spark.createDataFrame([(1, 6), (2, 6)], TOKEN_COUNTS_SCHEMA), {6: 9, 10: 10}
    )
    assert packed.select("capacity", "filled").collect() == [(6, 6), (6, 6)]


def test_empty_corpus_returns_no_sequences(spark):
    assert pack_sequences(spark.createDataFrame([], TOKEN_COUNTS_SCHEMA)).isEmpty()
