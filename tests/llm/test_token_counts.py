"""Test token counts against reference tokenizers, and the length histogram against plain Python."""

import base64
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from feira.llm import queries
from feira.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from feira.llm.tokenizing import (
    DEFAULT_VOCABULARY,
    SPLIT_PATTERN,
    Tokenizer,
    count_tokens,
)
from tests.comparing import assert_same_rows, collect_by_key
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus

TEXT_FRAGMENTS = (
    *"    \n\t  　\x85\x1c!é7©→",
    "'s",
    "the",
    "🙂",
    "<|endoftext|>",
    "日本",
)


def vocabulary(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encode():
    lines = map(bytes.split, vocabulary(DEFAULT_VOCABULARY).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **settings).encode_ordinary


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_counts_match_full_text_encoding(spark, encode, name):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(2000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab" * 30_000,
        "a" + " " * 30_000 + "b",
        "a" + "\n" * 30_000 + "b \t",
    ]
    counts_df = count_tokens(
        make_corpus(spark, enumerate(texts)), str(vocabulary(name))
    )
    assert collect_by_key(counts_df, "doc_id", "n_tokens") == {
        doc_id: len(encode(text or "")) for doc_id, text in enumerate(texts)
    }


def test_counts_tokens_in_very_long_whitespace_run():
    counts = Tokenizer().count(pa.array([" " * 1_200_000 + "a"]))
    assert counts.tolist() == [1_200_000]


def test_counts_tokens_with_sentencepiece_model():
    path = vocabulary("piece_bpe_32k.model")
    text = "Ein kurzer Satz 🙂"
    expected = len(
        sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(text)
    )
    assert Tokenizer(path).count(pa.array([text, ""])).tolist() == [expected, 0]


def test_histogram_quantiles_and_truncation_totals_match_reference(spark):
    rng = Random(2)
    lengths = sorted(
        [0, 0, *[7] * 98, *(int(rng.lognormvariate(7, 2)) for _ in range(300))]
    )
    counts_df = spark.createDataFrame(
        [(length or None,) for length in lengths], "n_tokens bigint"
    )
    histogram_df = compute_length_histogram(counts_df)

    def compute_expected_row(length: int) -> tuple:
        tail_lengths = [other for other in lengths if other >= length]
        cdf = sum(other <= length for other in lengths) / 400
        capped_total = sum(min(other, length) for other in lengths)
        return (
            length,
            lengths.count(length),
            len(tail_lengths),
            sum(tail_lengths),
            cdf,
            capped_total,
            400,
            sum(lengths),
        )

    assert_same_rows(histogram_df.collect(), map(compute_expected_row, set(lengths)))
    quantiles = dict(compute_length_quantiles(histogram_df, [0, 0.5, 0.9, 1]).collect())
    assert quantiles == {0: 0, 0.5: lengths[199], 0.9: lengths[359], 1: lengths[-1]}
    for limit, truncated_docs, kept_tokens, dropped_tokens in compute_truncation_totals(
        histogram_df, [0, 7, 4096, 10**9]
    ).collect():
        assert truncated_docs == sum(length > limit for length in lengths)
        assert (kept_tokens, dropped_tokens) == (
            compute_expected_row(limit)[5],
            sum(lengths) - compute_expected_row(limit)[5],
        )


def test_empty_corpus_returns_empty_histogram_and_zero_totals(spark):
    histogram_df = compute_length_histogram(count_tokens(make_corpus(spark, [])))
    assert histogram_df.isEmpty()
    assert compute_truncation_totals(histogram_df, [8]).collect() == [(8, 0, 0, 0)]
    assert compute_length_quantiles(histogram_df, [0.5]).collect() == [(0.5, None)]


def test_token_lengths_query_counts_all_tokens(spark, encode, small_shop):
    texts = [
        row.text for row in queries.read_table(spark, small_shop, "documents").collect()
    ]
    totals = (
        queries.token_lengths(spark, small_shop)
        .select("total_docs", "total_tokens")
        .first()
    )
    assert totals == (len(texts), sum(len(encode(text)) for text in texts))
