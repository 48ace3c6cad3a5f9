"""Test repeated span removal against a brute-force index of all k-mers."""

from random import Random

import pytest

from feira.llm import batches, kmer_edges, queries
from feira.llm.substrings import remove_repeated_spans
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_spec,
    make_corpus,
    get_physical_plan,
    generate_words,
    split_words,
)


def trim_by_brute_force(rows: list[tuple], k: int) -> list[tuple]:
    def get_kmers(words: list[str]) -> list[tuple]:
        return list(zip(*(words[offset:] for offset in range(k))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for kmer in get_kmers(split_words(text)) if doc_id is not None else ():
            min_doc_ids[kmer] = min(doc_id, min_doc_ids.get(kmer, doc_id))
    results = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, kmer in enumerate(get_kmers(words)):
            if doc_id is not None and min_doc_ids[kmer] < doc_id:
                removed_positions.update(range(start, start + k))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (doc_id, " ".join(remaining_words), len(words), len(removed_positions))
        )
    return results


def outcomes(trimmed_rows: list) -> list[tuple]:
    return [
        (row.doc_id, " ".join(split_words(row.text)), row.n_words, row.n_removed)
        for row in trimmed_rows
    ]


def make_overlapping_rows() -> list[tuple]:
    """Build overlapping excerpts, texts with branching or cyclic k-mer graphs, and edge cases."""
    rng = Random(1)
    source = generate_words(rng, 3000)
    passage = generate_words(rng, 60)
    starts = rng.sample(range(3000), 30)
    texts = [
        " ".join(words)
        for words in (
            source,
            *(
                generate_words(rng, 5) + source[start : start + rng.randrange(1500)]
                for start in starts
            ),
            *(
                generate_words(rng, 9) + passage + generate_words(rng, 3) + passage
                for _ in range(40)
            ),
            *(rng.choices(["x", "y"], k=150) for _ in range(25)),
            *(["la", "di", "da"] * count for count in (4, 5, 400, 30)),
        )
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(passage).upper(), "\n\t".join(passage)]
    rng.shuffle(texts)
    rows = [(2**62 - i, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[0],
        rows[0],
        (None, " ".join(source)),
        (rows[9][0], " ".join(source[::-1])),
    ]


@pytest.mark.parametrize("k, partitions", [(13, 4), (3, 1)])
def test_removes_exactly_the_kmers_seen_in_earlier_documents(strained, k, partitions):
    rows = make_overlapping_rows()
    trimmed_df = remove_repeated_spans(
        make_corpus(strained, rows, partitions), k, bucket_bytes=20_000
    )
    assert_same_rows(outcomes(trimmed_df.collect()), trim_by_brute_force(rows, k))


def test_multi_stage_shuffle_matches_brute_force(strained, monkeypatch):
    monkeypatch.setattr(kmer_edges, "MAX_DIRECT_BUCKETS", 4)
    rows = make_overlapping_rows()
    docs = make_corpus(strained, rows, 4)
    assert (
        get_physical_plan(kmer_edges.find_repeated_segments(docs, 13, 5_000)).count(
            "repack("
        )
        == 2
    )
    trimmed_df = remove_repeated_spans(docs, 13, bucket_bytes=5_000)
    assert_same_rows(outcomes(trimmed_df.collect()), trim_by_brute_force(rows, 13))


def test_records_first_source_of_span_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "x a b c d"),
        (2, "a b c d"),
        (3, "One,\ttwo.\na b c d\nThree."),
        (4, None),
    ]
    trimmed_by_id = {
        row.doc_id: row
        for row in remove_repeated_spans(make_corpus(spark, rows, 2), 3).collect()
    }
    assert [trimmed_by_id[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        "x a b c d",
        "",
        "One,\ttwo.\nThree.",
        None,
    ]
    assert trimmed_by_id[3].spans == [(2, 6, 1, 1)]


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    original_hash_each = batches.hash_each
    monkeypatch.setattr(
        batches, "hash_each", lambda words: original_hash_each(words) % 2
    )
    rows = [
        (doc_id, " ".join(generate_words(Random(doc_id), 200))) for doc_id in range(10)
    ]
    assert (
        remove_repeated_spans(make_corpus(spark, rows), 3)
        .filter("n_removed > 0")
        .isEmpty()
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_spans(make_corpus(spark, [])).isEmpty()


def test_repeated_spans_query_matches_sql_spec(spark, medium_shop):
    assert_matches_spec(
        queries.repeated_spans(spark, medium_shop), "repeated_spans", medium_shop
    )
