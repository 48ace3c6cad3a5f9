"""Test source mixing against manually calculated targets."""

from collections import Counter

import pytest

from feira.llm import queries
from feira.llm.mixing import sample_copy_counts, mix_sources, plan_mix
from tests.comparing import collect_by_key
from tests.llm.corpora import assert_no_python_udfs, make_corpus

# Number of ten-word documents per source, with sources in code point order.
DOC_COUNTS = {"Z": 100, "a": 1000, "é": 600, "🙂": 300, None: 1000}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = [source for source, count in DOC_COUNTS.items() for _ in range(count)]
    return [
        (doc_id, "word " * 10, "en", source) for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_from_capped_sources(strained, rows):
    plan = plan_mix(make_corpus(strained, rows), (5, 2, 1))
    # Of 45,000 words, the two weight-5 sources are capped at 2,000 and 6,000. The rest splits 2:1:2.
    targets = {"Z": 2000, "a": 14_800, "é": 7400, "🙂": 6000, None: 14_800}
    assert collect_by_key(plan, "source", "target") == pytest.approx(targets)

    mixed = mix_sources(make_corpus(strained, rows), plan).collect()
    word_counts = Counter(row.source for row in mixed for _ in range(10))
    assert word_counts == pytest.approx(targets, rel=0.01)
    assert set(Counter(mixed).values()) == {1, 2} and len(set(mixed)) == len(rows)
    assert Counter(
        mix_sources(make_corpus(strained, rows[::-1], 5), plan).collect()
    ) == Counter(mixed)


def test_named_weights_downsample_and_exclude_sources(spark, rows):
    docs = make_corpus(spark, rows)
    mixed = mix_sources(docs, plan_mix(docs, {"a": 1, None: 2}, volume=0.3))
    assert mixed.columns == docs.columns
    assert dict(mixed.groupBy("source").count().collect()) == pytest.approx(
        {"a": 300, None: 600}, abs=10
    )


def test_sampling_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "none"),
        (None, "a " * 50_000),
        (2, " "),
        (3, "b\tc"),
        (3, "b\tc"),
    ]
    docs = make_corpus(spark, rows)
    copy_counts = sample_copy_counts(docs, plan_mix(docs, (1,), volume=9)).select(
        "doc.doc_id", "size", "copies"
    )
    expected = [(1, 0, 0), (None, 50_000, 2), (2, 0, 2), (3, 2, 2), (3, 2, 2)]
    assert Counter(map(tuple, copy_counts.collect())) == Counter(expected)


def test_empty_corpus_returns_empty_mix(spark):
    assert mix_sources(
        make_corpus(spark, []), plan_mix(make_corpus(spark, []), (5, 2, 1))
    ).isEmpty()


def test_query_samples_each_source_close_to_target(spark, large_shop):
    result = queries.source_mix(spark, large_shop)
    assert_no_python_udfs(result)
    assert result.filter("taken > 2 * size").isEmpty()
    joined = result.join(queries.read_table(spark, large_shop, "documents"), "doc_id")
    source_totals = (
        joined.groupBy("source", "source_size", "target").sum("taken").collect()
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.03)
        for _, _, target, sampled_size in source_totals
    )
    assert sum(
        row.target - 1.5 * row.source_size for row in source_totals
    ) == pytest.approx(0, abs=1e-3)
