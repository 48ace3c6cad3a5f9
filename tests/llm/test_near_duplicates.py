"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from feira.llm import crowds, queries, superminhash
from feira.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from feira.llm.prefix_filter import find_cross_group_pairs
from feira.llm.union_find import union_find
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_spec,
    make_corpus,
    get_physical_plan,
    generate_words,
)

SETS_SCHEMA = "doc_id bigint, group_id bigint, elements array<bigint>"


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return 100 * len(left & right) >= percent * len(left | right) > 0


def merge_linked_groups(groups: dict, edges: list[tuple]) -> dict:
    for left_id, right_id in edges:
        min_group, max_group = sorted((groups[left_id], groups[right_id]))
        groups = {
            doc_id: min_group if group == max_group else group
            for doc_id, group in groups.items()
        }
    return groups


def group_by_brute_force(rows: list[tuple], percent: int) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if None not in (left_id, right_id)
        and meets_jaccard_threshold(left, right, percent)
    ]
    groups = merge_linked_groups({doc_id: doc_id for doc_id, _ in shingle_sets}, edges)
    return [
        (doc_id, len(shingles), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def make_near_duplicate_rows() -> list[tuple]:
    """Build exact duplicates, an edit chain, a near-threshold cluster, boilerplate and edge cases."""
    rng = Random(1)
    chain = [generate_words(rng, 120)]
    template = generate_words(rng, 130)
    boilerplate = generate_words(rng, 90)
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    long_doc = generate_words(rng, 40_000)
    texts = [
        " ".join(words)
        for words in (
            *chain,
            *(apply_random_edits(rng, template, rng.randint(1, 3)) for _ in range(80)),
            *(boilerplate + generate_words(rng, rng.randint(3, 30)) for _ in range(60)),
            *[generate_words(rng, 20)] * 90,
            long_doc,
            apply_random_edits(rng, long_doc, 200),
        )
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a B c ",
        "a b c d",
        "É",
        "é",
        "x " * 50,
        "x " * 9,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [*rows, rows[0], rows[0], (None, texts[1]), (rows[2][0], " ".join(chain[3]))]


def test_groups_match_brute_force(strained):
    rows = make_near_duplicate_rows()
    actual = group_near_duplicates(
        make_corpus(strained, rows), SimilarityConfig(percent=85)
    )
    assert_same_rows(actual.collect(), group_by_brute_force(rows, 85))


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    words = generate_words(Random(2), 24)
    # Sharing 16 of 20 shingles is exactly at the 80% threshold; 15 of 20 is below it.
    texts = [words, words[:20], words[5:], words]
    docs = make_corpus(
        spark, [*enumerate(map(" ".join, texts)), (0, " ".join(words)), (7, None)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2, 7]


def test_dropping_few_duplicates_does_not_shuffle_texts(spark, tmp_path):
    make_corpus(spark, [(1, "a b"), (2, "A  b"), (3, "c"), (None, "c")]).write.parquet(
        f"{tmp_path}/in"
    )
    deduplicated = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/in"))
    assert "hashpartitioning" not in get_physical_plan(deduplicated)
    assert_same_rows(deduplicated.select("doc_id").collect(), [(1,), (3,), (None,)])


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(strained):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (None, "a"),
        (None, "c"),
        (None, None),
        (2, "b"),
    ]
    deduplicated = drop_near_duplicates(make_corpus(strained, [*rows, *rows, (3, "d")]))
    assert_same_rows(
        deduplicated.select("doc_id", "text").collect(), [*rows[:-1], (3, "d")]
    )


def test_empty_corpus_returns_no_groups(spark):
    assert group_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_query_matches_sql_spec(spark, medium_shop):
    assert_matches_spec(
        queries.near_duplicates(spark, medium_shop), "near_duplicates", medium_shop
    )


def test_similarity_estimate_is_unbiased_with_lower_variance_than_minhash():
    trials, signature_length = 2000, 128
    elements = np.random.default_rng(0).integers(0, 2**63, (trials, 40), np.uint64)
    left, right = (
        superminhash.signatures(np.full(trials, 30), subset.ravel(), signature_length)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / signature_length


def test_early_termination_does_not_change_signatures(monkeypatch):
    elements = np.random.default_rng(1).integers(0, 2**63, 300, np.uint64)
    singleton_signatures = superminhash.signatures(np.ones(300, int), elements, 64)
    assert (
        np.sort(singleton_signatures >> superminhash.FRACTION_BITS) == np.arange(64)
    ).all()
    monkeypatch.setattr(superminhash, "ELEMENTS_AT_ONCE", 70)
    assert (
        superminhash.signatures(np.array([300]), elements, 64)
        == singleton_signatures.min(axis=0)
    ).all()


def test_near_threshold_cluster_is_connected_with_few_candidate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "TILE_ELEMENTS", 30_000)
    monkeypatch.setattr(crowds, "COLUMNS_AT_ONCE", 7)
    rng = Random(3)
    large_cluster = [rng.sample(range(30), rng.randint(20, 22)) for _ in range(400)]
    small_clusters = [
        rng.sample(range(i // 3 * 99, i // 3 * 99 + 24), 21) for i in range(3, 63)
    ]
    sets = dict(enumerate(large_cluster + small_clusters))
    rows = [(doc_id, max(doc_id, 40), elements) for doc_id, elements in sets.items()]
    candidate_pairs = find_cross_group_pairs(
        spark.createDataFrame(rows, SETS_SCHEMA), 80
    ).collect()

    def find_components(pairs) -> dict:
        similar_pairs = [
            (a, b)
            for a, b in pairs
            if meets_jaccard_threshold(set(sets[a]), set(sets[b]), 80)
        ]
        return merge_linked_groups(
            {doc_id: group for doc_id, group, _ in rows}, similar_pairs
        )

    assert (
        find_components(candidate_pairs)
        == find_components(combinations(sets, 2))
        != find_components([])
    )
    assert len(candidate_pairs) < 3 * len(sets)


def test_prefix_filter_excludes_boilerplate_and_same_group_pairs(spark):
    boilerplate = [
        (i, i, [*range(70), *range(100 * i, 100 * i + 30)]) for i in range(1, 60)
    ]
    same_group = [(i, 100, [*range(-99, 0), 100 * i]) for i in range(100, 160)]
    assert find_cross_group_pairs(
        spark.createDataFrame(boilerplate + same_group, SETS_SCHEMA), 80
    ).isEmpty()


def test_union_find_merges_components_across_tasks(spark):
    nodes = Random(4).sample(range(60), 60)
    edges = [
        *zip(nodes, nodes[1:]),
        *((100, leaf) for leaf in range(101, 130)),
        (200, 200),
    ]
    components = union_find(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task=40
    )
    assert dict(components.collect()) == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(101, 130), 100
    )
