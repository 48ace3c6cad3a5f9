"""Test top-k search against a brute-force sort of all scores."""

from random import Random

import pytest

from feira.llm import queries
from feira.llm.top_k import quantize_embedding, top_k_inner_products
from tests.comparing import assert_same_rows
from tests.llm.corpora import assert_matches_spec

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def find_top_k_by_brute_force(rows: list[tuple], k: int, every: int) -> list[tuple]:
    results = []
    for query_id, query in rows[::every]:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize("largest", [1, 2**28])
def test_top_k_matches_brute_force_across_blocks_tasks_and_value_ranges(
    strained, largest
):
    rng = Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(4)] for _ in range(100)]
    vectors += [*[vectors[0]] * 50, [], [largest], [0, 0, 0, 0, 0]]
    rng.shuffle(vectors)
    rows = list(enumerate(vectors))
    invalid_rows = [(None, [1]), (300, None), (303, [1, None]), (306, [2**62, 1])]
    vectors_df = strained.createDataFrame(
        [*rows, *rows[:9], *invalid_rows], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.selectExpr("*", "0 AS score", "0 AS floor")
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=5, block_numbers=200
    )
    assert_same_rows(result_df.collect(), find_top_k_by_brute_force(rows, k=5, every=3))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(0, [900, -2]), (1, [-900, 1]), (2, [0, 0])][:count]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = top_k_inner_products(vectors_df, vectors_df, k=5)
    assert_same_rows(result_df.collect(), find_top_k_by_brute_force(rows, k=5, every=1))


def test_quantization_rounds_down_and_maps_non_finite_values_to_null(spark):
    embedding = [0.5, -0.001, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(embedding,)], "embedding array<float>")
    assert df.select(quantize_embedding("embedding", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_nearest_vectors_query_matches_sql_spec(spark, large_shop):
    assert_matches_spec(
        queries.nearest_vectors(spark, large_shop), "nearest_vectors", large_shop
    )
