"""Exact top-k inner product search using histogram-based selection.

Queries are sent to tasks in size-limited blocks and each task scores its own candidates, so neither
candidates nor scores are shuffled. In each pass the tasks build score histograms, Spark merges
them, and the bin containing a query's kth score becomes its search range for the next pass. Once
the bin width is 1 the kth score is known, and a final pass keeps the candidates at or above it.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm.batches import BatchColumns, arrow_schema
from feira.operators.numbering import with_row_numbers
from feira.operators.stacking import union_all
from feira.sources.scratch import materialize, materialize_and_clean_up

BIN_BITS = 10
BINS = 1 << BIN_BITS

# Maximum number of 8-byte values per query block. Tasks score each block in smaller batches.
MAX_BLOCK_ELEMENTS = 4_000_000
QUERY_BATCH_SIZE = 128

# Below this norm, all scores and their differences fit in 64 bits.
MAX_NORM = 2.0**30
SENTINEL_SCORE = -(2**62)

NORM_EXPR = "sqrt(aggregate(vector, 0D, (total, part) -> total + double(part) * part))"


class QueryBatch(NamedTuple):
    """A batch of queries sorted by id. ``floors`` holds a lower bound on each query's kth score."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray


# Reduces a query batch, the candidate ids and their score matrix to a task's output columns.
ScoreReducer = Callable[[QueryBatch, np.ndarray, np.ndarray], BatchColumns]


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it. Null or non-finite values yield null."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(scale * value))

    return F.transform(embedding, quantize)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_numbers: int = MAX_BLOCK_ELEMENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, ties
    are broken by the smaller id, and all candidates are returned if there are fewer than ``k``.
    Shorter vectors are zero-padded. A row is dropped if its id, vector or any component is null, or
    if its norm is large enough for a score to overflow. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """

    def build_top_k() -> DataFrame:
        numbered_queries = with_row_numbers(
            _filter_valid_vectors(queries), "place", first=0
        )
        valid_candidates = materialize(_filter_valid_vectors(candidates), "candidates")
        query_stats = _compute_vector_stats(numbered_queries)
        max_candidate_norm = _compute_vector_stats(valid_candidates).norm
        score_bits = ceil(query_stats.norm * max_candidate_norm * 1.001).bit_length()
        queries_per_block = max(block_numbers // (query_stats.width + 2), 1)

        def search_block(start: int) -> DataFrame:
            block_df = numbered_queries.filter(
                F.col("place").between(start, start + queries_per_block - 1)
            )
            block = block_df.toArrow().sort_by("vec_id")
            lower_bounds = np.full(len(block), -(1 << score_bits))
            query_batch = QueryBatch(
                block["vec_id"].to_numpy(), _to_matrix(block["vector"]), lower_bounds
            )
            return materialize(
                _top_k_for_block(query_batch, valid_candidates, k, score_bits), "best"
            )

        return union_all(
            map(search_block, range(0, max(query_stats.rows, 1), queries_per_block))
        )

    return materialize_and_clean_up(build_top_k, "top_k")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
        )
        .filter(f"vec_id IS NOT NULL AND {NORM_EXPR} < {MAX_NORM}D")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _compute_vector_stats(vectors: DataFrame) -> Row:
    """Return the number of ``rows`` and the maximum vector ``width`` and ``norm``."""
    max_exprs = {
        "width": "zeroifnull(max(size(vector)))",
        "norm": f"zeroifnull(max({NORM_EXPR}))",
    }
    return vectors.agg(*alias_columns(rows="count(*)", **max_exprs)).first()


def _top_k_for_block(
    queries: QueryBatch, candidates: DataFrame, k: int, score_bits: int
) -> DataFrame:
    """Refine each query's lower bound to its kth score, then return its top ``k`` candidates."""
    for shift in reversed(range(0, score_bits + 1, BIN_BITS)):
        schema = "query_id bigint, floor bigint, count bigint"
        histogram = _score_candidates(
            queries, candidates, partial(_build_score_histogram, k, shift), schema
        )
        kth_bins = _find_kth_score_bins(histogram, k).toArrow()
        lower_bounds = queries.floors.copy()
        lower_bounds[np.searchsorted(queries.ids, kth_bins["query_id"])] = kth_bins[
            "floor"
        ]
        queries = queries._replace(floors=lower_bounds)

    schema = "query_id bigint, vec_id bigint, score bigint"
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _score_candidates(queries, candidates, partial(_select_top_k_scores, k), schema)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _find_kth_score_bins(histogram: DataFrame, k: int) -> DataFrame:
    """Return the lower edge of each query's kth-score bin, falling back to its lowest bin."""
    descending_window = Window.partitionBy("query_id").orderBy(F.desc("floor"))
    return (
        histogram.groupBy("query_id", "floor")
        .agg(*alias_columns(count="sum(count)"))
        .withColumn("above", F.sum("count").over(descending_window) - F.col("count"))
        .filter(F.col("above") < k)
        .groupBy("query_id")
        .agg(*alias_columns(floor="min(floor)"))
    )


def _score_candidates(
    queries: QueryBatch, candidates: DataFrame, step: ScoreReducer, schema: str
) -> DataFrame:
    """Score all candidates against a query block and reduce each score matrix with ``step``."""
    output_schema = arrow_schema(schema)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (unsorted.sort_by("vec_id") for unsorted in batches):
            ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["vector"])
            for start in range(0, len(queries.ids), QUERY_BATCH_SIZE):
                query_batch = QueryBatch(
                    *(values[start : start + QUERY_BATCH_SIZE] for values in queries)
                )
                scores = _inner_products(query_batch.vectors, vectors)
                scores[query_batch.ids[:, None] == ids] = SENTINEL_SCORE
                yield pa.RecordBatch.from_pydict(
                    step(query_batch, ids, scores), output_schema
                )

    return candidates.mapInArrow(score_batches, schema)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 math when all sums fit in 53 bits."""
    left, right = left[:, : right.shape[1]], right[:, : left.shape[1]]
    upper_bound = int(abs(left).sum(axis=1).max()) * int(abs(right).max(initial=0))
    dtype = np.float64 if upper_bound < 2**53 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


def _build_score_histogram(
    k: int, shift: int, queries: QueryBatch, ids: np.ndarray, scores: np.ndarray
) -> BatchColumns:
    """Count scores per bin, starting at each query's lower bound. The last bin holds the overflow.

    Bins below the local kth score cannot contain the global kth score, so they are not emitted.
    """
    num_columns = BINS + 2
    bins = np.clip((scores - queries.floors[:, None]) >> shift, -1, BINS) + 1
    flat_indices = bins + num_columns * np.arange(len(scores))[:, None]
    counts = np.bincount(
        flat_indices.ravel(), minlength=num_columns * len(scores)
    ).reshape(-1, num_columns)[:, 1:]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bin_indices = np.nonzero((counts > 0) & (counts_above < k))
    lower_bounds = queries.floors[rows] + (bin_indices << shift)
    return {
        "query_id": queries.ids[rows],
        "floor": lower_bounds,
        "count": counts[rows, bin_indices],
    }


def _select_top_k_scores(
    k: int, queries: QueryBatch, ids: np.ndarray, scores: np.ndarray
) -> BatchColumns:
    """Select scores above each query's kth score, plus up to ``k`` ties with the smallest ids."""
    kth_scores = queries.floors[:, None]
    ties = scores == kth_scores
    rows, cols = np.nonzero((scores > kth_scores) | (ties & (ties.cumsum(axis=1) <= k)))
    return {
        "query_id": queries.ids[rows],
        "vec_id": ids[cols],
        "score": scores[rows, cols],
    }
