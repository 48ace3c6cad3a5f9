"""Connect dense clusters of sets near the similarity threshold without enumerating all pairs.

Thousands of near-duplicates of one text can each be slightly too far from the cluster centre yet
similar to another member. No filter can identify those pairs, so each cluster (``crowd``) is split
into tiles of bounded size. A task computes all intersection sizes in its tile with a matrix
product, and returns only the pairs needed to preserve the connected components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feira.functions import alias_columns
from feira.llm.batches import arrow_schema
from feira.operators.skew import find_hot_keys, salted_join

# Approximate number of elements on each side of a tile. Every set counts as at least MIN_LOAD
# elements, which also bounds the number of sets.
TILE_ELEMENTS = 400_000
MIN_LOAD = 200
COLUMNS_AT_ONCE = 2048

PAIRS_SCHEMA = "one bigint, other bigint"


def find_connecting_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return pairs (``one``, ``other``) that connect the same groups as all similar pairs would.

    ``members`` has ``crowd``, ``doc_id``, ``group_id`` and distinct ``elements``. ``percent`` is
    the Jaccard similarity threshold. A cluster's largest group is compared with the other groups,
    but not with itself.
    """
    layout_aggs = alias_columns(
        main_group="max_by(group_id, (load, group_id))",
        rows=f"ceil((sum(load) - max(load)) / {TILE_ELEMENTS})",
        columns=f"ceil(sum(load) / {TILE_ELEMENTS})",
    )
    cluster_layouts = (
        members.groupBy("crowd", "group_id")
        .agg(*alias_columns(load=f"sum(greatest(size(elements), {MIN_LOAD}))"))
        .groupBy("crowd")
        .agg(*layout_aggs)
        .filter("rows > 0")
    )
    with_layout = salted_join(
        members, cluster_layouts, "crowd", find_hot_keys(members, "crowd"), "doc_id"
    )

    def assign_tiles(sets: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return sets.selectExpr(
            *members.columns,
            f"'{hash_axis}' AS side",
            f"pmod(xxhash64(doc_id), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
        )

    output_schema = arrow_schema(PAIRS_SCHEMA)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["side"], side)) for side in ("row", "column")
        )
        return pa.Table.from_pylist(
            list(_find_spanning_forest(left, right, percent)), output_schema
        )

    row_side = assign_tiles(
        with_layout.filter("group_id != main_group"), "row", "column"
    )
    tiles = row_side.unionByName(assign_tiles(with_layout, "column", "row")).groupBy(
        "crowd", "row", "column"
    )
    return tiles.applyInArrow(find_tile_pairs, PAIRS_SCHEMA)


def _find_spanning_forest(
    left: pa.Table, right: pa.Table, percent: int
) -> Iterator[dict]:
    """Yield a tile's similar pairs, skipping those whose groups are already connected."""
    overlap_matrix = _count_overlaps(
        left["elements"].combine_chunks(), right["elements"].combine_chunks()
    )
    combined = pa.concat_tables([left, right])
    ids = combined["doc_id"].to_pylist()
    sizes = pc.list_value_length(combined["elements"]).to_numpy()
    labels = combined["group_id"].to_numpy().copy()
    for i, overlaps in enumerate(overlap_matrix):
        union_sizes = sizes[i] + sizes[len(left) :] - overlaps
        matches = len(left) + np.flatnonzero(100 * overlaps >= percent * union_sizes)
        matches = matches[labels[matches] != labels[i]]
        if len(matches):
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[i]
            yield from (
                {"one": ids[i], "other": ids[j]} for j in matches[first_indices]
            )


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    common = np.intersect1d(
        left.flatten().unique(), right.flatten().unique(), assume_unique=True
    )

    def iter_indicator_blocks(sets: pa.ListArray) -> Iterator[np.ndarray]:
        row_indices = pc.list_parent_indices(sets).to_numpy()
        col_indices = (
            pc.index_in(sets.flatten(), pa.array(common)).fill_null(-1).to_numpy()
        )
        for start in range(0, len(common), COLUMNS_AT_ONCE):
            matrix = np.zeros(
                (len(sets), min(COLUMNS_AT_ONCE, len(common) - start)), np.float32
            )
            in_block = (start <= col_indices) & (col_indices < start + COLUMNS_AT_ONCE)
            matrix[row_indices[in_block], col_indices[in_block] - start] = 1
            yield matrix

    overlap_matrix = np.zeros((len(left), len(right)), np.int64)
    for left_block, right_block in zip(
        iter_indicator_blocks(left), iter_indicator_blocks(right)
    ):
        overlap_matrix += (left_block @ right_block.T).astype(np.int32)
    return overlap_matrix
