"""Find connected components by running union-find per partition and merging the forests."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feira.llm.copies import materialize_compact
from feira.operators.components import connected_components

EDGES_PER_TASK = 1_000_000


def union_find(edges: DataFrame, links_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Roots are omitted. Each task reduces its partition of the edges to a flat forest. Overlapping
    trees from different tasks are then merged by joins, so no task has to hold a whole component.
    """
    materialized = materialize_compact(edges.toDF("node", "root"), "links")
    partitioned = materialized.repartition(materialized.count() // links_per_task + 1)
    return connected_components(
        partitioned.mapInArrow(_find_local_roots, "node bigint, root bigint")
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[parents]})
