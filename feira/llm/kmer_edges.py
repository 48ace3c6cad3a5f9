"""Find the repeated edges of a corpus's de Bruijn graph and the document segments they cover.

Each k-gram of words is an edge from the node of its first k - 1 words to the node of its last
k - 1. An edge is identified by its source coordinate: the lowest ``doc_id`` that contains it and
its first position in that document.

A corpus has about one edge per word, so edges are packed into arrays (packets) for the shuffle, at
about 13 bytes per edge. Like a map-side combine, each batch first links its duplicates to its own
first document with that edge and emits only that document's edges, so a very common passage reaches
its reducer once per batch. One hash selects an edge's bucket and an independent hash identifies it
within the bucket. Bucket size does not grow with the corpus, so the collision probability per edge
stays at about 1 in 10**13.

A very large corpus has more buckets than a batch has edges, which would leave one edge per packet.
It uses a two-stage shuffle instead: packets go to a bucket group first and are repacked there for
their final buckets. A ``lane`` is the index of a bucket within its group.
"""

from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from feira.llm.batches import (
    BatchColumns,
    Words,
    arrow_schema,
    to_list_array,
    free_unused_memory,
    map_text_batches,
    mix,
    find_run_boundaries,
)

TEXT_BYTES_PER_BUCKET = 8 * 1024 * 1024

# With this many buckets, a batch still has about twenty edges per bucket.
MAX_DIRECT_BUCKETS = 2**15

# Split paths at source positions that are multiples of this, to bound all downstream group sizes.
EDGES_PER_BLOCK = 512

# A packet holds edge occurrences, with either their ``edge`` hash or, once known, the ``source_id``
# of an earlier document with that edge and the ``shift`` from ``position`` to the source position.
# In the first stage of a two-stage shuffle, ``bucket`` is the bucket group, and each occurrence's
# ``lane`` selects its final bucket within that group.
PACKET_SCHEMA = (
    "bucket bigint, doc_id array<bigint>, position array<int>, edge array<bigint>, "
    "source_id array<bigint>, shift array<int>, lane array<int>"
)
SEGMENT_SCHEMA = (
    "doc_id bigint, source_id bigint, block int, shift int, head int, tail int"
)


def find_repeated_segments(
    texts: DataFrame, k: int, bucket_bytes: int = TEXT_BYTES_PER_BUCKET
) -> DataFrame:
    """Find runs of consecutive edges that a document shares with a source document of lower ID.

    A segment spans the source's nodes from position ``head`` to ``tail``, and occurs ``shift``
    positions earlier in the document itself. Segments found by different tasks may be adjacent or
    overlap.
    """
    texts = texts.where("doc_id IS NOT NULL")
    num_buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // bucket_bytes + 1
    num_lanes = isqrt(num_buckets) if num_buckets > MAX_DIRECT_BUCKETS else 1
    packet_schema = arrow_schema(PACKET_SCHEMA)
    segment_schema = arrow_schema(SEGMENT_SCHEMA)

    def pack(occurrences: pd.DataFrame, keys: np.ndarray | pd.Series) -> pa.Table:
        bucket_ids = mix(np.asarray(keys).view(np.uint64)) % num_buckets
        if num_lanes == 1:
            return _pack_occurrences(occurrences, bucket_ids, packet_schema)
        bucket_groups, lane = np.divmod(bucket_ids, num_lanes)
        return _pack_occurrences(
            occurrences.assign(lane=lane.astype(np.int32)), bucket_groups, packet_schema
        )

    def extract_edges(batch: pa.RecordBatch) -> BatchColumns:
        occurrences, bucket_hashes = _extract_edge_occurrences(batch, k)
        repeats = _repeats(occurrences)
        originals = occurrences.drop(repeats.index)
        tables = [
            pack(originals, bucket_hashes[originals.index]),
            pack(repeats, repeats["source_id"]),
        ]
        return {
            name: pa.concat_tables(tables)[name].combine_chunks()
            for name in packet_schema.names
        }

    def find_sources(packets: pa.Table) -> pa.Table:
        is_unlinked = pc.is_valid(packets["edge"])
        repeats = _repeats(
            _unpack_occurrences(
                packets.filter(is_unlinked), "doc_id", "position", "edge"
            )
        )
        linked = packets.filter(pc.invert(is_unlinked)).cast(packet_schema)
        return pa.concat_tables([linked, pack(repeats, repeats["doc_id"])])

    def find_segments(packets: pa.Table) -> pa.Table:
        repeats = _unpack_occurrences(
            packets, "doc_id", "position", "source_id", "shift"
        )
        return pa.table(_build_segments(_resolve_sources(repeats)), segment_schema)

    edges = map_text_batches(texts, extract_edges, PACKET_SCHEMA)
    repeats = _group_by_bucket(edges, num_lanes).applyInArrow(
        find_sources, PACKET_SCHEMA
    )
    return _group_by_bucket(repeats, num_lanes).applyInArrow(
        find_segments, SEGMENT_SCHEMA
    )


def _group_by_bucket(packets: DataFrame, num_lanes: int) -> GroupedData:
    """Group packets by their final bucket, using a two-stage shuffle if ``num_lanes`` exceeds 1.

    Each bucket group is split into ``num_lanes`` shards (the ``share`` column), so a shard is about
    the size of a bucket and no task holds a whole group. Packets without a ``lane`` already have
    their final bucket. They get a null shard and pass through unchanged.
    """
    if num_lanes == 1:
        return packets.groupBy("bucket")
    packet_schema = arrow_schema(PACKET_SCHEMA)

    def repack(shard: pa.Table) -> pa.Table:
        def route_to_buckets(mask: pa.ChunkedArray, *column_names: str) -> pa.Table:
            occurrences = _unpack_occurrences(
                shard.filter(mask), "lane", "doc_id", "position", *column_names
            )
            lane = occurrences.pop("lane").to_numpy(np.int64)
            return _pack_occurrences(
                occurrences,
                shard["bucket"][0].as_py() * num_lanes + lane,
                packet_schema,
            )

        if shard["share"].null_count:
            return shard.drop_columns("share").cast(packet_schema)
        is_unlinked = pc.is_valid(shard["edge"])
        tables = [
            route_to_buckets(is_unlinked, "edge"),
            route_to_buckets(pc.invert(is_unlinked), "source_id", "shift"),
        ]
        return pa.concat_tables(tables)

    shard_id = F.expr(
        f"if(lane IS NULL, NULL, pmod(xxhash64(doc_id[0], position[0]), {num_lanes}))"
    )
    shards = packets.withColumn("share", shard_id).groupBy("bucket", "share")
    return shards.applyInArrow(repack, PACKET_SCHEMA).groupBy("bucket")


def _extract_edge_occurrences(
    batch: pa.RecordBatch, k: int
) -> tuple[pd.DataFrame, np.ndarray]:
    """Deduplicate a batch's rows, then return all edge occurrences and their bucketing hashes."""
    if len(batch["doc_id"].unique()) < len(batch):
        batch = batch.filter(~batch.to_pandas().duplicated().to_numpy())
    words = Words.split(batch["text"])
    is_start = words.positions <= (words.per_text() - k)[words.rows]
    edge_hashes, bucket_hashes = (
        hashes[is_start] for hashes in words.window_hashes(k, count=2)
    )
    columns = {
        "doc_id": batch["doc_id"].to_numpy()[words.rows[is_start]],
        "position": words.positions[is_start].astype(np.int32),
        "edge": edge_hashes.view(np.int64),
    }
    return pd.DataFrame(columns, copy=False), bucket_hashes


def _repeats(occurrences: pd.DataFrame) -> pd.DataFrame:
    """Return occurrences of edges seen under a lower ``doc_id``, linked to the first occurrence."""
    duplicates = occurrences[occurrences["edge"].duplicated(keep=False)]
    duplicates = duplicates.sort_values(["doc_id", "position"])
    first = duplicates.groupby("edge", sort=False).transform("first")
    linked = duplicates.assign(
        source_id=first["doc_id"], shift=first["position"] - duplicates["position"]
    )
    return linked[linked["source_id"] < linked["doc_id"]].drop(columns="edge")


def _resolve_sources(repeats: pd.DataFrame) -> pd.DataFrame:
    """Resolve batch-local sources to corpus-wide sources, using links co-located in this bucket."""
    local_sources = repeats[repeats["doc_id"].isin(repeats["source_id"])]
    source_lookup = local_sources.drop_duplicates().set_axis(
        ["source_id", "there", "origin", "more"], axis=1
    )
    joined = repeats.assign(there=repeats["position"] + repeats["shift"]).merge(
        source_lookup.astype({"origin": "Int64", "more": "Int32"}), how="left"
    )
    return joined.assign(
        source_id=joined["origin"].fillna(joined["source_id"]).astype(np.int64),
        shift=joined["shift"] + joined["more"].fillna(0).astype(np.int32),
    )


def _build_segments(repeats: pd.DataFrame) -> BatchColumns:
    ordered = repeats.sort_values(["doc_id", "source_id", "shift", "position"])
    nodes = (ordered["position"] + ordered["shift"]).to_numpy()
    keys = {name: ordered[name].to_numpy() for name in ("doc_id", "source_id", "shift")}
    keys["block"] = nodes // EDGES_PER_BLOCK
    boundaries = find_run_boundaries(*keys.values(), nodes - np.arange(len(nodes)))
    first_indices = boundaries[:-1]
    last_indices = boundaries[1:] - 1
    endpoints = {"head": nodes[first_indices], "tail": nodes[last_indices] + 1}
    return {name: values[first_indices] for name, values in keys.items()} | endpoints


def _pack_occurrences(
    occurrences: pd.DataFrame, buckets: np.ndarray, schema: pa.Schema
) -> pa.Table:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    boundaries = find_run_boundaries(buckets[order])
    columns = {
        field.name: pa.nulls(len(boundaries) - 1, field.type) for field in schema
    }
    columns["bucket"] = buckets[order[boundaries[:-1]]].astype(np.int64)
    for name, values in occurrences.items():
        columns[name] = to_list_array(values.to_numpy()[order], boundaries)
    return pa.table(columns, schema)


def _unpack_occurrences(packets: pa.Table, *column_names: str) -> pd.DataFrame:
    free_unused_memory()
    columns = {name: pc.list_flatten(packets[name]).to_numpy() for name in column_names}
    return pd.DataFrame(columns, copy=False)
