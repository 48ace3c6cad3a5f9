"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

Best fit is sequential, so document chunks are hash-partitioned into shards of bounded size, and each
shard is packed independently. Every shard has the same length distribution as the corpus, so
sharding wastes little more than the last sequence of each shard.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from math import ceil
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm.batches import lengths_to_offsets
from feira.llm.columns import group_key
from feira.llm.copies import materialize_compact
from feira.operators.skew import find_hot_keys, salted_join

CHUNKS_PER_SHARD = 50_000

# Duplicate rows are shuffled in bundles of up to this fraction of a shard, to avoid skew.
BUNDLE_FRACTION = 0.02

# The low bits of a sequence id hold the sequence's index within its shard.
SEQUENCE_BITS = 32

# Cost by sequence length, in units of per-token compute: fixed overhead + tokens + attention.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1024, 2048, 4096, 8192)
}

PLACEMENT_SCHEMA = (
    "sequence_id bigint, capacity bigint, filled bigint, offset bigint, "
    "doc_id bigint, length bigint, copy bigint, start bigint, n_tokens bigint"
)


def pack_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign every token to a sequence, given each document's ``doc_id`` and ``n_tokens``.

    ``costs`` maps each allowed sequence length to its cost. Only documents over the maximum length
    are split, into chunks of that length plus a remainder. Each output row is one chunk: ``n_tokens``
    tokens from position ``start`` in one ``copy`` of a document of ``length`` tokens. The chunk is
    placed at ``offset`` in sequence ``sequence_id``, which uses ``filled`` tokens of its ``capacity``.

    Duplicate rows are all packed, as copies 0, 1 and so on, and a null id is a regular value.
    A document with a zero or null token count gets a row with no sequence. The result does not
    depend on the order or the partitioning of the input.
    """
    max_length = max(costs)
    bundle_size = ceil(BUNDLE_FRACTION * pieces_per_shard)
    chunks = materialize_compact(
        token_counts.selectExpr(
            "bigint(doc_id) AS doc_id", "bigint(greatest(n_tokens, 0)) AS length"
        )
        .groupBy("doc_id", "length")
        .count()
        .withColumn("copy", F.expr(f"explode(sequence(0, count - 1, {bundle_size}))"))
        .withColumn(
            "start",
            F.expr(f"explode(sequence(0, greatest(length - 1, 0), {max_length}))"),
        )
        .selectExpr(
            "doc_id",
            "length",
            "copy",
            "start",
            f"least(length - start, {max_length}) AS n_tokens",
            f"least(count - copy, {bundle_size}) AS copies",
        ),
        "pieces",
    )
    num_shards = (chunks.agg(F.sum("copies")).first()[0] or 0) // pieces_per_shard + 1
    shard = F.pmod(F.xxhash64("doc_id", "length", "copy", "start"), F.lit(num_shards))

    def pack_shard(table: pa.Table) -> pa.Table:
        sort_keys = ["n_tokens", "doc_id", "length", "copy", "start"]
        table = table.sort_by([(name, "descending") for name in sort_keys])
        copy_counts = table["copies"].to_numpy()
        row_indices = np.repeat(np.arange(len(table)), copy_counts)
        table = table.take(row_indices)
        sizes = table["n_tokens"].to_numpy()
        index_in_bundle = (
            np.arange(len(table)) - lengths_to_offsets(copy_counts)[row_indices]
        )
        sequence_ids, offsets = pack_best_fit(sizes.tolist(), costs)
        filled = np.bincount(sequence_ids, sizes).astype(np.int64)
        capacities = np.array(
            [find_cheapest_length(total, costs) for total in filled.tolist()]
        )
        placements = {
            "sequence_id": (table["shard"].to_numpy() << SEQUENCE_BITS) + sequence_ids,
            "capacity": capacities[sequence_ids],
            "filled": filled[sequence_ids],
            "offset": np.array(offsets),
        }
        return pa.table(
            {
                name: pa.array(values, mask=sizes == 0)
                for name, values in placements.items()
            }
            | {
                "doc_id": table["doc_id"],
                "length": table["length"],
                "copy": table["copy"].to_numpy() + index_in_bundle,
                "start": table["start"],
                "n_tokens": sizes,
            }
        )

    return (
        chunks.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, PLACEMENT_SCHEMA)
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Return the sequence id and offset of each chunk. ``sizes`` must be in descending order.

    Each chunk goes to the open sequence with the tightest fit, regardless of sequence length. If
    none fits, a new sequence is opened at the length with the lowest cost per expected token. The
    estimate counts this chunk plus later chunks that fit the remainder and won't fill a tighter gap.
    """
    sequence_ids, offsets, filled = [], [], []
    open_sequences: list[tuple[int, int]] = []
    prefix_sums = [0, *accumulate(sizes)]
    free_by_gap = np.zeros(max(costs) + 1, np.int64)

    def estimate_token_cost(index: int, length: int) -> float:
        gap = length - sizes[index]
        first_to_fit = bisect_left(sizes, -gap, lo=index + 1, key=neg)
        available_tokens = (
            prefix_sums[-1] - prefix_sums[first_to_fit] - free_by_gap[: gap + 1].sum()
        )
        return costs[length] / max(sizes[index] + min(max(available_tokens, 0), gap), 1)

    for index, size in enumerate(sizes):
        if (best_fit := bisect_left(open_sequences, (size, 0))) < len(open_sequences):
            free_space, sequence_id = open_sequences.pop(best_fit)
            free_by_gap[free_space] -= free_space
        else:
            valid_lengths = (length for length in sorted(costs) if length >= size)
            free_space = min(valid_lengths, key=partial(estimate_token_cost, index))
            sequence_id = len(filled)
            filled.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(filled[sequence_id])
        filled[sequence_id] += size
        if remaining := free_space - size:
            insort(open_sequences, (remaining, sequence_id))
            free_by_gap[remaining] += remaining
    return sequence_ids, offsets


def find_cheapest_length(n_tokens: int, costs: Mapping[int, float]) -> int:
    """Return the cheapest length that holds ``n_tokens``, used to downsize a packed sequence."""
    return min((cost, length) for length, cost in costs.items() if length >= n_tokens)[
        1
    ]


def fill_sequences(
    placements: DataFrame, tokenized_docs: DataFrame, pad_token_id: int
) -> DataFrame:
    """Build each sequence's padded ``tokens`` and the start ``offsets`` of its chunks.

    ``tokenized_docs`` has the ``doc_id`` and ``tokens`` of the packed documents. Rows with the same
    id and length are treated as copies of one document.
    """
    join_key = group_key("doc_id", "length").alias("key")
    chunks = materialize_compact(
        placements.filter("n_tokens > 0").select("*", join_key), "pieces"
    )
    with_length = tokenized_docs.select(
        "doc_id", "tokens", F.size("tokens").alias("length")
    )
    documents = with_length.groupBy(join_key).agg(F.min("tokens").alias("tokens"))
    chunk_expr = "struct(offset, slice(tokens, start + 1, n_tokens) AS tokens)"
    padded_expr = f"flatten(pieces.tokens) || array_repeat({pad_token_id}, int(capacity - filled))"
    return (
        salted_join(
            chunks, documents, "key", find_hot_keys(chunks, "key"), "sequence_id"
        )
        .groupBy("sequence_id", "capacity", "filled")
        .agg(*alias_columns(pieces=f"sort_array(collect_list({chunk_expr}))"))
        .select(
            "sequence_id", *alias_columns(tokens=padded_expr, offsets="pieces.offset")
        )
    )


def summarize_packing(placements: DataFrame) -> DataFrame:
    """Return the total ``sequences``, ``tokens`` and ``padding`` for each ``capacity``."""
    return (
        placements.filter("offset = 0")
        .groupBy("capacity")
        .agg(
            *alias_columns(
                sequences="count(*)",
                tokens="sum(filled)",
                padding="sum(capacity - filled)",
            )
        )
    )
