"""Generate consecutive surrogate keys without moving a table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.operators.sizes import get_broadcast_threshold, table_bytes
from feira.reporting import create_report_df
from feira.sources.scratch import materialize

# ``monotonically_increasing_id`` puts the row position in these low bits, the partition id above.
POSITION_BITS = 33
POSITION_MASK = (1 << POSITION_BITS) - 1

# Unique integers are ranked in blocks of at most 2**21. A trillion rows fill about 500,000 blocks.
BLOCK_BITS = 21
MAX_BLOCKS = 500_000

# A bitmap word covers 2**6 consecutive integers. Its broadcast size includes its index and offset.
WORD_BITS = 6
WORD_BYTES = 24


class BlockStats(NamedTuple):
    """Value counts per block, with the null count under the key None.

    ``words`` is a bitmap of the values. It is only set for a large table, when the values are
    unique and the bitmap is small enough to broadcast.
    """

    counts: dict[int | None, int]
    words: DataFrame | None


# None if there are too many blocks.
BlockSizes = BlockStats | None


def with_row_numbers(
    rows: DataFrame, name: str, order_by: Sequence[str] = (), first: int = 1
) -> DataFrame:
    """Prepend a column ``name`` of consecutive row numbers from ``first``, ordered by ``order_by``.

    The rows are range-partitioned, sorted and materialized with their position in the partition.
    A row number is that position plus the sizes of all preceding partitions, so only one count per
    partition is collected. Materializing pins the sampled range bounds, which keeps the counts
    consistent with the rows even if tasks are retried. Without ``order_by`` the rows are not
    shuffled. An existing column with the same name is replaced.
    """
    other_cols = [column for column in rows.columns if column != name]
    if order_by:
        rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    rows = rows.selectExpr(*other_cols, "monotonically_increasing_id() AS _place")
    indexed = materialize(rows, "numbered")

    partition_id = f"int(shiftright(_place, {POSITION_BITS}))"
    partition_sizes = dict(indexed.groupBy(F.expr(partition_id)).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=first)
    )
    row_number = f"array({offsets})[{partition_id}] + (_place & {POSITION_MASK})"
    return indexed.selectExpr(f"{row_number} AS {name}", *other_cols)


def compute_block_sizes(rows: DataFrame, order_col: str) -> BlockSizes:
    """Count unique integers per block for :func:`with_rank_by_blocks`, using only ``order_col``."""
    threshold = get_broadcast_threshold(rows)
    if not 0 < threshold < table_bytes(rows):
        counts = (
            rows.groupBy(F.shiftright(order_col, BLOCK_BITS))
            .count()
            .take(MAX_BLOCKS + 1)
        )
        return BlockStats(dict(counts), None) if len(counts) <= MAX_BLOCKS else None

    group_cols = alias_columns(
        _block=F.shiftright(order_col, BLOCK_BITS),
        _word=F.shiftright(order_col, WORD_BITS),
    )
    word_aggs = alias_columns(
        _size="count(*)", _taken=f"bit_or({_bit_mask_expr(order_col)})"
    )
    bitmap = materialize(rows.groupBy(*group_cols).agg(*word_aggs), "words")
    block_aggs = alias_columns(
        size="sum(_size)", words="count(*)", repeats="any(_size > bit_count(_taken))"
    )
    blocks = bitmap.groupBy("_block").agg(*block_aggs).take(MAX_BLOCKS + 1)
    if len(blocks) > MAX_BLOCKS:
        return None
    can_broadcast = WORD_BYTES * sum(block.words for block in blocks) <= threshold
    use_bitmap = can_broadcast and not any(block.repeats for block in blocks)
    return BlockStats(
        {block["_block"]: block.size for block in blocks},
        bitmap if use_bitmap else None,
    )


def with_rank_by_blocks(
    rows: DataFrame, name: str, order_col: str, block_sizes: BlockSizes
) -> DataFrame:
    """Number rows from 1 like :func:`with_row_numbers`, but lazily, with no sampling or write.

    ``block_sizes`` must count exactly the values in ``order_col``, but may be computed from a much
    cheaper plan than ``rows``. Falls back to range partitioning if the values are too sparse to
    count in blocks. With a bitmap, a row's rank is the number of set bits up to and including its
    own, and no rows are shuffled. Without one, each block is sorted in a single task.
    """
    if block_sizes is None:
        return with_row_numbers(rows, name, [order_col])
    other_cols = [column for column in rows.columns if column != name]
    blocks = sorted(block_sizes.counts.keys() - {None})

    def with_block_offsets(df: DataFrame) -> DataFrame:
        if len(blocks) <= 1:
            return df.withColumn("_earlier", F.lit(0).cast("long"))
        offsets = list(
            zip(blocks, accumulate(map(block_sizes.counts.get, blocks), initial=0))
        )
        offsets_df = create_report_df(
            rows.sparkSession, offsets, "_block bigint, _earlier bigint"
        )
        return df.join(F.broadcast(offsets_df), "_block")

    if block_sizes.words is None:
        rows = with_block_offsets(
            rows.withColumn("_block", F.shiftright(order_col, BLOCK_BITS))
        )
        local_rank = F.row_number().over(
            Window.partitionBy("_block").orderBy(order_col)
        )
    else:
        offset_in_block = "sum(_size) OVER (PARTITION BY _block ORDER BY _word) - _size"
        bitmap = with_block_offsets(block_sizes.words).selectExpr(
            "_word", "_taken", f"_earlier + {offset_in_block} AS _earlier"
        )
        rows = rows.join(
            F.broadcast(bitmap), F.shiftright(order_col, WORD_BITS) == F.col("_word")
        )
        # The left shift discards the bits above this row's bit.
        local_rank = F.expr(f"bit_count(shiftleft(_taken, 63 - int({order_col} & 63)))")
    return rows.select((local_rank + F.col("_earlier")).alias(name), *other_cols)


def _bit_mask_expr(value_col: str) -> str:
    return f"shiftleft(1L, int({value_col} & 63))"
