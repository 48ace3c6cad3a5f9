"""Size estimates for choosing a join strategy. None of them triggers a Spark job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum build-side size per task for a hash join, which avoids sorting the other side.
# Larger inputs use a sort-merge join because it can spill to disk.
HASH_JOIN_MAX_BYTES = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate, which ignores filters and multiplies join sides."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's leaf relations, which joins do not inflate."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )


def table_bytes(df: DataFrame) -> int:
    """Like :func:`input_bytes`, but count each table once even if it is scanned repeatedly."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(table.computeStats().sizeInBytes() for table in tables.values())


def get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def get_split_bytes(df: DataFrame) -> int:
    """Return the maximum number of bytes that one task reads in a file scan."""
    return df.sparkSession._jconf.filesMaxPartitionBytes()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will broadcast this DataFrame automatically."""
    return estimated_bytes(df) <= get_broadcast_threshold(df)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a bounded lookup table, such as a calendar, if it is small enough."""
    return (
        F.broadcast(lookup)
        if estimated_bytes(lookup) <= HASH_JOIN_MAX_BYTES
        else lookup
    )


def hash_if_small(lookup: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a table of unique keys if its size per partition is small."""
    fits_hash_join = (
        estimated_bytes(lookup) <= get_shuffle_partitions(lookup) * HASH_JOIN_MAX_BYTES
    )
    return lookup.hint("shuffle_hash") if fits_hash_join else lookup
