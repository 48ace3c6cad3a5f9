"""Partitioning, bucketing and catalog registration for Parquet tables.

Tables with a ``purchase_month`` column are partitioned by month to enable partition pruning, and
sorted by day within each file. Large tables that receive upserts are also bucketed by key, so they
can be joined with their changes without being shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feira.functions import quoted
from feira.operators.sizes import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    get_split_bytes,
    table_bytes,
)
from feira.sources import files, scratch

MONTH, DAY = "purchase_month", "purchase_date_key"
BUCKET_BYTES = 128 * 1024 * 1024

# In an unpartitioned table, one task sorts a whole bucket, which takes several times its Parquet
# size in memory.
BUCKETS_PER_SPLIT = 8

# Rebucket a table once it outgrows its bucket count by this factor, or reaches this many files
# per bucket.
MAX_GROWTH = 2
MAX_FILES_PER_BUCKET = 4


def write_table(
    df: DataFrame,
    folder: str,
    key_columns: Sequence[str] = (),
    codec: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Overwrite the folder's previous output and return a DataFrame over the written files.

    If ``buckets`` is given, ``df`` is assumed to be bucketed accordingly and is not shuffled.
    """
    spark = df.sparkSession
    files.require_replaceable(spark, folder, "parquet", partition=MONTH)
    partition_columns, sort_columns = (
        [name] if name in df.columns else [] for name in (MONTH, DAY)
    )
    if partition_columns:
        df = df.selectExpr(f"* EXCEPT ({MONTH})", MONTH)
    # Dimensions with numeric keys stay on Snappy, because Spark chooses broadcasts by file size.
    codec = codec or files.choose_codec(df.select(*key_columns) if key_columns else df)
    options = {"path": folder, "compression": codec, "partitionOverwriteMode": "static"}
    write_kwargs = {
        "format": "parquet",
        "mode": "overwrite",
        "partitionBy": partition_columns,
        **options,
    }

    if key_columns and not buckets and table_bytes(df) > get_broadcast_threshold(df):
        buckets = _estimate_bucket_count(df)
        df = repartition_by_bucket(df, key_columns, buckets)
    if buckets:
        writer = df.write.bucketBy(buckets, *key_columns).sortBy(
            *sort_columns, *key_columns
        )
        writer.saveAsTable(scratch.new_table_name(spark), **write_kwargs)
        files.create_marker(spark, files.join(folder, f"_buckets_{buckets}"))
    else:
        output_df = (
            df.hint("rebalance", MONTH).sortWithinPartitions(MONTH, *sort_columns)
            if partition_columns
            else df
        )
        output_df.write.save(**write_kwargs)

    if partition_columns and not _has_month_partitions(spark, folder):
        # An empty partitioned write produces no data files, so write one to preserve the schema.
        df.limit(0).write.parquet(folder, mode="overwrite")
    return spark.read.schema(df.schema).parquet(folder)


def repartition_by_bucket(
    df: DataFrame, key_columns: Sequence[str], buckets: int
) -> DataFrame:
    """Repartition so that all rows for each bucket file are written by a single task."""
    if MONTH in df.columns:
        return df.repartition(MONTH, F.pmod(F.hash(*key_columns), F.lit(buckets)))
    return df.repartition(buckets, *key_columns)


def get_reusable_bucket_count(df: DataFrame, folder: str) -> int | None:
    """Return the folder's bucket count, or None if it is unbucketed or ``df`` needs rebucketing."""
    spark = df.sparkSession
    buckets = _get_stored_bucket_count(spark, folder)
    if not buckets or _estimate_bucket_count(df) > MAX_GROWTH * buckets:
        return None
    partition_glob = (
        files.join(folder, f"{MONTH}=*")
        if _has_month_partitions(spark, folder)
        else folder
    )
    max_files = (
        MAX_FILES_PER_BUCKET * buckets * files.count_glob_matches(spark, partition_glob)
    )
    return (
        buckets
        if files.count_glob_matches(spark, files.join(partition_glob, "*.parquet"))
        < max_files
        else None
    )


def has_files(spark: SparkSession, folder: str) -> bool:
    root_file_count = files.count_glob_matches(spark, files.join(folder, "*.parquet"))
    return root_file_count > 0 or _has_month_partitions(spark, folder)


def read_with_buckets(
    df: DataFrame, folder: str, key_columns: Sequence[str]
) -> DataFrame:
    """Re-read the folder as a bucketed catalog table, or return ``df`` if it is not bucketed."""
    spark = df.sparkSession
    if buckets := _get_stored_bucket_count(spark, folder):
        name = scratch.new_table_name(spark)
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(key_columns)}) INTO {buckets} BUCKETS"
        )
        _create_table(spark, name, folder, df.schema, bucket_clause)
        return spark.table(name)
    return df


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the location of an external catalog table, or None if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    # Only external tables can be dropped without deleting their files.
    if details.get("Type") != "EXTERNAL":
        raise ValueError(f"{name} exists and does not belong to this warehouse.")
    return files.qualify_path(spark, details["Location"])


def register_external_table(
    spark: SparkSession, name: str, folder: str, schema: StructType
) -> None:
    """Create or update an external table over the folder, without ever exposing partial data."""
    if get_table_location(spark, name) is None:
        _create_table(spark, name, folder, schema)
        return
    if MONTH not in schema.names and spark.table(name).schema == schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(folder)}")
        return
    staging_table = scratch.unique_name(name)
    _create_table(spark, staging_table, folder, schema)
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def _estimate_bucket_count(df: DataFrame) -> int:
    bytes_per_bucket = (
        BUCKET_BYTES if MONTH in df.columns else get_split_bytes(df) / BUCKETS_PER_SPLIT
    )
    return min(int(table_bytes(df) / bytes_per_bucket) + 1, get_shuffle_partitions(df))


def _get_stored_bucket_count(spark: SparkSession, folder: str) -> int | None:
    markers = files.glob_paths(spark, files.join(folder, "_buckets_*"))
    return int(markers[0].rsplit("_", 1)[1]) if markers else None


def _has_month_partitions(spark: SparkSession, folder: str) -> bool:
    return files.count_glob_matches(spark, files.join(folder, f"{MONTH}=*")) > 0


def _create_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    bucket_clause: str = "",
) -> None:
    partition_clause = (
        f"PARTITIONED BY ({MONTH})" if _has_month_partitions(spark, folder) else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} {bucket_clause}"
        f" LOCATION {quoted(folder)}"
    )
    if partition_clause:
        spark.catalog.recoverPartitions(name)
