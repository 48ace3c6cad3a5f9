"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_MB = 1024 * 1024


def join(folder: str, *parts: str) -> str:
    """Join path parts with slashes. Also works for ``s3a://`` and ``hdfs://`` URIs."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that all readers resolve it to the same location."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob, or an empty list if the folder does not exist."""
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    return len(_glob(spark, pattern))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding markers and hidden files."""
    return [
        path.rsplit("/", 1)[1] for path in glob_paths(spark, join(folder, "[^_.]*"))
    ]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of a folder's data files, excluding markers. Reads only metadata."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    markers = (status.getPath() for status in _glob(spark, join(folder, "[_.]*")))
    total_bytes = fs.getContentSummary(hadoop_path).getLength()
    return total_bytes - sum(
        fs.getContentSummary(marker).getLength() for marker in markers
    )


def choose_codec(rows: DataFrame) -> str:
    """Choose a Parquet codec. Snappy suits numeric data but compresses string IDs poorly."""
    has_string_ids = any(
        name.endswith("_id") and dtype == "string" for name, dtype in rows.dtypes
    )
    return "zstd" if has_string_ids else "snappy"


def require_replaceable(
    spark: SparkSession, folder: str, extension: str, partition: str | None = None
) -> None:
    """Raise if a folder to be overwritten contains anything but part files from a previous write.

    The part files may be in the partition directories of the ``partition`` column.
    """
    part_file_count = count_glob_matches(spark, join(folder, f"part-*.{extension}"))
    partition_count = (
        count_glob_matches(spark, join(folder, f"{partition}=*")) if partition else 0
    )
    if partition_count:
        require_replaceable(spark, join(folder, f"{partition}=*"), extension)
    if (
        count_glob_matches(spark, join(folder, "[^_.]*"))
        > part_file_count + partition_count
    ):
        raise FileExistsError(f"{folder} holds other files than an earlier output.")


def require_distinct_paths(
    spark: SparkSession, source: str, target: str | None
) -> None:
    """Raise if the target is the source, since the job would clear its input before reading it."""
    if target and qualify_path(spark, target) == qualify_path(spark, source):
        raise ValueError(f"Writing to {target} would replace the tables being read.")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    source_fs, source_path = resolve_hadoop_path(spark, source)
    target_fs, target_path = resolve_hadoop_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs, source_path, target_fs, target_path, False, target_fs.getConf()
    )


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()
