"""Stream files from a landing directory and process them in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feira.sources import files
from feira.sources.schemas import get_declared_schema
from feira.sources.tables import get_source_file_name
from feira.sources.warehouse import TableFolder

# Split a backlog into batches of this many files, so a restart reprocesses at most one batch.
MAX_FILES_PER_TRIGGER = 10_000

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a source table's Parquet files as a streaming DataFrame."""
    # A streaming source path must be a directory or a glob. A glob can also match a single file.
    path = files.join(data_dir, "{" + get_source_file_name(table) + "}")
    return (
        spark.readStream.schema(get_declared_schema(table))
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
        .parquet(path)
    )


def get_checkpoint_dir(target: TableFolder, table: str) -> str:
    """Return the checkpoint directory that tracks the files processed by a table's stream."""
    return files.join(target.root, "_progress", table)


def run_table_stream(
    target: TableFolder,
    table: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Run a table's streaming query, checkpointing alongside the table so later runs resume.

    If ``every`` is a trigger interval such as ``"5 minutes"``, run until stopped. Otherwise,
    process all available files and return.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", get_checkpoint_dir(target, table))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
