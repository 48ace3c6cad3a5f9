"""Materialize intermediate results between the steps of an operator."""

from pyspark.sql import DataFrame

from feira.operators.sizes import input_bytes, get_shuffle_partitions
from feira.sources.scratch import materialize

INPUT_BYTES_PER_FILE = 4 * 1024 * 1024


def materialize_compact(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage, limiting the file count by input size.

    The later steps of an operator process a small subset of the corpus, such as its duplicates.
    With one file per shuffle partition, small-file overhead would dominate their run time.
    """
    num_files = input_bytes(df) // INPUT_BYTES_PER_FILE + 1
    return materialize(
        df.repartition(num_files) if num_files < get_shuffle_partitions(df) else df,
        label,
    )
