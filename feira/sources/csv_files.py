"""RFC 4180 CSV I/O: UTF-8, header row, doubled quotes, whitespace preserved, empty fields null."""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feira.operators.numbering import POSITION_BITS, POSITION_MASK, with_row_numbers
from feira.sources import files, scratch
from feira.sources.csv_splitting import prepare_parallel_read

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to NUL, which the parser would then strip from strings.
    "charToEscapeQuoteEscaping": '"',
    "unescapedQuoteHandling": "RAISE_ERROR",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Spark also reads ``""`` as null unless ``nullValue`` is set to a distinct sentinel.
NULL_SENTINEL = "\0null"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read the schema's columns by header name from a file, directory, glob or list of paths.

    Extra columns are ignored. The read fails on a missing column, a header that differs from the
    first file's, or a value that cannot be parsed as its type. Only ``line_no`` may be missing, in
    which case it is generated in order of file name and record position.

    Quoted fields may contain line breaks. Empty fields are read as null, and so is ``""`` unless
    ``keep_empty_text`` is set. A quote inside an unquoted field is read literally, while an
    unescaped quote inside a quoted field raises an error.
    """
    paths = files.glob_paths(spark, path) if isinstance(path, str) else path
    if not paths:
        raise FileNotFoundError(f"Nothing matches {path}.")
    header_line = _read_first_line(spark, paths[0])
    header = next(csv.reader([header_line]))
    missing_cols = [
        name for name in schema.names if name not in header and name != "line_no"
    ]
    if missing_cols:
        raise ValueError(f"The header of {paths[0]} lacks {', '.join(missing_cols)}.")
    types = {field.name: field.dataType for field in schema}
    header_fields = [
        StructField(name, types.get(name, StringType())) for name in header
    ]
    # An explicit line separator stops the parser from normalizing line breaks in quoted fields.
    line_sep = "\r\n" if header_line.endswith("\r") else "\n"
    df = (
        spark.read.schema(StructType(header_fields))
        .options(**CSV_OPTIONS, lineSep=line_sep, mode="FAILFAST", enforceSchema=False)
        .options(nullValue=NULL_SENTINEL if keep_empty_text else "")
        .csv(
            **prepare_parallel_read(
                spark, paths, header_line.removesuffix("\r"), line_sep
            )
        )
    )
    if "line_no" in schema.names and "line_no" not in header:
        df = _with_line_numbers(df)
    return df.select(*schema.names)


def _read_first_line(spark: SparkSession, path: str) -> str:
    lines = spark.read.text(path, lineSep="\n").filter(
        F.col("_metadata.file_block_start") == 0
    )
    first_row = lines.first()
    if first_row is None:
        raise ValueError(f"{path} holds no header.")
    return first_row.value


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no`` from each record's file split rank and position in its input partition."""
    split_cols = [F.col("_metadata.file_path"), F.col("_metadata.file_block_start")]
    position = F.monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    records = scratch.materialize(
        df.select("*", *split_cols, position.alias("_position")), "records"
    )
    splits = with_row_numbers(
        records.select("file_path", "file_block_start").distinct(),
        "_split",
        ["file_path", "file_block_start"],
        first=0,
    )
    return records.join(splits, ["file_path", "file_block_start"]).withColumn(
        "line_no", F.shiftleft("_split", POSITION_BITS) + F.col("_position") + 1
    )


def write_csv(df: DataFrame, output_dir: str, replace: bool = False) -> None:
    """Write one CSV file per partition, each with a header. Empty strings are written as ``""``.

    ``output_dir`` must not exist unless ``replace`` is set and it contains only a previous export.
    """
    files.require_replaceable(df.sparkSession, output_dir, "csv")
    df.write.options(**CSV_OPTIONS).csv(
        output_dir, mode="overwrite" if replace else "error"
    )


def write_csv_file(report: DataFrame, path: str, *sort_cols: Column) -> None:
    """Write a small, aggregated report to a single sorted file, overwriting any existing one."""
    spark = report.sparkSession
    staging_dir = scratch.new_folder(spark, "export")
    write_csv(report.repartition(1).sortWithinPartitions(*sort_cols), staging_dir)
    (part_file,) = files.glob_paths(spark, files.join(staging_dir, "part-*"))
    files.copy_file(spark, part_file, path)
