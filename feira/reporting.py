"""Helpers for building job reports, collecting metrics and logging results."""

import logging
from collections.abc import Mapping, Sequence
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from feira.concurrency import map_parallel
from feira.functions import alias_columns

log = logging.getLogger(__name__)

LOG_PAGE_SIZE = 1000
MAX_COLUMN_WIDTH = 40


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a job report, one row per table or check, as a local relation that needs no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def observe_sums(df: DataFrame, observation: Observation, **exprs: str) -> DataFrame:
    """Sum SQL expressions as observed metrics during the write, without an extra pass.

    No shuffle may follow: retried tasks are counted exactly once only in a job's final stage.
    """
    sums = {name: f"coalesce(sum({expr}), 0)" for name, expr in exprs.items()}
    return df.observe(observation, *alias_columns(**sums))


def log_samples(
    spark: SparkSession, tables: Mapping[str, DataFrame], num_rows: int
) -> None:
    """Log each table's title, columns and first ``num_rows`` rows, truncating long values."""
    samples = map_parallel(spark, tables, lambda title: tables[title].take(num_rows))
    for title, rows in samples.items():
        _log_rows(title, rows, tables[title].columns, MAX_COLUMN_WIDTH)


def log_findings(findings: Mapping[str, DataFrame]) -> None:
    """Log every row of each result under its title, one page at a time."""
    for title, df in findings.items():
        row_iter = df.toLocalIterator()
        _log_rows(title, list(islice(row_iter, LOG_PAGE_SIZE)), df.columns)
        while page := list(islice(row_iter, LOG_PAGE_SIZE)):
            _log_rows(f"{title}, continued", page, df.columns)


def _log_rows(
    title: str, rows: list, columns: list[str], max_width: int | None = None
) -> None:
    pandas_df = pd.DataFrame(rows, columns=columns, dtype=object)
    log.info("%s\n%s", title, pandas_df.to_string(index=False, max_colwidth=max_width))
