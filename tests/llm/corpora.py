"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.specification import build_specification_sql
from tests.comparing import assert_same_rows

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "score kept size key spans group bucket count n_tokens toxic doc _salt _draw".split()

# Covers null, empty, whitespace-only and one-word texts, Unicode whitespace and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "a b c \x00 \x1c",
    "🙂 𝒜 İß",
    "12 34",
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add conflicting columns."""
    records = [dict(zip(COLUMNS, row)) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(COLUMNS)))
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    ).repartition(num_partitions)


def generate_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def assert_matches_spec(result: DataFrame, name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        expected = connection.sql(build_specification_sql(name))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        name in get_physical_plan(df) for name in ("Python", "Pandas", "Arrow")
    )
