"""Read tables by name from a folder, regardless of which system or job wrote them."""

from collections.abc import Iterable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from feira.sources import files, layout
from feira.sources.schemas import (
    EXPORTS,
    FEEDS,
    PRECEDENCE,
    TABLE_KEYS,
    get_declared_schema,
)
from feira.sources.stored_table import StoredTable


class Tables(Protocol):
    """Any object that provides DataFrames by name, such as a ``dict``, data lake or warehouse."""

    def __getitem__(self, name: str) -> DataFrame: ...

    def __contains__(self, name: str) -> bool: ...


def require_tables(tables: Tables, names: Iterable[str]) -> None:
    if missing := [name for name in names if name not in tables]:
        raise FileNotFoundError(f"The input lacks {', '.join(missing)}.")


def get_source_file_name(table: str) -> str:
    """Return the Parquet file or folder name that the source system uses for a table."""
    return f"raw_{table}.parquet" if table in EXPORTS else f"{table}.parquet"


def get_stored_table(spark: SparkSession, root: str, name: str) -> StoredTable:
    """Return the named stored table under ``root``, with its configured key and precedence."""
    key_columns = TABLE_KEYS.get(name, ())
    precedence = PRECEDENCE.get(name)
    return StoredTable(spark, files.join(root, name), key_columns, precedence)


def query_tables(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query that references ``tables`` by name, without leaving temp views behind."""
    if not tables:
        raise FileNotFoundError("There is no table to query.")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", **tables)


class DataFolder:
    """A read-only view of source exports and feeds, stored tables or plain Parquet folders.

    Each table is opened lazily and only once, because file listing is slow.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._opened: dict[str, DataFrame | None] = {}

    def names(self) -> list[str]:
        file_names = files.list_names(self.spark, self.root)
        table_names = (
            name.removeprefix("raw_").removesuffix(".parquet") for name in file_names
        )
        return sorted(
            {name for name in table_names if name.isidentifier() and name in self}
        )

    def is_delivery(self) -> bool:
        """Return whether the folder contains raw source tables rather than job output."""
        return files.exists(
            self.spark, files.join(self.root, get_source_file_name("orders"))
        )

    def __contains__(self, name: str) -> bool:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name] is not None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise FileNotFoundError(f"{self.root} holds no table {name}.")
        return self._opened[name]

    def _open(self, name: str) -> DataFrame | None:
        source_path = files.join(self.root, get_source_file_name(name))
        if (name in EXPORTS or name in FEEDS) and files.exists(self.spark, source_path):
            return self.spark.read.schema(get_declared_schema(name)).parquet(
                source_path
            )
        table = get_stored_table(self.spark, self.root, name)
        if table.exists():
            return table.read()
        if layout.has_files(self.spark, table.path):
            return self.spark.read.parquet(table.path)
        return None
