"""Manage folders of stored tables and publish them to the Spark catalog."""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feira.reporting import create_report_df
from feira.sources import files, scratch
from feira.sources.stored_table import Snapshot, StoredTable
from feira.sources.tables import get_stored_table


class TableFolder:
    """A collection of stored tables under one root, each in a subfolder named after the table.

    If ``root`` is omitted, the tables are stored in this run's scratch folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or scratch.new_folder(spark, "tables")
        )
        self._tables: dict[str, StoredTable] = {}

    def table(self, name: str) -> StoredTable:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def names(self) -> list[str]:
        return [
            name for name in files.list_names(self.spark, self.root) if name in self
        ]

    def __contains__(self, name: str) -> bool:
        return self.table(name).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def get(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return self[name] if name in self else create_report_df(self.spark, [], schema)

    def replace(self, name: str, df: DataFrame) -> None:
        self.table(name).replace(df)

    def upsert(self, name: str, df: DataFrame) -> None:
        self.table(name).upsert(df)

    def truncate(self, name: str) -> None:
        if name in self:
            self.replace(name, self.table(name).snapshot().filter("false"))

    def size_mb(self, name: str) -> float:
        return self.table(name).size_in_bytes() / files.BYTES_PER_MB

    def _open(self, name: str) -> StoredTable:
        return get_stored_table(self.spark, self.root, name)


class SourceFolder(TableFolder):
    """Extracted source tables. They may contain duplicate IDs, so all are opened without a key."""

    def _open(self, name: str) -> StoredTable:
        return StoredTable(self.spark, files.join(self.root, name))


class Warehouse(TableFolder):
    """A table folder whose tables can also be queried in SQL, as ``database.name``.

    A catalog table points at a snapshot and is updated only after the next one is complete, so
    readers never see a partial write. If ``database`` is omitted, the tables are registered in a
    scratch database that is dropped after the run.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        super().__init__(spark, root)
        if database and not re.fullmatch(r"\w+", database):
            raise ValueError(f"{database!r} is not a valid database name.")
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self.is_lasting = bool(database)
        self.database = database or scratch.new_database(spark)

    def sql_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def replace(self, name: str, df: DataFrame) -> None:
        self.commit(name, self.prepare(name, df))

    def prepare(self, name: str, df: DataFrame) -> Snapshot:
        """Write a table's next snapshot, which is invisible to readers until committed."""
        return self.table(name).prepare(df)

    def commit(self, name: str, prepared: Snapshot) -> None:
        self.table(name).commit(prepared)
        self.table(name).show_as(self.sql_name(name), self.is_lasting)

    def publish(self, name: str) -> None:
        """Compact a table and register it in the catalog, making pending upserts visible in SQL."""
        self.table(name).compact()
        self.table(name).show_as(self.sql_name(name), self.is_lasting)

    def analyze(self, name: str) -> None:
        """Compute the table's size, row count and column statistics and store them in the catalog."""
        self.spark.sql(
            f"ANALYZE TABLE {self.sql_name(name)} COMPUTE STATISTICS FOR ALL COLUMNS"
        )

    def analyzed_rows(self, name: str) -> int:
        """Return the row count computed by :meth:`analyze`."""
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self.sql_name(name)} AS JSON"
        ).first()[0]
        return json.loads(metadata_json)["statistics"]["num_rows"]

    def column_statistics(self, name: str, column: str) -> dict[str, str]:
        """Return the column statistics computed by :meth:`analyze`.

        These include ``min``, ``num_nulls`` and ``distinct_count``.
        """
        return dict(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.sql_name(name)} {column}"
            ).collect()
        )
