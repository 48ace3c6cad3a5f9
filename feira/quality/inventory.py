"""Table inventory of a lake or warehouse, built from file metadata only."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from feira.concurrency import map_parallel
from feira.operators.stacking import count_table_rows
from feira.reporting import create_report_df
from feira.sources.lake import Lake
from feira.sources.warehouse import TableFolder

INVENTORY_SCHEMA = "table_name string, row_count bigint, column_count int, column_names string, size_mb double"


class InventoryEntry(NamedTuple):
    table_name: str
    row_count: int
    column_count: int
    column_names: str
    size_mb: float


def collect_inventory(
    folder: Lake | TableFolder, table_names: Iterable[str]
) -> list[InventoryEntry]:
    """Collect each table's row count, columns and size from file listings and Parquet footers."""
    tables = map_parallel(folder.spark, table_names, folder.__getitem__)
    row_counts = count_table_rows(tables)
    return [
        InventoryEntry(
            name,
            row_counts[name],
            len(df.columns),
            ", ".join(df.columns),
            folder.size_mb(name),
        )
        for name, df in tables.items()
    ]


def list_tables_by_size(folder: TableFolder) -> DataFrame:
    """List stored tables and views with their row count, column count and size, largest first."""
    entries = sorted(
        collect_inventory(folder, folder.names()), key=lambda entry: -entry.size_mb
    )
    return create_report_df(folder.spark, entries, INVENTORY_SCHEMA).drop(
        "column_names"
    )
