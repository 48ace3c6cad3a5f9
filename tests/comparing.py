"""Compare results ignoring row order: floats within a tolerance, all other values exactly."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from feira.sources.schemas import EXPORTS, FEEDS
from feira.sources.tables import get_source_file_name
from feira.specification import build_specification_sql


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the source tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for table in (*EXPORTS, *FEEDS):
            path = Path(data_dir, get_source_file_name(table))
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def get_expected_rows(name: str, data_dir: str) -> list[tuple]:
    return run_sql(build_specification_sql(name), data_dir)[1]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_spec(result: DataFrame, name: str, data_dir: str) -> None:
    columns, expected = run_sql(build_specification_sql(name), data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def collect_by_key(result: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect rows into a dict by unique key. Values are scalars for one column, otherwise tuples."""
    rows = result.select(key_col, *value_cols).collect()
    values_by_key = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def _row_sort_key(row: tuple) -> list[tuple]:
    """Return a null-safe sort key that uses floats only as tiebreakers."""
    full_key = [(0, 0) if value is None else (1, value) for value in row]
    non_float_key = [
        (1, 0) if isinstance(value, float) else (rank, value)
        for rank, value in full_key
    ]
    return non_float_key + full_key


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted and type(found) is type(wanted)
