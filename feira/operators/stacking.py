"""Union DataFrames that have the same columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from feira.functions import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{quoted(name)} AS {label_col}", "*") for name, df in dfs.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several tables in one job."""
    if not tables:
        return {}
    labels = union_with_labels(
        {name: df.select() for name, df in tables.items()}, "name"
    )
    return dict.fromkeys(tables, 0) | dict(labels.groupBy("name").count().collect())
