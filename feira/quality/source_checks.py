"""Primary key, foreign key and length constraint checks for the source tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.concurrency import map_parallel
from feira.functions import alias_columns
from feira.operators.sieve import (
    hash_keys,
    should_use_bloom_filter,
    join_bloom_filter,
    find_duplicate_key_hashes,
    prefilter_by_keys,
)
from feira.operators.skew import find_hot_keys_by_column, filter_by_keys, salted_join
from feira.operators.stacking import union_with_labels
from feira.plans.cleaning import select_source_columns
from feira.sources.schemas import EXPORTS
from feira.sources.scratch import materialize
from feira.sources.tables import DataFolder, Tables, require_tables

CHECKED_TABLES = [
    name for name, export in EXPORTS.items() if "line_no" in export.schema.names
]

# Maximum string length allowed by the source schema, keyed by column name suffix.
LENGTH_LIMITS = {
    "_id": 50,
    "_zip_code_prefix": 10,
    "_city": 100,
    "_state": 2,
    "_category_name": 100,
    "_status": 20,
    "_type": 20,
}


def find_duplicate_keys(rows: DataFrame, key: str, row_id_col: str) -> DataFrame:
    """Return each duplicate non-null key, its count (``duplicados``) and whether its rows conflict.

    Only rows with duplicate keys are compared, on the raw values of all columns but ``row_id_col``.
    """
    value_cols = ", ".join(
        name for name in rows.columns if name not in (key, row_id_col)
    )
    keyed_df = rows.filter(f"{key} IS NOT NULL").selectExpr(
        f"{key} AS natural_key", row_id_col, f"struct({value_cols}) AS row"
    )
    key_counts = keyed_df.groupBy("natural_key").count()
    duplicate_keys = materialize(
        key_counts.filter("count > 1").select("natural_key"), "repeated"
    )
    return (
        filter_by_keys(keyed_df, duplicate_keys, spread_by=row_id_col)
        .groupBy("natural_key")
        .agg(*alias_columns(duplicados="count(*)", conflicting="min(row) != max(row)"))
    )


def find_duplicate_current_members(dim_df: DataFrame, kind: str) -> DataFrame:
    """Return natural keys with more than one current row. A valid dimension has none."""
    if "is_current" in dim_df.columns:
        dim_df = dim_df.filter("is_current")
    attributes = [name for name in dim_df.columns if name.startswith(f"{kind}_")]
    return find_duplicate_keys(dim_df.select(*attributes), f"{kind}_id", f"{kind}_key")


def duplicate_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys and whether their rows have conflicting values.

    Checks the five source tables with a single-column primary key (the folder must contain all or
    none of them) and the current rows of any customer dimension.
    """
    tables = DataFolder(spark, data_dir)
    source_names = [
        name for name in CHECKED_TABLES if len(EXPORTS[name].primary_key) == 1
    ]

    def check_table(name: str) -> DataFrame:
        return find_duplicate_keys(
            select_source_columns(tables, name), *EXPORTS[name].primary_key, "line_no"
        )

    duplicates = {}
    if any(
        name in tables and "line_no" in tables[name].columns for name in source_names
    ):
        require_tables(tables, source_names)
        duplicates = map_parallel(spark, source_names, check_table)
    for name in ("dim_customers", "dim_customers_history"):
        if name in tables:
            duplicates[name] = find_duplicate_current_members(tables[name], "customer")
    if not duplicates:
        raise FileNotFoundError(f"{data_dir} holds no table with a natural key.")
    return union_with_labels(duplicates, "table_name")


def source_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary key, foreign key and length violations, one per source row and rule.

    The rules are ``null_key``, ``repeated_key`` for every occurrence of a key after the first,
    ``too_long``, and ``unknown_<parent>`` for a foreign key missing from the parent table.
    """
    tables = DataFolder(spark, data_dir)
    violations = map_parallel(spark, CHECKED_TABLES, partial(_find_violations, tables))
    return union_with_labels(violations, "table_name")


def _find_violations(tables: Tables, name: str) -> DataFrame:
    """Evaluate all of a table's rules in a single pass, with rows projected down to their keys."""
    export, df = EXPORTS[name], tables[name]
    id_col, *sequence_cols = export.primary_key
    foreign_keys = {parent: EXPORTS[parent].primary_key[0] for parent in export.parents}
    length_checks = (
        f"length({column}) > {limit}"
        for column, dtype in df.dtypes
        for suffix, limit in LENGTH_LIMITS.items()
        if dtype == "string" and column.endswith(suffix)
    )
    # Sequence columns are numeric, so concatenated keys cannot collide. A null id gives a null key.
    check_cols = alias_columns(
        own_key=" || ' ' || ".join([*sequence_cols, id_col]),
        too_long=" OR ".join(length_checks),
    )
    df = df.select("line_no", *foreign_keys.values(), *check_cols)
    df = df.withColumn("null_key", F.isnull("own_key"))
    if should_use_bloom_filter(tables[name]):
        df = materialize(
            _find_violation_candidates(df, tables, foreign_keys), "suspects"
        )
    hot_keys = find_hot_keys_by_column(df, "own_key", *foreign_keys.values())

    duplicate_keys = (
        df.groupBy("own_key")
        .agg(*alias_columns(first_line="min(line_no)", copies="count(*)"))
        .filter("copies > 1")
    )
    df = salted_join(
        df, duplicate_keys, "own_key", hot_keys["own_key"], "line_no", "left"
    )
    rules = {
        "null_key": "null_key",
        "repeated_key": "line_no > first_line",
        "too_long": "too_long",
    }
    for parent, key in foreign_keys.items():
        parent_df = prefilter_by_keys(tables[parent], df.select(key))
        parent_keys = parent_df.selectExpr(key, f"true AS in_{parent}").distinct()
        df = salted_join(df, parent_keys, key, hot_keys[key], "line_no", "left")
        rules[f"unknown_{key.removesuffix('_id')}"] = (
            f"{key} IS NOT NULL AND in_{parent} IS NULL"
        )

    flags = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return df.selectExpr("line_no", f"explode(array({flags})) AS rule").filter(
        "rule IS NOT NULL"
    )


def _find_violation_candidates(
    rows: DataFrame, tables: Tables, foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Return every row that violates a rule or has a duplicate key, plus a few false positives.

    Only key hashes and distinct foreign key values are shuffled, never full rows. Keys that the
    Bloom filter rules out are set to null so that they are not carried downstream.
    """
    candidate_hashes = {"own_key": find_duplicate_key_hashes(rows, ["own_key"])}
    for parent, key in foreign_keys.items():
        child_keys, parent_keys = (
            df.select(key).dropna().distinct() for df in (rows, tables[parent])
        )
        candidate_hashes[key] = hash_keys(
            child_keys.join(parent_keys, key, "left_anti"), [key]
        )

    flagged_df = rows.withColumn("_suspect", F.expr("null_key OR too_long"))
    for key, hashes in candidate_hashes.items():
        flagged_df = (
            join_bloom_filter(flagged_df, [key], hashes, "left")
            .withColumn(key, F.expr(f"if(_caught, {key}, NULL)"))
            .withColumn("_suspect", F.expr("_suspect OR _caught"))
            .drop("_caught")
        )
    return flagged_df.filter("_suspect").drop("_suspect")
