"""Referential integrity checks between fact tables and their dimensions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feira.functions import alias_columns, quoted
from feira.operators.stacking import union_with_labels
from feira.plans.calendars import days, get_purchase_date_range
from feira.plans.dimensions import listed
from feira.plans.order_fact import build_orders_with_measures
from feira.reporting import create_report_df
from feira.sources.tables import DataFolder, Tables


class ForeignKey(NamedTuple):
    """A fact ``column`` that references ``key`` in ``table``."""

    column: str
    table: str
    key: str


DIMENSION_FOREIGN_KEYS = {
    "Customer FK": ForeignKey("customer_key", "dim_customers", "customer_key"),
    "Product FK": ForeignKey("product_key", "dim_products", "product_key"),
    "Seller FK": ForeignKey("seller_key", "dim_sellers", "seller_key"),
}
FACT_FOREIGN_KEYS = {
    fact: DIMENSION_FOREIGN_KEYS
    | {"Date FK": ForeignKey("purchase_date_key", calendar, "date_key")}
    for fact, calendar in (
        ("fct_orders", "dim_date"),
        ("fct_order_items", "dim_calendar"),
    )
}
NATURAL_FOREIGN_KEYS = {
    "Customer FK": ForeignKey("customer_id", "dim_customers", "customer_id"),
    "Product FK": ForeignKey("product_id", "dim_products", "product_id"),
    "Seller FK": ForeignKey("seller_id", "dim_sellers", "seller_id"),
    "Date FK": ForeignKey("purchase_date", "dim_date", "full_date"),
}


def audit_foreign_keys(
    fact: DataFrame, dimensions: Tables, foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Check a fact's foreign keys and return one row per check, even if the fact is empty.

    ``unknown_keys`` follows SQL ``NOT IN`` semantics. ``orphans`` also includes ``null_keys``, like
    a left join or ``NOT EXISTS``. The fact is scanned once for all checks. Keys are matched with a
    union and aggregation instead of a join, so hot keys and nulls are pre-aggregated map-side.
    """
    fk_columns = {
        name: foreign_key.column for name, foreign_key in foreign_keys.items()
    }
    key_types = {
        dtype for column, dtype in fact.dtypes if column in fk_columns.values()
    }
    common_type = "bigint" if key_types <= {"int", "bigint"} else "string"

    stack_args = (
        f"{quoted(name)}, {common_type}({column})"
        for name, column in fk_columns.items()
    )
    fact_keys = fact.selectExpr(
        f"stack({len(fk_columns)}, {', '.join(stack_args)}) AS (check_name, value)",
        "1L AS uses",
    )
    dim_keys = {
        name: dimensions[table].selectExpr(
            f"{common_type}({key}) AS value", "true AS is_known"
        )
        for name, (_, table, key) in foreign_keys.items()
    }
    checks = create_report_df(
        fact.sparkSession, [(name,) for name in foreign_keys], "check_name string"
    )

    def count_rows_where(condition: str) -> str:
        return f"coalesce(sum(uses) FILTER (WHERE {condition}), 0)"

    return (
        fact_keys.unionByName(
            union_with_labels(dim_keys, "check_name"), allowMissingColumns=True
        )
        .unionByName(checks, allowMissingColumns=True)
        .groupBy("check_name", "value")
        .agg(*alias_columns(uses="sum(uses)", is_known="max(is_known)"))
        .groupBy("check_name")
        .agg(
            *alias_columns(
                checked_rows=count_rows_where("true"),
                null_keys=count_rows_where("value IS NULL"),
                unknown_keys=count_rows_where("value IS NOT NULL AND is_known IS NULL"),
            )
        )
        .selectExpr(
            "*", "null_keys + unknown_keys AS orphans", "unknown_keys = 0 AS passed"
        )
        .sortWithinPartitions("check_name")
    )


def audit_stored_fact(star: Tables, fact: str) -> DataFrame:
    """Check the four surrogate keys of ``fct_orders`` or ``fct_order_items``."""
    return audit_foreign_keys(star[fact], star, FACT_FOREIGN_KEYS[fact])


def fact_foreign_key_audit(
    spark: SparkSession, data_dir: str, fact: str | None = None
) -> DataFrame:
    """For each foreign key, count the fact rows where it is null or has no dimension match.

    On a stored star this checks the surrogate keys of ``fact``, which is ``fct_orders`` or
    ``fct_order_items``. If ``fact`` is omitted and both are stored, both are checked and the check
    names include the table name. On source tables it checks the natural keys of all orders before
    any are filtered out, which shows what a load would drop.
    """
    tables = DataFolder(spark, data_dir)
    fact_names = (
        [fact] if fact else [name for name in FACT_FOREIGN_KEYS if name in tables]
    )
    if not set(fact_names) <= set(FACT_FOREIGN_KEYS):
        raise ValueError(f"{fact} is neither {' nor '.join(FACT_FOREIGN_KEYS)}.")
    if len(fact_names) > 1:
        audits = union_with_labels(
            {name: audit_stored_fact(tables, name) for name in fact_names}, "fact"
        )
        return audits.selectExpr(
            "check_name || ' of ' || fact AS check_name", *audits.columns[2:]
        )
    if fact_names:
        return audit_stored_fact(tables, *fact_names)
    dimensions = {
        "dim_customers": listed(tables, "customer"),
        "dim_products": tables["products"],
        "dim_sellers": tables["sellers"],
        "dim_date": days(get_purchase_date_range(tables)),
    }
    return audit_foreign_keys(
        build_orders_with_measures(tables, "items"), dimensions, NATURAL_FOREIGN_KEYS
    )
