"""Normalisation, deduplication and validation rules for the seven business tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.places import normal_city, normal_state, parse_coordinate
from feira.functions.products import category_or_default
from feira.functions.times import parse_time
from feira.operators.dedupe import first_in_place, first_per_key
from feira.sources.schemas import EXPORTS, PRODUCT_MEASURES
from feira.sources.tables import DataFolder, Tables


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one table.

    Deduplication runs before validation, so a key whose first row fails ``valid`` is dropped
    even if a later duplicate would pass.
    """

    first_row_only: bool
    valid: str = "true"
    normalise: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)


CLEANING_RULES = {
    "customers": CleaningRules(
        first_row_only=True,
        valid="customer_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL",
        normalise={"customer_city": normal_city, "customer_state": normal_state},
    ),
    "products": CleaningRules(
        first_row_only=True,
        normalise={"product_category_name": category_or_default}
        | dict.fromkeys(PRODUCT_MEASURES, F.zeroifnull),
    ),
    "sellers": CleaningRules(
        first_row_only=True,
        normalise={"seller_city": normal_city, "seller_state": normal_state},
    ),
    "orders": CleaningRules(first_row_only=True, normalise={"order_status": F.lower}),
    "order_items": CleaningRules(
        first_row_only=False, valid="price >= 0 AND freight_value >= 0"
    ),
    "order_payments": CleaningRules(
        first_row_only=False,
        valid="payment_value >= 0 AND payment_installments > 0",
        normalise={"payment_type": F.lower},
    ),
    "order_reviews": CleaningRules(
        first_row_only=True, valid="review_score BETWEEN 1 AND 5"
    ),
}


def select_source_columns(tables: Tables, table: str) -> DataFrame:
    """Return a source table without the ``created_at`` audit column that loading may add."""
    df = tables[table]
    return df.drop("created_at") if "created_at" in df.columns else df


def with_types(rows: DataFrame, table: str) -> DataFrame:
    """Parse timestamp and coordinate columns that are still strings. Invalid values become null."""
    spec = EXPORTS[table]
    parsers = dict.fromkeys(spec.times, parse_time)
    parsers |= dict.fromkeys(spec.coordinates, parse_coordinate)
    to_parse = [
        name for name, dtype in rows.dtypes if dtype == "string" and name in parsers
    ]
    return (
        rows.withColumns({name: parsers[name](name) for name in to_parse})
        if to_parse
        else rows
    )


def normalise_columns(rows: DataFrame, table: str) -> DataFrame:
    """Apply row-level cleaning: parse types, normalise case and whitespace, and fill defaults."""
    exprs = {name: rule(name) for name, rule in CLEANING_RULES[table].normalise.items()}
    rows = with_types(rows, table)
    return rows.withColumns(exprs) if exprs else rows


def clean_table(tables: Tables, table: str, in_place: bool = False) -> DataFrame:
    """Apply a table's cleaning rules, keeping ``line_no``. The operation is idempotent.

    ``in_place`` avoids the shuffle by primary key, and is faster unless a join on that key follows.
    """
    rules = CLEANING_RULES[table]
    df = normalise_columns(select_source_columns(tables, table), table)
    if rules.first_row_only:
        df = (first_in_place if in_place else first_per_key)(
            df, EXPORTS[table].primary_key
        )
    return df.filter(rules.valid)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per product, with a default category and 0 for missing measures."""
    return clean_table(DataFolder(spark, data_dir), "products").drop("line_no")


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per seller, with normalised city and state. The zip may be null."""
    return clean_table(DataFolder(spark, data_dir), "sellers").drop("line_no")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per order, with its five timestamps parsed and its status lowercased."""
    return clean_table(DataFolder(spark, data_dir), "orders")


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with non-null, non-negative price and freight. Duplicates are kept."""
    return clean_table(DataFolder(spark, data_dir), "order_items")


def clean_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep payments with a non-negative value and at least one instalment; lowercase the type."""
    return clean_table(DataFolder(spark, data_dir), "order_payments")


def clean_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per review if its score is between 1 and 5.

    When several orders share a review id, only the first keeps the review.
    """
    return clean_table(DataFolder(spark, data_dir), "order_reviews").drop("line_no")
