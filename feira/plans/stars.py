"""Star schema sources for reports, read from stored tables or derived from the source tables.

The same report runs on either. On a stored star it joins on surrogate keys. On source tables it is
a single lazy plan that generates no surrogate keys and writes no tables.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.operators.merge import AUDIT_COLUMNS
from feira.operators.skew import find_hot_keys_by_column, salted_join
from feira.plans.calendars import ALL_TIME, Period, build_purchase_date_lookup
from feira.plans.dimensions import DIMENSION_TABLES, listed, members
from feira.plans.history import SCD2_SPECS, VALIDITY_COLUMNS
from feira.plans.item_fact import build_item_fact_rows
from feira.plans.order_fact import TOTALS_JOINERS, build_orders_with_measures
from feira.plans.orders import filter_valid_orders
from feira.sources.scratch import materialize
from feira.sources.tables import DataFolder, Tables

# The item fact whose foreign keys reference row versions in the three SCD2 dimensions.
VERSIONED_FACT = "fct_order_items_history"


class OrderStar(Protocol):
    def facts(self, *parts: str) -> DataFrame:
        """Return order fact rows with ``purchase_date`` and at least the requested parts.

        ``customer`` adds that dimension's columns; ``items``, ``payments`` and ``reviews`` add the
        keys and measures derived from those source tables.
        """

    def members(self, kind: str) -> DataFrame:
        """Return the product or seller dimension, to join to aggregated facts on ``<kind>_key``."""


class ItemStar(Protocol):
    def facts(self, *parts: str) -> DataFrame:
        """Return item fact rows with ``purchase_date`` and at least the requested parts.

        ``customer``, ``product`` and ``seller`` add those dimensions' columns, and ``reviews`` adds
        the review score. ``product_id`` and ``seller_id`` request only the natural key.
        """


@dataclass(frozen=True)
class StoredStar:
    """A stored fact table and its dimensions. Versioned dimensions use only their current rows."""

    tables: Tables
    fact: str
    fact_key: str
    calendar: str
    period: Period = ALL_TIME

    def facts(self, *parts: str) -> DataFrame:
        dates = build_purchase_date_lookup(self.tables[self.calendar])
        df = self.period.restrict(
            self.tables[self.fact].join(dates, "purchase_date_key")
        )
        kinds = [
            kind for kind in DIMENSION_TABLES if kind in parts or f"{kind}_id" in parts
        ]
        join_keys = [f"{kind}_key" for kind in kinds]
        sample_source = self.tables[self.fact] if self.period == ALL_TIME else df
        hot_keys = (
            find_hot_keys_by_column(sample_source, *join_keys) if join_keys else {}
        )
        for kind, key in zip(kinds, join_keys):
            df = salted_join(df, self.members(kind), key, hot_keys[key], self.fact_key)
        return df

    def members(self, kind: str) -> DataFrame:
        dim_df = self.tables[DIMENSION_TABLES[kind]]
        if "is_current" in dim_df.columns:
            dim_df = dim_df.filter("is_current")
        return dim_df.drop(*VALIDITY_COLUMNS, *AUDIT_COLUMNS)


class VersionedStar(StoredStar):
    """A star with dimensions as of each sale. Natural keys replace per-version surrogate keys."""

    def facts(self, *parts: str) -> DataFrame:
        df = super().facts(*parts)
        joined_kinds = [kind for kind in DIMENSION_TABLES if f"{kind}_id" in df.columns]
        return df.withColumns(
            {f"{kind}_key": F.col(f"{kind}_id") for kind in joined_kinds}
        )

    def members(self, kind: str) -> DataFrame:
        return self.tables[SCD2_SPECS[kind].table].drop(
            *VALIDITY_COLUMNS, *AUDIT_COLUMNS
        )


@dataclass(frozen=True)
class DerivedOrderStar:
    """An order star derived from the source tables.

    Product and seller ids serve as join keys, so an id missing from its dimension has no match.
    """

    tables: Tables
    period: Period = ALL_TIME

    def facts(self, *parts: str) -> DataFrame:
        orders = build_orders_with_measures(
            self.tables, *(part for part in parts if part in TOTALS_JOINERS)
        )
        orders = orders.withColumnsRenamed(
            {"product_id": "product_key", "seller_id": "seller_key"}
        )
        customers = (members if "customer" in parts else listed)(
            self.tables, "customer"
        )
        return filter_valid_orders(self.period.restrict(orders), customers, self.tables)

    def members(self, kind: str) -> DataFrame:
        return members(self.tables, kind).withColumn(f"{kind}_key", F.col(f"{kind}_id"))


class MaterializedOrderStar:
    """An order star whose facts are materialized once, with all parts, for reuse across reports."""

    def __init__(self, star: OrderStar):
        self._facts = materialize(star.facts("customer", *TOTALS_JOINERS), "orders")
        self.members = star.members

    def facts(self, *parts: str) -> DataFrame:
        return self._facts


@dataclass(frozen=True)
class DerivedItemStar:
    tables: Tables
    period: Period = ALL_TIME

    def facts(self, *parts: str) -> DataFrame:
        dimensions = {
            kind: members(self.tables, kind)
            for kind in parts
            if kind in DIMENSION_TABLES
        }
        return self.period.restrict(
            build_item_fact_rows(self.tables, dimensions, reviews="reviews" in parts)
        )


def order_star_in(tables: Tables, period: Period = ALL_TIME) -> OrderStar:
    if "fct_orders" in tables:
        return StoredStar(tables, "fct_orders", "order_key", "dim_date", period)
    return DerivedOrderStar(tables, period)


def item_star_in(tables: Tables, period: Period = ALL_TIME) -> ItemStar:
    if "fct_order_items" in tables:
        return StoredStar(
            tables, "fct_order_items", "order_fact_key", "dim_calendar", period
        )
    if VERSIONED_FACT in tables:
        return VersionedStar(
            tables, VERSIONED_FACT, "order_fact_key", "dim_calendar", period
        )
    return DerivedItemStar(tables, period)


def open_order_star(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> OrderStar:
    """Open the order star stored in a folder, or derive it from the folder's source tables."""
    return order_star_in(DataFolder(spark, data_dir), period)


def item_star(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> ItemStar:
    """Open the item star stored in a folder, or derive it from the folder's source tables."""
    return item_star_in(DataFolder(spark, data_dir), period)
