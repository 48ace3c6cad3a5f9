"""Date dimensions. Each star schema has its own, with the keys and names its users expect."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feira.functions import alias_columns, times
from feira.functions.orders import PURCHASE_COL
from feira.operators.dedupe import first_in_place
from feira.operators.sizes import broadcast_if_small
from feira.plans.cleaning import with_types
from feira.sources.layout import MONTH
from feira.sources.tables import DataFolder, Tables


@dataclass(frozen=True)
class Period:
    """An inclusive range of purchase dates."""

    first_day: date = date.min
    last_day: date = date.max

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a range such as ``2018-01-01..2018-03-31``. Either bound may be omitted."""
        start, end = (
            date.fromisoformat(day) if day else None for day in text.split("..")
        )
        return cls(start or date.min, end or date.max)

    def restrict(self, facts: DataFrame) -> DataFrame:
        """Filter to rows purchased in this period, pruning month partitions where present."""
        if self == ALL_TIME:
            return facts
        if MONTH in facts.columns:
            start, end = (
                100 * day.year + day.month for day in (self.first_day, self.last_day)
            )
            facts = facts.filter(f"{MONTH} BETWEEN {start} AND {end}")
        return facts.filter(
            f"purchase_date BETWEEN '{self.first_day}' AND '{self.last_day}'"
        )


ALL_TIME = Period()


def get_date_range(rows: DataFrame, time_col: str) -> DataFrame:
    """Return one row with a column's ``first_day`` and ``last_day``, null if it has no values."""
    return rows.agg(
        *alias_columns(
            first_day=f"date(min({time_col}))", last_day=f"date(max({time_col}))"
        )
    )


def get_purchase_date_range(tables: Tables) -> DataFrame:
    """Return the date range of all purchases, regardless of order status or customer."""
    orders = with_types(tables["orders"], "orders")
    return get_date_range(first_in_place(orders, ["order_id"]), PURCHASE_COL)


def build_date_range(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    if last_day < first_day:
        raise ValueError(
            f"The range from {first_day} to {last_day} ends before it starts."
        )
    return spark.sql(
        f"SELECT DATE '{first_day}' AS first_day, DATE '{last_day}' AS last_day"
    )


def days(spans: DataFrame) -> DataFrame:
    """Explode each inclusive date range into ``full_date`` rows with a zero-based ``position``."""
    return spans.selectExpr(
        "first_day", "explode(sequence(0, datediff(last_day, first_day))) AS position"
    ).selectExpr("position", "date_add(first_day, position) AS full_date")


def build_order_star_calendar(date_range: DataFrame) -> DataFrame:
    """Build the order star's date dimension, with sequential keys from 1 and Monday as day 0."""
    return days(date_range).select(
        *alias_columns(
            date_key="position + 1",
            full_date="full_date",
            year="year(full_date)",
            month="month(full_date)",
            day="day(full_date)",
            quarter="quarter(full_date)",
            day_of_week="weekday(full_date)",
            day_name=times.day_name("full_date"),
            month_name=times.month_name("month(full_date)"),
            is_weekend=times.is_weekend("full_date"),
            week_of_year="weekofyear(full_date)",
            day_of_year="dayofyear(full_date)",
            quarter_name="concat('Q', quarter(full_date))",
        )
    )


def build_item_star_calendar(full_dates: DataFrame) -> DataFrame:
    """Build the item star's date dimension: ``yyyyMMdd`` keys, Sunday as day 0, padded names."""
    return full_dates.select(
        *alias_columns(
            date_key=times.to_date_key("full_date"),
            full_date="full_date",
            year="year(full_date)",
            quarter="quarter(full_date)",
            month="month(full_date)",
            month_name=times.pad_name(times.month_name("month(full_date)")),
            week="weekofyear(full_date)",
            day_of_month="day(full_date)",
            day_of_week=times.weekday_from_sunday("full_date"),
            day_name=times.pad_name(times.day_name("full_date")),
            is_weekend=times.is_weekend("full_date"),
            is_holiday="false",
            season=times.season("full_date"),
        )
    )


def build_purchase_date_lookup(calendar: DataFrame) -> DataFrame:
    """Build a ``purchase_date_key`` / ``purchase_date`` lookup from either date dimension."""
    columns = ("date_key AS purchase_date_key", "full_date AS purchase_date")
    return broadcast_if_small(calendar.selectExpr(*columns))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from the first to the last purchase, including days without orders."""
    return build_order_star_calendar(
        get_purchase_date_range(DataFolder(spark, data_dir))
    )
