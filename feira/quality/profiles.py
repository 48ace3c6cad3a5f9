"""Profiling of stored tables: summary statistics and row counts by creation date."""

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import mean, safe_divide
from feira.functions.times import timestamp
from feira.operators.stacking import union_with_labels

TOP_PAYMENT_TYPES = 5


def profile_order_fact(fact_df: DataFrame, order_count: int) -> DataFrame:
    """Return summary statistics and value counts for the order fact, one metric per row.

    ``order_count`` is the fact's row count. ``pct`` is each count as a percentage of all orders,
    including those with a null label.
    """
    statistics = {
        "avg_value": mean("order_total_value"),
        "min_value": "double(min(order_total_value))",
        "max_value": "double(max(order_total_value))",
        "avg_items": mean("items_count"),
        "avg_delivery_days": mean("delivery_time_days"),
        "avg_review_score": mean("review_score"),
        "delayed_orders": "double(count_if(is_delayed))",
    }

    def count_orders_by(column: str) -> DataFrame:
        grouped = fact_df.filter(f"{column} IS NOT NULL").groupBy(
            *alias_columns(label=column)
        )
        return grouped.agg(*alias_columns(value="double(count(*))"))

    payment_types = count_orders_by("payment_type").orderBy(F.desc("value"), "label")
    sections = {
        "stats": fact_df.agg(*alias_columns(**statistics)).unpivot(
            [], list(statistics), "label", "value"
        ),
        "status": count_orders_by("order_status"),
        "payment": payment_types.limit(TOP_PAYMENT_TYPES),
    }
    is_count_metric = F.expr("section <> 'stats' OR label = 'delayed_orders'")
    pct = F.when(is_count_metric, safe_divide("100 * value", str(order_count)))
    return union_with_labels(sections, "section").withColumn("pct", pct)


def count_rows_created_on(tables: Mapping[str, DataFrame], day: date) -> DataFrame:
    """Count the rows created on ``day`` (``creados_hoy``) in each table (``tabla``).

    Filters on a ``created_at`` range so that Parquet statistics can skip files from other loads.
    """
    start = datetime.combine(day, time())
    created_at = F.col("created_at")
    day_filter = (created_at >= timestamp(start)) & (
        created_at < timestamp(start + timedelta(days=1))
    )
    count_exprs = alias_columns(creados_hoy="count(*)")
    counts = {
        name: df.filter(day_filter).agg(*count_exprs) for name, df in tables.items()
    }
    return union_with_labels(counts, "tabla")
