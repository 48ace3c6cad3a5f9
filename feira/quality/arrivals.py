"""Profiling of late-arriving order updates, used to size the reload lookback window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns, times
from feira.functions.numbers import percent
from feira.functions.orders import PURCHASE_COL
from feira.sources.tables import DataFolder


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order update messages by arrival month and months since purchase.

    ``covered_pct`` is the percentage of that month's messages covered by a reload with a lookback
    of ``months_back`` months. Messages are deduplicated, and those without an arrival time or a
    valid purchase time are excluded. A purchase dated after the arrival has ``months_back`` 0.
    """
    month_cols = alias_columns(
        arrival=times.to_month_index("received_at"),
        purchase=times.to_month_index(PURCHASE_COL),
    )
    running_total = "sum(messages) OVER (PARTITION BY arrival ORDER BY months_back)"
    return (
        DataFolder(spark, data_dir)["order_updates"]
        .withColumn(PURCHASE_COL, times.parse_time(PURCHASE_COL))
        .select("update_id", "order_id", *month_cols)
        .filter("arrival IS NOT NULL AND purchase IS NOT NULL")
        .distinct()
        .groupBy(
            "arrival", *alias_columns(months_back="greatest(arrival - purchase, 0)")
        )
        .agg(F.count("*").alias("messages"))
        .select(
            times.month_index_to_date("arrival").alias("arrival_month"),
            "months_back",
            "messages",
            percent(running_total, "sum(messages) OVER (PARTITION BY arrival)").alias(
                "covered_pct"
            ),
        )
        .orderBy("arrival_month", "months_back")
    )
