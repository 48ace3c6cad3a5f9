"""Reports relating ratings to order value and delivery. Items of unreviewed orders are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import SCORE_TYPE, percent_of_total, rounded_mean
from feira.plans.calendars import ALL_TIME, Period
from feira.plans.stars import item_star
from feira.reports.delivery import HAS_DELIVERY_TIME, item_delay_metrics


def satisfaction_by_rating(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return order value, delivery time and delays by rating.

    Undelivered items do not count as delayed.
    """
    return (
        _load_rated_items(spark, data_dir, period)
        .groupBy(*alias_columns(rating="review_score"))
        .agg(
            *alias_columns(
                num_orders="count(DISTINCT order_id)",
                avg_order_value=rounded_mean("total_order_value"),
                avg_delivery_days=rounded_mean("delivery_time_days"),
            ),
            *item_delay_metrics(),
        )
        .orderBy(F.desc("rating"))
    )


def rating_by_delay(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compare the average rating of delayed (``Con Retraso``) and on-time deliveries."""
    return (
        _load_rated_items(spark, data_dir, period)
        .filter(HAS_DELIVERY_TIME)
        .groupBy(
            *alias_columns(
                delivery_status="if(is_delayed, 'Con Retraso', 'Sin Retraso')"
            )
        )
        .agg(
            *alias_columns(
                num_orders="count(DISTINCT order_id)",
                avg_rating=rounded_mean("review_score", SCORE_TYPE),
                avg_delay_days=rounded_mean("delivery_delay_days"),
            )
        )
    )


def review_score_distribution(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the item count (``cantidad``) and percentage (``porcentaje``) for each rating."""
    return (
        _load_rated_items(spark, data_dir, period)
        .groupBy("review_score")
        .agg(*alias_columns(cantidad="count(*)"))
        .withColumn("porcentaje", percent_of_total("cantidad"))
        .orderBy(F.desc("review_score"))
    )


def _load_rated_items(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return (
        item_star(spark, data_dir, period)
        .facts("reviews")
        .filter("review_score IS NOT NULL")
    )
