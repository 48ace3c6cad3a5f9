"""Reports on delivery times and delay rates."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import SCORE_TYPE, mean, percent_of_rows, rounded_mean
from feira.functions.orders import IS_DELIVERED
from feira.functions.places import great_circle_km, padded_zip
from feira.operators.skew import find_hot_keys, salted_join
from feira.plans.calendars import ALL_TIME, Period
from feira.plans.dimensions import members
from feira.plans.item_fact import build_item_fact_rows
from feira.plans.locations import centroids
from feira.plans.stars import item_star, open_order_star
from feira.sources.scratch import materialize
from feira.sources.tables import DataFolder, Tables

HAS_DELIVERY_TIME = "delivery_time_days IS NOT NULL"
DISTANCE_BANDS_KM = (0, 100, 500, 1000, 2000)
PERCENTILES = (50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def item_delay_metrics() -> list[Column]:
    return alias_columns(
        delayed_orders="count_if(is_delayed)", pct_delayed=percent_of_rows("is_delayed")
    )


def delivery_by_customer_state(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return actual and estimated delivery times and delays by customer state, fastest first."""
    return (
        item_star(spark, data_dir, period)
        .facts("customer")
        .filter(HAS_DELIVERY_TIME)
        .groupBy("customer_region", "customer_state")
        .agg(
            *alias_columns(
                num_orders="count(DISTINCT order_id)",
                avg_delivery_days=rounded_mean("delivery_time_days"),
                avg_estimated_days=rounded_mean("estimated_delivery_time_days"),
                avg_delay_days=rounded_mean("delivery_delay_days"),
            ),
            *item_delay_metrics(),
        )
        .orderBy("avg_delivery_days")
    )


def delivery_by_seller_state(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return delivery time, delays and rating by each item's seller state, most orders first."""
    return (
        item_star(spark, data_dir, period)
        .facts("seller", "reviews")
        .filter(HAS_DELIVERY_TIME)
        .groupBy("seller_state", "seller_region")
        .agg(
            *alias_columns(
                num_orders="count(DISTINCT order_id)",
                avg_delivery_days=rounded_mean("delivery_time_days"),
            ),
            *item_delay_metrics(),
            *alias_columns(avg_rating=rounded_mean("review_score", SCORE_TYPE)),
        )
        .orderBy(F.desc("num_orders"))
    )


def approx_delivery_percentiles(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return delivery time percentiles by customer state, showing the tail that averages hide.

    Percentiles are approximated with mergeable sketches to avoid sorting or collecting orders.
    """
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        open_order_star(spark, data_dir, period)
        .facts("customer")
        .filter(f"{IS_DELIVERED} AND {HAS_DELIVERY_TIME}")
        .groupBy("customer_state")
        .agg(
            *alias_columns(
                num_orders="count(*)",
                days=F.percentile_approx(
                    "delivery_time_days", quantiles, PERCENTILE_ACCURACY
                ),
                max_days="max(delivery_time_days)",
            )
        )
        .selectExpr(
            "customer_state",
            "num_orders",
            *(
                f"days[{i}] AS p{percentile}_days"
                for i, percentile in enumerate(PERCENTILES)
            ),
            "max_days",
        )
    )


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight, delivery time and delays by seller-to-customer distance, from source tables.

    Sellers and customers are geocoded to the median coordinates of their zip prefix. Items missing
    either location go in the ``unknown`` band.
    """
    tables = DataFolder(spark, data_dir)
    zip_centroids = materialize(centroids(tables), "centroids")
    geocoded = {
        kind: _geocode_members(tables, kind, zip_centroids)
        for kind in ("seller", "customer")
    }
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return (
        build_item_fact_rows(tables, geocoded)
        .withColumn("km", distance)
        .groupBy(*alias_columns(distance_band=distance_band("km")))
        .agg(
            *alias_columns(
                num_items="count(*)",
                avg_km="avg(km)",
                avg_freight=mean("freight_value"),
                avg_delivery_days=mean("delivery_time_days"),
                delayed_items="count_if(is_delayed)",
            )
        )
        .orderBy(F.asc_nulls_last("avg_km"))
    )


def distance_band(km: str) -> Column:
    """Bucket a distance into a band such as ``100-500``, with an inclusive lower bound."""
    cases = (
        f"WHEN {km} < {high} THEN '{low}-{high}'"
        for low, high in pairwise(DISTANCE_BANDS_KM)
    )
    last_band = f"{DISTANCE_BANDS_KM[-1]}+"
    return F.expr(
        f"CASE WHEN {km} IS NULL THEN 'unknown' {' '.join(cases)} ELSE '{last_band}' END"
    )


def _geocode_members(tables: Tables, kind: str, zip_centroids: DataFrame) -> DataFrame:
    """Look up ``<kind>_lat`` and ``<kind>_lng`` for customers or sellers, null if unmatched."""
    zip_prefix = alias_columns(zip_code_prefix=padded_zip(f"{kind}_zip_code_prefix"))
    hot_keys = find_hot_keys(tables[f"{kind}s"].select(*zip_prefix), "zip_code_prefix")
    addresses = members(tables, kind).select(f"{kind}_id", f"{kind}_key", *zip_prefix)
    geocoded = salted_join(
        addresses, zip_centroids, "zip_code_prefix", hot_keys, f"{kind}_id", "left"
    )
    coordinates = (f"{axis} AS {kind}_{axis}" for axis in ("lat", "lng"))
    return geocoded.selectExpr(f"{kind}_id", f"{kind}_key", *coordinates)
