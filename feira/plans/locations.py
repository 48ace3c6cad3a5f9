"""Zip prefix centroids for geocoding customers and sellers."""

from pyspark.sql import DataFrame, SparkSession

from feira.functions import alias_columns
from feira.functions.places import COORDINATE_SCALE, padded_zip
from feira.operators.median import exact_median
from feira.plans.cleaning import with_types
from feira.sources.scratch import materialize
from feira.sources.tables import DataFolder, Tables

# Coordinates are scaled to fixed-point integers for ranking.
STEPS_PER_DEGREE = 10**COORDINATE_SCALE


def centroids(tables: Tables) -> DataFrame:
    """Compute the distinct ``points`` count and median coordinates per ``zip_code_prefix``."""
    scaled_cols = alias_columns(
        zip_code_prefix=padded_zip("geolocation_zip_code_prefix"),
        lat=f"bigint(geolocation_lat * {STEPS_PER_DEGREE})",
        lng=f"bigint(geolocation_lng * {STEPS_PER_DEGREE})",
    )
    scaled_points = with_types(tables["geolocation"], "geolocation").select(
        *scaled_cols
    )
    points = (
        materialize(scaled_points.distinct(), "points")
        .filter("zip_code_prefix IS NOT NULL")
        .filter(
            f"abs(lat) <= {90 * STEPS_PER_DEGREE} AND abs(lng) <= {180 * STEPS_PER_DEGREE}"
        )
    )
    unpivoted = points.unpivot("zip_code_prefix", ["lat", "lng"], "axis", "steps")
    medians = exact_median(unpivoted, ["zip_code_prefix", "axis"], "steps")
    degrees = {
        axis: f"max(median) FILTER (WHERE axis = '{axis}') / {STEPS_PER_DEGREE}"
        for axis in ("lat", "lng")
    }
    return medians.groupBy("zip_code_prefix").agg(
        *alias_columns(points="max(count)", **degrees)
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median latitude and longitude of each zip prefix's distinct points.

    Unlike means, medians are robust to outliers such as points on other continents.
    """
    return centroids(DataFolder(spark, data_dir))
