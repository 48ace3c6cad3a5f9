"""Predict customer churn, defined as no purchase in the next 180 days."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.orders import IS_SALE, PURCHASE_COL
from feira.functions.times import elapsed_days, timestamp
from feira.learning import DEFAULT_CUT_OFF
from feira.learning.logistic import fit_logistic_regression
from feira.plans.stars import DerivedOrderStar
from feira.sources.scratch import materialize
from feira.sources.tables import DataFolder

HORIZON_DAYS = 180

FEATURES = (
    "ln(days_since_last)",
    f"days_since_last / {HORIZON_DAYS}",
    "ln(days_since_first)",
    "ln(prior_orders)",
    "prior_orders > 1",
    "log1p(recent_orders)",
    "log1p(spent / prior_orders)",
)


def histories(orders: DataFrame, *as_of_times: datetime) -> DataFrame:
    """Compute features and the churn label at each ``as_of`` time for customers with prior orders."""
    prior_filter = "FILTER (WHERE day < 0)"
    return (
        orders.withColumn("as_of", F.explode(F.array(*map(timestamp, as_of_times))))
        .withColumn("day", elapsed_days("as_of", PURCHASE_COL))
        .filter(f"day < {HORIZON_DAYS}")
        .groupBy("customer_unique_id", "as_of")
        .agg(
            *alias_columns(
                prior_orders=f"count(*) {prior_filter}",
                recent_orders=f"count_if(day BETWEEN -{HORIZON_DAYS} AND -1)",
                days_since_last=f"-max(day) {prior_filter}",
                days_since_first="-min(day)",
                spent=f"double(sum(order_total_value) {prior_filter})",
                churned="max(day) < 0",
            )
        )
        .filter("prior_orders > 0")
    )


def predict_customer_churn(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict the 180-day churn probability of each customer who purchased before the cutoff.

    The model is trained on a snapshot from 180 days earlier, so all training labels are known by
    the cutoff. ``churned`` is the observed outcome after the cutoff and is not used for scoring.
    """
    orders = (
        DerivedOrderStar(DataFolder(spark, data_dir))
        .facts("customer", "items")
        .filter(IS_SALE)
    )
    train_as_of = cut_off - timedelta(days=HORIZON_DAYS)
    features_df = materialize(histories(orders, train_as_of, cut_off), "histories")
    train_df, scoring_df = (
        features_df.filter(F.col("as_of") == timestamp(as_of))
        for as_of in (train_as_of, cut_off)
    )
    probability = fit_logistic_regression(train_df, "churned", FEATURES).alias(
        "churn_probability"
    )
    return scoring_df.select(
        "customer_unique_id", "prior_orders", "churned", probability
    )
