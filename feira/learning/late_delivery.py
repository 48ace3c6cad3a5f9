"""Predict at purchase time whether an order will miss its estimated delivery date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.orders import (
    CUSTOMER_DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_COL,
)
from feira.functions.places import REGIONS
from feira.functions.times import timestamp
from feira.learning import DEFAULT_CUT_OFF
from feira.learning.logistic import fit_logistic_regression
from feira.operators.skew import NULL_HOT_KEYS, find_hot_keys, salted_join
from feira.plans.dimensions import members
from feira.plans.order_fact import build_orders_with_measures
from feira.plans.orders import filter_valid_orders
from feira.sources.scratch import materialize
from feira.sources.tables import DataFolder, Tables

# Features cover estimated delivery time, shipping distance and seasonality. Freight per item
# is a proxy for distance within and between states.
FEATURES = (
    "ln(greatest(estimated_delivery_time_days, 1))",
    "estimated_delivery_time_days IS NULL",
    "log1p(try_divide(total_freight, items_count))",
    "log1p(items_count)",
    "items_count = 0",
    "customer_state = seller_state",
    "customer_region = seller_region",
    *(
        f"{party}_region = '{region}'"
        for party in ("customer", "seller")
        for region in REGIONS
    ),
    *(f"month({PURCHASE_COL}) = {month}" for month in range(1, 13)),
)


def shipments(tables: Tables) -> DataFrame:
    """Return the order fact's orders with timestamps, freight, and customer and seller locations."""
    orders = filter_valid_orders(
        build_orders_with_measures(tables, "items"), members(tables, "customer"), tables
    )
    # Orders without items have a null seller_id and may be numerous, so treat null as a hot key.
    hot_keys = find_hot_keys(tables["order_items"], "seller_id") | NULL_HOT_KEYS
    joined_df = salted_join(
        orders, members(tables, "seller"), "seller_id", hot_keys, "order_id", "left"
    )
    return joined_df.selectExpr(
        "order_id",
        PURCHASE_COL,
        CUSTOMER_DELIVERY_COL,
        ESTIMATED_DELIVERY_COL,
        f"{CUSTOMER_DELIVERY_COL} > {ESTIMATED_DELIVERY_COL} AS is_late",
        "estimated_delivery_time_days",
        "items_count",
        "total_freight",
        *(
            f"{party}_{geo_level}"
            for party in ("customer", "seller")
            for geo_level in ("state", "region")
        ),
    )


def score_shipments(tables: Tables, cut_off: datetime) -> DataFrame:
    """Return shipments ordered at or after the cutoff, each with its ``late_probability``."""
    orders = materialize(shipments(tables), "shipments")
    # Exclude orders not yet due to avoid selection bias: only the on-time ones would have arrived.
    train_df = orders.filter(
        F.greatest(PURCHASE_COL, CUSTOMER_DELIVERY_COL, ESTIMATED_DELIVERY_COL)
        < timestamp(cut_off)
    )
    probability = fit_logistic_regression(
        train_df.filter("is_late IS NOT NULL"), "is_late", FEATURES
    )
    scoring_df = orders.filter(F.col(PURCHASE_COL) >= timestamp(cut_off))
    return scoring_df.withColumn("late_probability", probability)


def predict_late_delivery(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Train on deliveries completed before the cutoff and score orders placed at or after it.

    ``is_late`` is the observed outcome, where known. To avoid data leakage, scoring does not use
    an order's label, status or post-purchase timestamps.
    """
    scored_df = score_shipments(DataFolder(spark, data_dir), cut_off)
    return scored_df.select("order_id", "is_late", "late_probability")
