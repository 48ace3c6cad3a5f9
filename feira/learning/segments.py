"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import sum_money
from feira.functions.orders import IS_SALE
from feira.learning.clustering import fit_clusters
from feira.plans.stars import open_order_star
from feira.sources.scratch import materialize

# Log transforms prevent a few outlier customers from each forming their own segment.
RFM_FEATURES = ("recency_days", "log1p(frequency)", "log1p(monetary)")


def customer_rfm_segments(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each customer's RFM metrics and k-means segment.

    Recency is the number of days from the customer's last purchase to the latest purchase in the
    dataset. Segments are numbered from most to least recently active.
    """
    rfm_aggs = alias_columns(
        last_purchase="max(purchase_date)",
        frequency="count(*)",
        monetary=sum_money("order_total_value"),
    )
    sales = open_order_star(spark, data_dir).facts("customer", "items").filter(IS_SALE)
    customers = materialize(
        sales.groupBy("customer_unique_id").agg(*rfm_aggs), "persons"
    )
    (max_purchase_date,) = customers.agg(F.max("last_purchase")).first()
    recency = F.datediff(F.lit(max_purchase_date), "last_purchase").alias(
        "recency_days"
    )
    customers = customers.select("customer_unique_id", recency, "frequency", "monetary")
    return customers.withColumn("segment", fit_clusters(customers, RFM_FEATURES, count))
