"""Backtest the forecasts against observed outcomes."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.concurrency import run_parallel
from feira.functions.orders import ESTIMATED_DELIVERY_COL
from feira.learning import DEFAULT_CUT_OFF
from feira.learning.churn import HORIZON_DAYS, predict_customer_churn
from feira.learning.late_delivery import score_shipments
from feira.learning.logistic import evaluate_forecast
from feira.operators.stacking import union_with_labels
from feira.plans.calendars import get_purchase_date_range
from feira.sources.tables import DataFolder


def forecast_backtest(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return the ROC AUC and predicted versus actual rate of each forecast made at the cutoff.

    Run this with a recent cutoff to check for model drift before acting on the scores.
    The last purchase date is treated as the end of the data, and only labels known by then are
    evaluated: late delivery once the order is due, and churn once the full horizon has elapsed.
    """
    tables = DataFolder(spark, data_dir)
    last_day = get_purchase_date_range(tables).first().last_day or date.min

    def evaluate_late_delivery() -> DataFrame:
        due_orders = score_shipments(tables, cut_off).filter(
            f"date({ESTIMATED_DELIVERY_COL}) <= '{last_day}'"
        )
        return evaluate_forecast(due_orders, "is_late", "late_probability")

    def evaluate_churn() -> DataFrame:
        horizon_elapsed = (
            cut_off + timedelta(days=HORIZON_DAYS, microseconds=-1)
        ).date() <= last_day
        labeled_df = predict_customer_churn(spark, data_dir, cut_off).filter(
            F.lit(horizon_elapsed)
        )
        return evaluate_forecast(labeled_df, "churned", "churn_probability")

    evaluators = {
        "late_delivery": evaluate_late_delivery,
        "customer_churn": evaluate_churn,
    }
    return union_with_labels(run_parallel(spark, evaluators), "forecast")
