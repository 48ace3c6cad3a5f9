"""Tests for the ML models: exact features and labels, out-of-time accuracy and data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from feira.learning.backtest import forecast_backtest
from feira.learning.churn import predict_customer_churn
from feira.learning.late_delivery import predict_late_delivery
from feira.learning.logistic import evaluate_forecast
from feira.learning.segments import customer_rfm_segments
from feira.sources.tables import get_source_file_name
from tests.comparing import assert_matches_spec, collect_by_key
from tests.shops import customer, make_order

# Maps each model to the spec for all its output columns except the last, which is the prediction.
MODELS = {
    customer_rfm_segments: "customer_rfm_values",
    predict_late_delivery: "delivery_outcomes",
    predict_customer_churn: "churn_outcomes",
}


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    has_label = labels.notna()
    is_positive = labels[has_label].astype(bool)
    ranks = scores[has_label].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.fixture
def medium_rows(medium_shop) -> dict[str, list[dict]]:
    tables = ("customers", "sellers", "orders", "order_items")
    paths = {table: Path(medium_shop, get_source_file_name(table)) for table in tables}
    return {table: pq.read_table(path).to_pylist() for table, path in paths.items()}


def is_after_cutoff(row: dict) -> bool:
    return (row["order_purchase_timestamp"] or "") >= "2018-07-01"


@pytest.mark.parametrize("data", ["odd_shop", "empty_shop"])
@pytest.mark.parametrize("model", MODELS)
def test_models_score_all_rows_in_edge_case_data(strained, request, model, data):
    data_dir = request.getfixturevalue(data)
    result_df = model(strained, data_dir)
    prediction_col = result_df.columns[-1]
    assert_matches_spec(result_df.drop(prediction_col), MODELS[model], data_dir)
    upper_bound = 4 if prediction_col == "segment" else 1
    assert all(0 <= row[prediction_col] <= upper_bound for row in result_df.collect())


@pytest.mark.parametrize("model", MODELS)
def test_models_score_rows_with_insufficient_training_data(spark, shop, model):
    data_dir = shop(
        customers=[customer("c1"), customer("c2")],
        orders=[
            make_order("o1", "c1"),
            make_order("o2", "c2"),
            make_order("o3", bought="2018-08-01 00:00:00"),
        ],
    )
    rows = model(spark, data_dir).collect()
    assert rows and all(row[-1] is not None for row in rows)


@pytest.mark.parametrize(
    "model, least", [(predict_late_delivery, 0.7), (predict_customer_churn, 0.8)]
)
def test_forecasts_meet_minimum_auc_on_holdout_period(spark, large_shop, model, least):
    result_df = model(spark, large_shop)
    label_col, probability_col = result_df.columns[-2:]
    scored_pdf = result_df.toPandas()
    auc = area_under_roc(scored_pdf[label_col], scored_pdf[probability_col])
    assert auc >= least
    metrics = evaluate_forecast(result_df, label_col, probability_col).first()
    assert metrics.outcomes == scored_pdf[label_col].count()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-12)
    assert metrics.forecast_rate == pytest.approx(metrics.actual_rate, abs=0.02)


def test_backtest_returns_one_row_per_model_without_labels(spark, empty_shop):
    expected = [
        (name, 0, None, None, None) for name in ("late_delivery", "customer_churn")
    ]
    assert forecast_backtest(spark, empty_shop).collect() == expected


def test_five_rfm_segments_explain_most_variance(spark, large_shop):
    rfm_pdf = customer_rfm_segments(spark, large_shop).toPandas()
    features = np.log1p(rfm_pdf[["frequency", "monetary"]].astype(float)).join(
        rfm_pdf.recency_days
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(rfm_pdf.segment).transform("mean")
    assert set(rfm_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.35 * (scaled**2).to_numpy().sum()


def test_future_events_do_not_leak_into_late_delivery_scores(
    spark, medium_shop, medium_rows, shop
):
    overrides = {
        "order_status": "canceled",
        "order_delivered_customer_date": "2017-01-01 00:00:00",
    }
    orders = [
        row | overrides if is_after_cutoff(row) else row
        for row in medium_rows["orders"]
    ]
    before, after = (
        collect_by_key(
            predict_late_delivery(spark, data_dir), "order_id", "late_probability"
        )
        for data_dir in (medium_shop, shop(parts=3, **medium_rows | {"orders": orders}))
    )
    assert before == after


def test_future_orders_do_not_leak_into_churn_scores(
    spark, medium_shop, medium_rows, shop
):
    orders = [row for row in medium_rows["orders"] if not is_after_cutoff(row)]
    before, after = (
        collect_by_key(
            predict_customer_churn(spark, data_dir),
            "customer_unique_id",
            "churn_probability",
        )
        for data_dir in (medium_shop, shop(parts=3, **medium_rows | {"orders": orders}))
    )
    assert before == after
