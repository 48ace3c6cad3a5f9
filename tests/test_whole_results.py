"""Tests that jobs and audits read only the inputs they need and return complete results."""

import logging
from datetime import datetime
from pathlib import Path

import pytest

from feira.catalog import ENTRY_POINTS
from feira.jobs.verify import verify_warehouse
from feira.learning.backtest import forecast_backtest
from feira.learning.logistic import evaluate_forecast
from feira.operators import numbering
from feira.quality.source_checks import (
    duplicate_natural_keys,
    source_constraint_violations,
)
from feira.reports.ad_hoc import run_query
from feira.reports.baskets import products_bought_together
from feira.sources import scratch
from feira.sources.export_files import find_export_paths
from tests.comparing import assert_matches_spec, collect_by_key, get_expected_rows
from tests.shops import customer, make_order_item, make_order, make_product, make_seller

CHILD_TABLES = ("order_items", "order_payments", "order_reviews")


def copy_without_tables(
    excluded_tables: tuple[str, ...], data_dir: str, target_dir: Path
) -> str:
    for path in Path(data_dir).iterdir():
        if path.stem.removeprefix("raw_") not in excluded_tables:
            (target_dir / path.name).symlink_to(path)
    return str(target_dir)


@pytest.mark.parametrize(
    "query, unread",
    [
        ("business_kpis", ("category_translation", "order_payments")),
        ("fct_orders_incremental_merge", ("category_translation",)),
        ("partition_facts_by_month", ("category_translation",)),
        ("rows_created_today", ("category_translation", "sellers", *CHILD_TABLES)),
    ],
)
def test_query_does_not_require_unused_tables(
    spark, small_shop, tmp_path, query, unread
):
    result_df = ENTRY_POINTS[query](
        spark, copy_without_tables(unread, small_shop, tmp_path)
    )
    assert_matches_spec(result_df, query, small_shop)


@pytest.mark.parametrize("job", ["refresh_materialized_views"])
def test_job_cleans_up_intermediate_files(spark, small_shop, target, job):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR))
    files_before = set(checkpoint_dir.glob("*/*/*.parquet"))
    ENTRY_POINTS[job](spark, small_shop, target).collect()
    assert set(checkpoint_dir.glob("*/*/*.parquet")) == files_before


def test_key_audit_fails_if_source_table_is_missing(spark, small_shop, tmp_path):
    with pytest.raises(FileNotFoundError, match="lacks sellers"):
        duplicate_natural_keys(
            spark, copy_without_tables(("sellers",), small_shop, tmp_path)
        )


def test_constraint_audit_shares_table_scans_across_rules(spark, small_shop):
    plan = (
        source_constraint_violations(spark, small_shop)
        ._jdf.queryExecution()
        .sparkPlan()
    )
    # Seven table scans, one key scan per table, and six parent key scans.
    assert plan.toString().count("FileScan") == 20


def test_export_discovery_ignores_unrelated_files(spark, tmp_path):
    names = [
        "shop_order_items.csv",
        "shop_order_items_2.csv",
        "fct_order_items_backup.csv",
    ]
    for name in names:
        (tmp_path / name).touch()

    def find_export_names(file_names: dict | None = None) -> list[str]:
        return [
            Path(path).name
            for path in find_export_paths(spark, tmp_path, "order_items", file_names)
        ]

    with pytest.raises(ValueError, match="Name it in file_names"):
        find_export_names()
    assert find_export_names({"order_items": "fct_*"}) == names[2:]
    (tmp_path / "shop_sellers.csv").touch()
    assert find_export_names() == names[:2]


def test_source_views_can_be_queried_by_name(spark, small_shop):
    count_df = run_query(spark, small_shop, "SELECT count(*) FROM v_orders_complete")
    assert count_df.first()[0] == len(
        get_expected_rows("v_orders_complete", small_shop)
    )


def test_backtest_counts_only_outcomes_known_by_end_of_data(spark, shop):
    def make_dated_order(
        number: int, customer_id: str, purchase_date: str, delivered=None, estimate=None
    ) -> dict:
        dates = {"bought": purchase_date, "delivered": delivered, "estimate": estimate}
        return make_order(
            f"o{number}",
            customer_id,
            **{name: date and f"{date} 00:00:00" for name, date in dates.items()},
        )

    orders = [
        make_dated_order(1, "c1", "2018-06-01"),
        make_dated_order(2, "c2", "2018-06-01"),
        make_dated_order(3, "c1", "2018-08-01", "2018-08-20", "2018-08-10"),
        make_dated_order(4, "c1", "2018-08-01", "2018-08-05", "2018-08-10"),
        make_dated_order(5, "c1", "2018-12-27", "2018-12-27", "2019-01-10"),
    ]
    data_dir = shop(customers=[customer("c1"), customer("c2")], orders=orders)
    late_delivery_metrics, churn_metrics = forecast_backtest(
        spark, data_dir, datetime(2018, 7, 1)
    ).collect()
    assert (late_delivery_metrics, churn_metrics) == (
        ("late_delivery", 2, 0.5, 0.5, 0.5),
        ("customer_churn", 2, 0.5, 0.5, 0.5),
    )
    incomplete_window_metrics = forecast_backtest(
        spark, data_dir, datetime(2018, 7, 2)
    ).collect()
    assert incomplete_window_metrics == [
        late_delivery_metrics,
        ("customer_churn", 0, None, None, None),
    ]


def test_roc_auc_distinguishes_very_small_scores(spark):
    rows = [(False, 1e-9), (True, 2e-9), (False, 2e-9), (True, 3e-9)]
    scored_df = spark.createDataFrame(rows, "hit boolean, score double")
    assert (
        evaluate_forecast(scored_df, "hit", "score").first().area_under_roc == 3.5 / 4
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark, shop):
    baskets = {
        "huge": range(20_000),
        "o1": (0, 1, 2),
        "o2": (0, 1),
        "o3": (2, 3),
        "o4": (3,),
    }
    data_dir = shop(
        customers=[customer()],
        sellers=[make_seller()],
        products=[make_product(f"p{i}") for i in baskets["huge"]],
        orders=[make_order(order_id) for order_id in baskets],
        order_items=[
            make_order_item(order_id, i, f"p{i}")
            for order_id, basket in baskets.items()
            for i in basket
        ],
    )
    pairs_df = products_bought_together(spark, data_dir, min_orders=3)
    assert collect_by_key(pairs_df, *pairs_df.columns) == {
        "p0": ("p1", 3, 3, 3, 1.0, 5 / 3),
        "p1": ("p0", 3, 3, 3, 1.0, 5 / 3),
    }


@pytest.mark.parametrize("max_blocks", [2, 100])
def test_ranks_are_dense_across_blocks_for_sparse_values(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(numbering, "MAX_BLOCKS", max_blocks)
    values = [-(2**62), -1, 0, 5, 2**21 - 1, 2**21, 2**33, 2**33 + 9]
    df = spark.createDataFrame([(value,) for value in values[::-1]], "line_no bigint")
    ranked_df = numbering.with_rank_by_blocks(
        df, "key", "line_no", numbering.compute_block_sizes(df, "line_no")
    )
    assert collect_by_key(ranked_df, "key", "line_no") == dict(enumerate(values, 1))
