"""Tests for refreshing materialized views."""

import pytest

from feira.jobs import views
from tests.shops import customer, make_order_item, make_order


def read_stored_revenue(spark, database: str, view: str) -> list:
    return [row.total_revenue for row in spark.table(f"{database}.{view}").collect()]


def test_view_is_stale_until_refreshed_by_name(spark, shop, target):
    data_dir = shop(
        customers=[customer()], orders=[make_order()], order_items=[make_order_item()]
    )
    views.mv_sales_by_month(spark, data_dir, target, "by_name")
    shop(order_items=[make_order_item(position=2, line_no=2)])
    assert read_stored_revenue(spark, "by_name", "mv_sales_by_month") == [12]

    view_names = ["mv_sales_by_month"]
    report_df = views.refresh_materialized_views(
        spark, data_dir, target, "by_name", views=view_names
    )
    (refresh_stats,) = report_df.collect()
    assert (
        refresh_stats[:4] == ("mv_sales_by_month", 1, 1, 24)
        and refresh_stats.seconds > 0
    )
    assert read_stored_revenue(spark, "by_name", "mv_sales_by_month") == [24]


def test_failed_refresh_leaves_previous_rows_readable(spark, shop, target, monkeypatch):
    data_dir = shop(
        customers=[customer()], orders=[make_order()], order_items=[make_order_item()]
    )
    views.mv_sales_by_region(spark, data_dir, target, "failing")
    failing_df = spark.range(1).selectExpr(
        "int(raise_error('made up')) AS total_revenue"
    )
    monkeypatch.setitem(
        views.ORDER_VIEWS, "mv_sales_by_region", lambda star: failing_df
    )
    for _ in range(2):
        with pytest.raises(Exception, match="made up"):
            views.mv_sales_by_region(spark, data_dir, target, "failing")
    assert read_stored_revenue(spark, "failing", "mv_sales_by_region") == [12]


def test_unknown_view_error_includes_view_name(spark, empty_shop):
    with pytest.raises(ValueError, match="mv_nothing"):
        views.refresh_materialized_views(spark, empty_shop, views=["mv_nothing"])
