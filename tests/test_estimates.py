"""Test that approximate reports match exact results within their documented error bounds."""

from collections import defaultdict

import pytest

from feira.reports.cohorts import approx_unique_customers
from feira.reports.delivery import approx_delivery_percentiles
from feira.specification import build_specification_sql
from tests.comparing import run_sql, get_expected_rows

SHOP_FIXTURES = ["large_shop", "odd_shop", "empty_shop"]


@pytest.mark.parametrize("data", SHOP_FIXTURES)
def test_unique_customer_counts_are_within_five_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = [
        (*exact_values, pytest.approx(unique_customers, rel=0.05, abs=2))
        for *exact_values, unique_customers in sorted(
            get_expected_rows("exact_unique_customers", folder)
        )
    ]
    assert sorted(approx_unique_customers(spark, folder).collect()) == expected


@pytest.mark.parametrize("data", SHOP_FIXTURES)
def test_percentile_rank_error_is_within_half_a_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    days_by_state = defaultdict(list)
    deliveries_sql = f"""SELECT customer_state, delivery_time_days FROM ({build_specification_sql("sold_orders")})
                     WHERE order_status = 'delivered' AND delivery_time_days IS NOT NULL"""
    for state, days in run_sql(deliveries_sql, folder)[1]:
        days_by_state[state].append(days)

    report = approx_delivery_percentiles(spark, folder).collect()
    assert len(report) == len(days_by_state)
    for state, order_count, *percentiles, max_days in report:
        days = days_by_state[state]
        assert (order_count, max_days, percentiles) == (
            len(days),
            max(days),
            sorted(percentiles),
        )
        for probability, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in days
            assert (
                sum(day < value for day in days) <= (probability + 0.005) * order_count
            )
            assert (
                sum(day <= value for day in days) >= (probability - 0.005) * order_count
            )
