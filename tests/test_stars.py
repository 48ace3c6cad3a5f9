"""Tests for both fact tables against hand-computed results, and reports on stored star schemas."""

from decimal import Decimal

import pytest
from feira.jobs import views
from feira.jobs.item_star import build_item_star
from feira.plans.dimensions import dim_geolocation
from feira.plans.item_fact import fct_order_items
from feira.plans.order_fact import fct_orders
from feira.reports import cohorts, customers
from tests.comparing import collect_by_key
from tests.shops import (
    make_dimension_change,
    customer,
    deliver,
    make_order_item,
    make_order,
    make_payment,
    make_product,
    make_review,
    make_seller,
)

# The default purchase timestamp for test orders is 2017-03-01 10:00:00.
HOUR_BEFORE_PURCHASE = "2017-03-01 09:00:00"
ESTIMATED_DELIVERY = "2017-03-11 00:00:00"


@pytest.fixture(scope="module")
def worked_example(tmp_path_factory):
    return deliver(
        tmp_path_factory.mktemp("example"),
        parts=2,
        customers=[
            customer("no zip", zip_prefix=None),
            customer("no zip"),
            customer("c1"),
        ],
        products=[make_product("p2"), make_product("p1"), make_product("p2", weight=1)],
        sellers=[make_seller("s1")],
        orders=[
            make_order("bare", bought="2017-02-27 23:00:00"),
            make_order("undated", bought="2017-02-30 10:00:00"),
            make_order("homeless", "no zip"),
            make_order(
                "hours late",
                delivered="2017-03-11 05:00:00",
                estimate=ESTIMATED_DELIVERY,
            ),
            make_order("hours late", status="canceled"),
            make_order(
                "too early",
                status="CANCELED",
                delivered=HOUR_BEFORE_PURCHASE,
                estimate=ESTIMATED_DELIVERY,
            ),
        ],
        order_items=[
            make_order_item("hours late", 1, price="-1"),
            make_order_item("hours late", 3, "p1", price="8"),
            make_order_item("hours late", 1, "p2", price="18"),
            make_order_item("hours late", 1, "p2", price="98"),
            make_order_item("too early", 1, product_id=None),
            make_order_item("too early", 1),
            make_order_item("too early", 2),
            make_order_item("homeless"),
        ],
        order_payments=[
            make_payment("hours late", "50", instalments=0),
            make_payment("hours late", "4", kind=None, instalments=3),
            make_payment("hours late", "6"),
        ],
        order_reviews=[
            make_review("r1", "hours late", 4),
            make_review("r2", "hours late", 5),
            make_review("r2", "too early", 1),
            make_review("r3", "too early", 6),
            make_review("r3", "too early", 3),
        ],
    )


def test_order_fact(spark, worked_example, caplog):
    fact_df = fct_orders(spark, worked_example)
    assert "Dropped 2 orders" in caplog.text
    key_columns = (
        "order_key",
        "customer_key",
        "product_key",
        "seller_key",
        "purchase_date_key",
    )
    assert collect_by_key(fact_df, "order_id", *key_columns) == {
        "bare": (1, 1, None, None, 1),
        "hours late": (2, 1, 2, 1, 3),
        "too early": (3, 1, None, 1, 3),
    }
    measure_columns = (
        "items_count",
        "order_total_value",
        "total_payment",
        "max_installments",
    )
    assert collect_by_key(
        fact_df, "order_id", *measure_columns, "payment_type", "review_score"
    ) == {
        "bare": (0, 0, 0, 1, None, 0),
        "hours late": (3, 130, 10, 3, None, Decimal("4.5")),
        "too early": (3, 36, 0, 1, None, 0),
    }
    assert collect_by_key(
        fact_df, "order_id", "delivery_time_days", "is_delayed", "delay_days"
    ) == {
        "bare": (None, False, 0),
        "hours late": (9, True, 0),
        "too early": (-1, False, 0),
    }


def test_item_fact(spark, worked_example):
    fact_df = fct_order_items(spark, worked_example).selectExpr(
        "(order_id, order_item_id) AS id", "*"
    )
    measure_columns = (
        "payment_value",
        "review_score",
        "delivery_delay_days",
        "is_cancelled",
    )
    assert collect_by_key(fact_df, "id", "product_key", *measure_columns) == {
        ("hours late", 1): (1, Decimal("6.66"), 5, 0, False),
        ("hours late", 3): (2, Decimal("3.34"), 5, 0, False),
        ("too early", 2): (2, None, None, -10, True),
    }


def test_published_cohort_rule_mixes_year_and_month_of_different_orders(spark, shop):
    data_dir = shop(
        customers=[customer("c1", "ana"), customer("c2", "ana")],
        products=[make_product()],
        sellers=[make_seller()],
        orders=[
            make_order("o1", "c1", bought="2016-11-05 00:00:00"),
            make_order("o2", "c2", bought="2017-02-05 00:00:00"),
        ],
        order_items=[make_order_item("o1"), make_order_item("o2")],
    )
    assert cohorts.cohort_revenue(spark, data_dir).collect() == [(2016, 2, 1, 24, 24)]
    assert cohorts.first_purchase_cohorts(spark, data_dir).collect() == [
        (2016, 11, 1, 24, 24)
    ]


@pytest.mark.parametrize(
    "price, total, average",
    [("0.5", "R$ .50", "R$ .50"), ("98765432.1", "R$ 98,765,432.10", "R$ 98765432.10")],
)
def test_dashboard_formats(spark, shop, price, total, average):
    items = [make_order_item(price=price, freight="0")]
    data_dir = shop(customers=[customer()], orders=[make_order()], order_items=items)
    assert collect_by_key(
        views.mv_executive_dashboard(spark, data_dir), "metric_name", "metric_value"
    ) == {
        "Total Orders": "1",
        "Total Revenue": total,
        "Average Order Value": average,
        "Unique Customers": "1",
        "Average Review Score": ".00",
        "On-Time Delivery Rate": "100.0%",
    }


def test_geolocation_keys_are_unique_and_consecutive(strained, odd_shop):
    keys = [
        row.geolocation_key for row in dim_geolocation(strained, odd_shop).collect()
    ]
    assert sorted(keys) == list(range(1, 401))


def test_orders_are_attributed_to_customer_state_at_purchase_time(strained, shop):
    purchase_times = [
        "2015-12-31 00:00:00",
        *["2017-03-01 10:00:00"] * 40,
        "2018-01-01 00:00:00",
    ]
    data_dir = shop(
        customers=[customer(state="SP")],
        orders=[
            make_order(f"o{i}", bought=timestamp)
            for i, timestamp in enumerate(purchase_times)
        ],
        order_items=[make_order_item("o1"), make_order_item("o2")],
        dimension_changes=[
            make_dimension_change(1, "2017-03-01 10:00:00", state="ba"),
            make_dimension_change(2, "2017-06-01 00:00:00", state=None),
        ],
    )
    sales_by_state_df = customers.sales_by_state_at_purchase(strained, data_dir)
    assert collect_by_key(sales_by_state_df, *sales_by_state_df.columns) == {
        "SP": ("Sudeste", 1, 0, 1, 1),
        "BA": ("Nordeste", 40, 24, 40, 40),
        None: ("Desconocido", 1, 0, 0, 0),
    }
