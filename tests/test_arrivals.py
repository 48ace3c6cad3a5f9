"""Test the late-arrival profile against manually calculated values."""

from datetime import date
from decimal import Decimal

from feira.quality.arrivals import late_arrival_profile
from tests.shops import parse_timestamp


def make_order_update(
    update_id: int, purchase_date: str, received_at: str | None
) -> dict:
    return {
        "update_id": update_id,
        "order_id": f"o{update_id}",
        "order_purchase_timestamp": f"{purchase_date} 12:00:00",
        "received_at": received_at and parse_timestamp(received_at),
    }


def test_counts_distinct_messages_by_calendar_months_since_purchase(spark, shop):
    updates = [
        make_order_update(1, "2018-01-01", "2018-01-31"),
        make_order_update(2, "2018-03-01", "2018-01-02"),
        *[make_order_update(3, "2017-12-31", "2018-01-01")] * 2,
        make_order_update(4, "2017-02-15", "2018-02-01"),
        make_order_update(5, "2018-02-30", "2018-03-01"),
        make_order_update(6, "2018-01-01", None),
    ]
    assert late_arrival_profile(spark, shop(order_updates=updates)).collect() == [
        (date(2018, 1, 1), 0, 2, Decimal("66.67")),
        (date(2018, 1, 1), 1, 1, Decimal("100.00")),
        (date(2018, 2, 1), 12, 1, Decimal("100.00")),
    ]
