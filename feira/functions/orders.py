"""Business rules for order statuses and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions import alias_columns, sql_in, quoted
from feira.functions.times import elapsed_days

PURCHASE_COL = "order_purchase_timestamp"
APPROVAL_COL = "order_approved_at"
CARRIER_DELIVERY_COL = "order_delivered_carrier_date"
CUSTOMER_DELIVERY_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

# Predicates on the lowercased status. A null status is neither cancelled/unavailable nor a sale.
IS_CANCELLED_OR_UNAVAILABLE = sql_in("order_status", ["canceled", "unavailable"])
IS_SALE = f"NOT {IS_CANCELLED_OR_UNAVAILABLE}"
IS_DELIVERED = "order_status = 'delivered'"
IS_CANCELLED = "order_status <=> 'canceled'"


def delivery_measures() -> dict[str, Column]:
    """Return delivery measures. An order five hours late counts as delayed, with a 0-day delay."""
    return {
        "delivery_time_days": elapsed_days(PURCHASE_COL, CUSTOMER_DELIVERY_COL),
        "estimated_delivery_time_days": elapsed_days(
            PURCHASE_COL, ESTIMATED_DELIVERY_COL
        ),
        "delivery_delay_days": elapsed_days(
            ESTIMATED_DELIVERY_COL, CUSTOMER_DELIVERY_COL
        ),
        "is_delayed": F.expr(
            f"coalesce({CUSTOMER_DELIVERY_COL} > {ESTIMATED_DELIVERY_COL}, false)"
        ),
    }


def purchase_month() -> list[Column]:
    """Return the ``year`` and ``month`` grouping columns for the purchase date."""
    return alias_columns(year="year(purchase_date)", month="month(purchase_date)")


def order_count_bucket(order_count: str, labels: tuple[str, str, str, str]) -> Column:
    """Map an order count to its bucket label: 1, 2, 3-5, or more than 5."""
    one_label, two_label, few_label, many_label = map(quoted, labels)
    return F.expr(f"""CASE WHEN {order_count} = 1 THEN {one_label}
                 WHEN {order_count} = 2 THEN {two_label}
                 WHEN {order_count} <= 5 THEN {few_label}
                 ELSE {many_label} END""")
