"""Definitions of the nine materialized views on the order star schema.

Product and seller views aggregate the fact table by key before joining the dimension, so best
sellers do not skew the join. Stored tables only preserve row order within each file, so the views
sort within partitions; a small view is a single file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import (
    SCORE_TYPE,
    mean,
    sum_money,
    rounded_divide_sql,
    percent_of_rows,
    percent_of_total,
    safe_divide,
    rounded_mean,
    strip_leading_zero,
)
from feira.functions.orders import (
    IS_DELIVERED,
    IS_SALE,
    order_count_bucket,
    purchase_month,
)
from feira.functions.times import month_name
from feira.plans.stars import OrderStar

TOP_PRODUCTS = 1_000
RECURRENCE_SEGMENTS = ("1 orden", "2 ordenes", "3-5 ordenes", "6+ ordenes")
CURRENCY_PREFIX = "R$ "


def order_delay_metrics() -> list[Column]:
    return alias_columns(
        delayed_orders="count_if(is_delayed)",
        delayed_percentage=percent_of_rows("is_delayed"),
    )


def performance_metrics() -> list[Column]:
    """Return aggregate expressions for order revenue, delivery time, review score and delays."""
    metrics = alias_columns(
        total_revenue=sum_money("order_total_value"),
        avg_order_value=mean("order_total_value"),
        avg_delivery_days=mean("delivery_time_days"),
        avg_review_score=mean("review_score"),
    )
    return [*metrics, *order_delay_metrics()]


def order_and_customer_counts() -> list[Column]:
    return alias_columns(
        total_orders="count(*)", unique_customers="count(DISTINCT customer_key)"
    )


def sales_by_month(star: OrderStar) -> DataFrame:
    """Return orders, accounts, units, revenue, review score and delays by purchase month."""
    return (
        star.facts("items", "reviews")
        .filter(IS_SALE)
        .groupBy(*purchase_month())
        .agg(
            *alias_columns(month_name=month_name("month(purchase_date)")),
            *order_and_customer_counts(),
            *alias_columns(
                total_items_sold="sum(items_count)",
                total_items_revenue=sum_money("total_items_price"),
                total_freight_revenue=sum_money("total_freight"),
                total_revenue=sum_money("order_total_value"),
                avg_order_value=mean("order_total_value"),
                avg_review_score=mean("review_score"),
            ),
            *order_delay_metrics(),
        )
        .sortWithinPartitions("year", "month")
    )


def sales_by_region(star: OrderStar) -> DataFrame:
    """Return orders, accounts, revenue, delivery time, score and delays by customer region."""
    return (
        star.facts("customer", "items", "reviews")
        .filter(IS_SALE)
        .groupBy("customer_region")
        .agg(*order_and_customer_counts(), *performance_metrics())
        .sortWithinPartitions(F.desc("total_revenue"))
    )


def top_products(star: OrderStar) -> DataFrame:
    """Return the top 1,000 products by revenue, attributing each order to its first product."""
    measures = {
        "total_orders": "count(*)",
        "total_units_sold": "sum(items_count)",
        "total_revenue": sum_money("total_items_price"),
        "avg_review_score": mean("review_score"),
        "avg_delivery_days": mean("delivery_time_days"),
    }
    return (
        aggregate_sales_by_member(star, "product", alias_columns(**measures), "reviews")
        .selectExpr(
            "product_id",
            "product_category_name_english AS category",
            "product_size AS size_category",
            *measures,
        )
        .orderBy(F.desc("total_revenue"), "product_id")
        .limit(TOP_PRODUCTS)
    )


def seller_performance(star: OrderStar) -> DataFrame:
    """Return performance metrics by seller, attributing each order to its first seller."""
    measures = [*alias_columns(total_orders="count(*)"), *performance_metrics()]
    return (
        aggregate_sales_by_member(star, "seller", measures, "reviews")
        .drop("seller_key", "seller_zip_code_prefix")
        .sortWithinPartitions(F.desc("total_revenue"))
    )


def delivery_analysis(star: OrderStar) -> DataFrame:
    """Compare actual and estimated delivery times of delivered orders by purchase quarter."""
    return (
        star.facts()
        .filter(IS_DELIVERED)
        .groupBy(
            *alias_columns(year="year(purchase_date)", quarter="quarter(purchase_date)")
        )
        .agg(
            *alias_columns(
                quarter_name="concat('Q', quarter(purchase_date))",
                total_orders="count(*)",
                avg_actual_delivery_days=mean("delivery_time_days"),
                avg_estimated_delivery_days=mean("estimated_delivery_time_days"),
                avg_delay_days=mean("delay_days"),
            ),
            *order_delay_metrics(),
            *alias_columns(
                delivered_within_week="count_if(delivery_time_days <= 7)",
                delivered_after_month="count_if(delivery_time_days > 30)",
            ),
        )
        .sortWithinPartitions("year", "quarter")
    )


def payment_analysis(star: OrderStar) -> DataFrame:
    """Return orders, revenue, installments and review score by each order's first payment type."""
    return (
        star.facts("items", "payments", "reviews")
        .filter(IS_SALE)
        .groupBy("payment_type")
        .agg(
            *alias_columns(
                total_orders="count(*)",
                total_revenue=sum_money("order_total_value"),
                avg_order_value=mean("order_total_value"),
                avg_installments=mean("max_installments"),
                avg_review_score=mean("review_score"),
            )
        )
        .withColumn("percentage_of_orders", percent_of_total("total_orders"))
        .sortWithinPartitions(F.desc("total_orders"))
    )


def product_categories(star: OrderStar) -> DataFrame:
    """Return sales, review and product metrics by the category of each order's first product."""
    product_measures = alias_columns(
        orders="count(*)",
        units="sum(items_count)",
        revenue=sum_money("total_items_price"),
        points="sum(review_score)",
    )

    def order_weighted_mean(attribute: str) -> Column:
        non_null_orders = f"sum(orders) FILTER (WHERE {attribute} IS NOT NULL)"
        return safe_divide(f"sum(double({attribute}) * orders)", non_null_orders)

    return (
        aggregate_sales_by_member(star, "product", product_measures, "reviews")
        .groupBy(*alias_columns(category="product_category_name_english"))
        .agg(
            *alias_columns(
                unique_products="count(*)",
                total_orders="sum(orders)",
                total_units_sold="sum(units)",
                total_revenue=sum_money("revenue"),
                avg_revenue_per_order=safe_divide("sum(revenue)", "sum(orders)"),
                avg_review_score=safe_divide("sum(points)", "sum(orders)"),
                avg_product_weight=order_weighted_mean("product_weight_g"),
                avg_product_volume=order_weighted_mean("product_volume_cm3"),
            )
        )
        .sortWithinPartitions(F.desc("total_revenue"))
    )


def customer_recurrence(star: OrderStar) -> DataFrame:
    """Segment accounts by order count, with revenue and score. Accounts are weighted equally."""
    accounts = (
        star.facts("items", "reviews")
        .filter(IS_SALE)
        .groupBy("customer_key")
        .agg(
            *alias_columns(
                orders="count(*)",
                spent=sum_money("order_total_value"),
                order_value=mean("order_total_value"),
                score=mean("review_score"),
            )
        )
    )
    return (
        accounts.groupBy(
            *alias_columns(
                customer_segment=order_count_bucket("orders", RECURRENCE_SEGMENTS)
            )
        )
        .agg(
            *alias_columns(
                customer_count="count(*)",
                total_revenue=sum_money("spent"),
                avg_customer_value=mean("spent"),
                avg_order_value="avg(order_value)",
                avg_review_score="avg(score)",
            )
        )
        .sortWithinPartitions("customer_segment")
    )


def executive_dashboard(star: OrderStar) -> DataFrame:
    """Compute six dashboard KPIs in one pass over the fact table and format them as strings."""
    on_time = f"count_if({IS_DELIVERED} AND NOT is_delayed)"
    delivered = f"count_if({IS_DELIVERED})"
    kpis = (
        star.facts("items", "reviews")
        .filter(IS_SALE)
        .agg(
            *order_and_customer_counts(),
            *alias_columns(
                revenue=sum_money("order_total_value"),
                order_value=rounded_mean("order_total_value"),
                score=rounded_mean("review_score", SCORE_TYPE),
                on_time=rounded_divide_sql(f"1000 * {on_time}", delivered) + " * 0.1",
            ),
        )
    )

    def to_string(col_name: str) -> Column:
        return F.expr(f"string({col_name})")

    def format_currency(amount: Column) -> Column:
        return F.concat(F.lit(CURRENCY_PREFIX), strip_leading_zero(amount))

    metrics = [
        ("Total Orders", to_string("total_orders"), "count"),
        ("Total Revenue", format_currency(F.format_number("revenue", 2)), "currency"),
        ("Average Order Value", format_currency(to_string("order_value")), "currency"),
        ("Unique Customers", to_string("unique_customers"), "count"),
        ("Average Review Score", strip_leading_zero(to_string("score")), "rating"),
        (
            "On-Time Delivery Rate",
            F.concat(to_string("on_time"), F.lit("%")),
            "percentage",
        ),
    ]
    rows = F.array(
        *(F.array(F.lit(name), value, F.lit(kind)) for name, value, kind in metrics)
    )
    return kpis.select(F.explode(rows).alias("metric")).select(
        *alias_columns(
            metric_name="metric[0]", metric_value="metric[1]", metric_type="metric[2]"
        )
    )


def aggregate_sales_by_member(
    star: OrderStar, kind: str, measures: list[Column], *parts: str
) -> DataFrame:
    """Aggregate sales by product or seller key, then inner join the matching dimension."""
    sales = (
        star.facts("items", *parts)
        .filter(IS_SALE)
        .groupBy(f"{kind}_key")
        .agg(*measures)
    )
    return star.members(kind).join(sales, f"{kind}_key")
