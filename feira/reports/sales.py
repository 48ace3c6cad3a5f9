"""Sales trends and business KPIs on the item star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns, times
from feira.functions.numbers import (
    SCORE_TYPE,
    to_hundredths_sql,
    to_money,
    sum_money,
    percent,
    safe_divide,
    rounded_ratio,
)
from feira.functions.orders import purchase_month
from feira.plans.calendars import ALL_TIME, Period
from feira.plans.stars import ItemStar, item_star
from feira.reports import register_temp_view


def aggregate_sales_by_period(star: ItemStar, period: list[Column]) -> DataFrame:
    """Aggregate orders and revenue by attributes of the purchase date.

    Each order has one purchase date, so daily distinct order counts are additive. Pre-aggregating
    by day computes the calendar attributes once per day instead of once per item.
    """
    daily_sales = (
        star.facts()
        .groupBy("purchase_date")
        .agg(
            *alias_columns(
                orders="count(DISTINCT order_id)",
                items="count(*)",
                price=sum_money("price"),
                freight=sum_money("freight_value"),
            )
        )
    )
    return daily_sales.groupBy(*period).agg(
        *alias_columns(
            num_orders="sum(orders)",
            total_revenue=sum_money("price + freight"),
            avg_order_value=safe_divide("sum(price + freight)", "sum(items)"),
            product_revenue=sum_money("price"),
            freight_revenue=sum_money("freight"),
        )
    )


def aggregate_sales_by_month(star: ItemStar) -> DataFrame:
    month_name = times.pad_name(times.month_name("month(purchase_date)"))
    sales = aggregate_sales_by_period(
        star, [*purchase_month(), *alias_columns(month_name=month_name)]
    )
    return sales.orderBy("year", "month")


def monthly_sales(star: ItemStar) -> DataFrame:
    """Return orders and revenue by purchase month, the item star's only materialized view."""
    return _drop_revenue_breakdown(aggregate_sales_by_month(star)).withColumnRenamed(
        "num_orders", "total_orders"
    )


def sales_by_year_month(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return orders and revenue by purchase month, with a product and freight breakdown."""
    return aggregate_sales_by_month(item_star(spark, data_dir, period))


def v_sales_trend(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return monthly sales with a quarter column, and register the ``v_sales_trend`` temp view."""
    trend = sales_by_year_month(spark, data_dir, period).selectExpr(
        "year",
        "quarter(make_date(year, month, 1)) AS quarter",
        "month",
        "month_name",
        "num_orders AS total_orders",
        "total_revenue",
        "avg_order_value",
        "product_revenue AS total_product_value",
        "freight_revenue AS total_freight_value",
    )
    return register_temp_view(trend, "v_sales_trend")


def sales_by_weekday(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return orders and revenue by purchase day of week, where Sunday is 0."""
    weekday_cols = alias_columns(
        day_name=times.pad_name(times.day_name("purchase_date")),
        day_of_week=times.weekday_from_sunday("purchase_date"),
    )
    sales = aggregate_sales_by_period(item_star(spark, data_dir, period), weekday_cols)
    return _drop_revenue_breakdown(sales).orderBy("day_of_week")


def sales_by_season(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return orders and revenue by Southern Hemisphere purchase season, combined across years."""
    sales = aggregate_sales_by_period(
        item_star(spark, data_dir, period),
        alias_columns(season=times.season("purchase_date")),
    )
    return _drop_revenue_breakdown(sales).orderBy(F.desc("total_revenue"))


def business_kpis(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return 14 KPIs from the item star in a single row. The four distinct counts are exact.

    Items are pre-aggregated per order in buckets of up to 256 item IDs. Each bucket's order,
    person, product and seller IDs are then exploded so that one aggregation counts all four.
    """
    measures = {
        "items": "1",
        "prices": to_hundredths_sql("price"),
        "freight": to_hundredths_sql("freight_value"),
        "points": "review_score",
        "rated": "int(review_score IS NOT NULL)",
        "days": "delivery_time_days",
        "delivered": "int(delivery_time_days IS NOT NULL)",
        "delayed": "int(is_delayed)",
        "cancelled": "int(is_cancelled)",
    }
    id_arrays = "array(array(order_id), array(customer_unique_id), products, sellers)"
    kpis = alias_columns(
        total_orders="count_if(kind = 0)",
        total_unique_customers="count_if(kind = 1 AND name IS NOT NULL)",
        total_products_sold="count_if(kind = 2)",
        total_sellers="count_if(kind = 3)",
        total_revenue=to_money("sum(prices + freight) * 0.01"),
        avg_order_value=rounded_ratio("sum(prices + freight) * 0.01", "sum(items)"),
        avg_product_price=rounded_ratio("sum(prices) * 0.01", "sum(items)"),
        avg_freight=rounded_ratio("sum(freight) * 0.01", "sum(items)"),
        avg_rating=rounded_ratio("sum(points)", "sum(rated)", SCORE_TYPE),
        avg_delivery_days=rounded_ratio("sum(days)", "sum(delivered)"),
        delayed_orders="coalesce(sum(delayed), 0)",
        pct_delayed=percent("sum(delayed)", "sum(items)"),
        cancelled_orders="coalesce(sum(cancelled), 0)",
        pct_cancelled=percent("sum(cancelled)", "sum(items)"),
    )
    return (
        item_star(spark, data_dir, period)
        .facts("customer", "product_id", "seller_id", "reviews")
        .groupBy("order_id", "customer_unique_id", F.shiftright("order_item_id", 8))
        .agg(
            *alias_columns(
                products="collect_set(product_id)", sellers="collect_set(seller_id)"
            ),
            *alias_columns(**{name: f"sum({expr})" for name, expr in measures.items()}),
        )
        .selectExpr(*measures, f"posexplode({id_arrays}) AS (kind, names)")
        .selectExpr(*measures, "kind", "explode(names) AS name")
        .groupBy("kind", "name")
        .agg(
            *alias_columns(
                **{name: f"sum({name}) FILTER (WHERE kind = 0)" for name in measures}
            )
        )
        .agg(*kpis)
    )


def _drop_revenue_breakdown(sales: DataFrame) -> DataFrame:
    return sales.drop("product_revenue", "freight_revenue")
