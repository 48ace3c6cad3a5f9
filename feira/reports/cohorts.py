"""Cohort, retention and churn analysis of unique customers (persons, not accounts).

Purchases are first aggregated to one row per customer and month. A per-customer window partition is
therefore bounded by the number of months, regardless of purchase volume, and unpartitioned windows
only run over the final monthly totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import sum_money, safe_divide, rounded_mean
from feira.functions.orders import IS_SALE
from feira.functions.times import to_month_index, month_index_to_date
from feira.operators.series import fill_gaps
from feira.plans.calendars import ALL_TIME, Period
from feira.plans.stars import item_star, open_order_star
from feira.reports.customers import PERSON_ID

# A customer stays in the customer base for the month of a purchase and the following five months.
CHURN_WINDOW_MONTHS = 6

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14


def cohort_revenue(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return cohort size and lifetime revenue by the published rule: minimum year, minimum month.

    The two minimums are computed independently, so purchases in November 2016 and February 2017
    give the cohort February 2016. :func:`first_purchase_cohorts` uses the actual first month.
    """
    return _aggregate_cohorts(
        spark, data_dir, period, month="min(month(purchase_date))"
    )


def first_purchase_cohorts(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return cohort size and lifetime revenue, grouping customers by first purchase month."""
    return _aggregate_cohorts(
        spark, data_dir, period, month="month(min(purchase_date))"
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return monthly retention and cumulative lifetime value for each first-purchase cohort."""
    return (
        item_star(spark, data_dir, period)
        .facts("customer")
        .groupBy(PERSON_ID, *alias_columns(month=to_month_index("purchase_date")))
        .agg(*alias_columns(revenue=sum_money("total_order_value")))
        .withColumn("cohort", F.expr(f"min(month) OVER (PARTITION BY {PERSON_ID})"))
        .groupBy("cohort", "month")
        .agg(*alias_columns(active_customers="count(*)", revenue=sum_money("revenue")))
        .withColumn("last_month", F.expr("max(month) OVER ()"))
        .transform(fill_gaps, step="month", end="last_month", within=["cohort"])
        .selectExpr(
            "*",
            "first(active_customers) OVER (PARTITION BY cohort ORDER BY month) AS cohort_size",
            "sum(revenue) OVER (PARTITION BY cohort ORDER BY month) AS revenue_so_far",
        )
        .select(
            *alias_columns(
                cohort_start=month_index_to_date("cohort"),
                months_since="month - cohort",
            ),
            "cohort_size",
            "active_customers",
            "revenue",
            *alias_columns(
                retention_pct=safe_divide("100 * active_customers", "cohort_size"),
                lifetime_value=safe_divide("revenue_so_far", "cohort_size"),
            ),
        )
        .orderBy("cohort_start", "months_since")
    )


def monthly_customer_churn(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return new, reactivated and churned customers per month, with base size and churn rate.

    A customer churns in the sixth month without a purchase and is reactivated by the next purchase.
    """
    customer_window = f"OVER (PARTITION BY {PERSON_ID} ORDER BY month)"
    purchase_gaps = (
        _load_sales_with_month(spark, data_dir, period)
        .select(PERSON_ID, "month")
        .distinct()
        .selectExpr(
            "month",
            f"month - lag(month) {customer_window} AS since_last",
            f"lead(month) {customer_window} - month AS until_next",
        )
    )
    monthly_counts = purchase_gaps.groupBy("month").agg(
        *alias_columns(
            buyers="count(*)",
            new_customers="count_if(since_last IS NULL)",
            reactivated=f"count_if(since_last > {CHURN_WINDOW_MONTHS})",
            leaving=f"count_if(until_next IS NULL OR until_next > {CHURN_WINDOW_MONTHS})",
        )
    )
    month_window = "OVER (ORDER BY month)"
    return (
        monthly_counts.withColumn("last_month", F.expr("max(month) OVER ()"))
        .transform(fill_gaps, step="month", end="last_month")
        .withColumn(
            "churned", F.expr(f"lag(leaving, {CHURN_WINDOW_MONTHS}, 0) {month_window}")
        )
        .withColumn(
            "base_size",
            F.expr(f"sum(new_customers + reactivated - churned) {month_window}"),
        )
        .withColumn(
            "churn_rate", safe_divide("churned", f"lag(base_size) {month_window}")
        )
        .select(month_index_to_date("month").alias("month_start"), "*")
        .drop("month", "leaving")
        .orderBy("month_start")
    )


def approx_unique_customers(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return orders and approximate unique customers by month and region, with ``ALL`` subtotals.

    Each order is added to one HyperLogLog sketch. Subtotals merge those sketches, so a customer who
    bought in several months or regions is counted once, without shuffling customer ids.
    """
    month_label = F.date_format(month_index_to_date("month"), "yyyy-MM")
    return (
        _load_sales_with_month(spark, data_dir, period)
        .groupBy("month", "customer_region")
        .agg(
            *alias_columns(
                orders="count(*)", persons=f"hll_sketch_agg({PERSON_ID}, {SKETCH_BITS})"
            )
        )
        .withColumn("purchase_month", month_label)
        .cube("purchase_month", "customer_region")
        .agg(
            *alias_columns(
                total_orders="sum(orders)",
                unique_customers_estimate="hll_sketch_estimate(hll_union_agg(persons))",
            )
        )
        .fillna("ALL")
    )


def _load_sales_with_month(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    orders = open_order_star(spark, data_dir, period).facts("customer").filter(IS_SALE)
    return orders.withColumn("month", to_month_index("purchase_date"))


def _aggregate_cohorts(
    spark: SparkSession, data_dir: str, period: Period, month: str
) -> DataFrame:
    return (
        item_star(spark, data_dir, period)
        .facts("customer")
        .groupBy(PERSON_ID)
        .agg(
            *alias_columns(
                cohort_year="year(min(purchase_date))",
                cohort_month=month,
                spent=sum_money("total_order_value"),
            )
        )
        .groupBy("cohort_year", "cohort_month")
        .agg(
            *alias_columns(
                cohort_size="count(*)",
                total_revenue=sum_money("spent"),
                revenue_per_customer=rounded_mean("spent"),
            )
        )
        .orderBy("cohort_year", "cohort_month")
    )
