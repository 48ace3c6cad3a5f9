"""Build and write the item star schema: five dimensions, the item fact and two summary tables."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feira.concurrency import map_parallel, run_parallel
from feira.functions import alias_columns
from feira.functions.numbers import to_money, to_money_or_zero
from feira.jobs import DEFAULT_RUN_TIME, LoadError
from feira.jobs.cascade import truncate_facts_if_orphaned
from feira.operators.merge import AUDIT_COLUMNS, with_audit_timestamps
from feira.operators.stacking import union_with_labels
from feira.plans.calendars import (
    days,
    build_date_range,
    build_item_star_calendar,
    get_purchase_date_range,
)
from feira.plans.dimensions import (
    DIMENSION_TABLES,
    dimension,
    build_geolocation_dimension,
)
from feira.plans.history import mark_as_current
from feira.plans.item_fact import item_fact
from feira.plans.stars import item_star_in
from feira.plans.summaries import customer_summary, monthly_product_sales
from feira.quality.references import audit_stored_fact
from feira.sources.layout import MONTH
from feira.sources.schemas import EXPORTS
from feira.sources.scratch import temporary_copies
from feira.sources.tables import DataFolder, Tables, require_tables
from feira.sources.warehouse import TableFolder, Warehouse

# The calendar always covers this range, regardless of purchase dates.
DEFAULT_CALENDAR_RANGE = (date(2016, 1, 1), date(2020, 12, 31))

ITEM_DIMENSIONS = (*DIMENSION_TABLES.values(), "dim_geolocation", "dim_calendar")

SUMMARY_BUILDERS = {
    "fct_sales_monthly": monthly_product_sales,
    "fct_customer_summary": customer_summary,
}

# Revenue expression for each fact table. All three sum to the same total.
REVENUE_EXPRS = {
    "fct_order_items": "total_order_value",
    "fct_sales_monthly": "total_revenue + total_freight",
    "fct_customer_summary": "total_spent",
}


def fill_calendar(target: TableFolder, spans: DataFrame, run_time: datetime) -> None:
    """Insert missing calendar dates for the given ranges, leaving existing rows unchanged."""
    new_dates_df = days(spans).select("full_date").distinct()
    if "dim_calendar" in target:
        new_dates_df = new_dates_df.join(
            target["dim_calendar"], "full_date", "left_anti"
        )
    target.upsert(
        "dim_calendar",
        with_audit_timestamps(build_item_star_calendar(new_dates_df), run_time),
    )


def dim_calendar(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load and return the item star's calendar, covering 2016 to 2020 and all purchase dates."""
    target = TableFolder(spark, target_dir)
    fill_calendar(target, build_date_range(spark, *DEFAULT_CALENDAR_RANGE), run_time)
    fill_calendar(
        target, get_purchase_date_range(DataFolder(spark, data_dir)), run_time
    )
    return target["dim_calendar"].drop(*AUDIT_COLUMNS)


def get_calendar_ranges(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the date ranges that the calendar must cover."""
    return build_date_range(spark, *DEFAULT_CALENDAR_RANGE).union(
        get_purchase_date_range(tables)
    )


def build_item_fact_for_star(tables: Tables, star: Tables) -> DataFrame:
    """Build the item fact using the star's surrogate keys and add the month partition column."""
    dimension_keys = {
        entity: star[table].select(f"{entity}_id", f"{entity}_key")
        for entity, table in DIMENSION_TABLES.items()
    }
    return item_fact(tables, dimension_keys).selectExpr(
        "*", f"int(purchase_date_key DIV 100) AS {MONTH}"
    )


@temporary_copies()
def store_item_star(tables: Tables, warehouse: TableFolder, run_time: datetime) -> None:
    """Overwrite all eight tables, raising ``LoadError`` if the fact has orphaned foreign keys.

    Facts are truncated first and loaded last, so they never reference another load's dimensions.
    An order fact in the same directory is also truncated unless its dimension keys are unchanged.
    """
    spark = warehouse.spark

    def write_table(table: str, df: DataFrame) -> None:
        warehouse.replace(table, with_audit_timestamps(df, run_time))

    def write_dimension(table: str) -> None:
        if table in dimensions_by_table:
            write_table(table, mark_as_current(dimensions_by_table[table], run_time))
        elif table == "dim_geolocation":
            with temporary_copies():
                write_table(table, build_geolocation_dimension(tables))
        else:
            dates_df = (
                days(get_calendar_ranges(spark, tables)).select("full_date").distinct()
            )
            write_table(table, build_item_star_calendar(dates_df))

    require_tables(tables, EXPORTS)
    dimensions_by_entity = map_parallel(
        spark, DIMENSION_TABLES, partial(dimension, tables)
    )
    dimensions_by_table = {
        DIMENSION_TABLES[entity]: df for entity, df in dimensions_by_entity.items()
    }
    truncate_facts_if_orphaned(warehouse, dimensions_by_table, "fct_orders")
    for table in REVENUE_EXPRS:
        warehouse.truncate(table)
    map_parallel(spark, ITEM_DIMENSIONS, write_dimension)
    write_table("fct_order_items", build_item_fact_for_star(tables, warehouse))

    items_df = item_star_in(warehouse).facts()
    tasks = {
        table: partial(write_table, table, build_summary(items_df))
        for table, build_summary in SUMMARY_BUILDERS.items()
    }
    tasks["keys"] = (
        audit_stored_fact(warehouse, "fct_order_items").filter("orphans > 0").collect
    )
    orphan_counts = {
        check.check_name: check.orphans for check in run_parallel(spark, tasks)["keys"]
    }
    if orphan_counts:
        raise LoadError(
            f"The item fact has keys that its dimensions lack: {orphan_counts}."
        )


def build_item_star(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    database: str | None = None,
) -> DataFrame:
    """Build and write the item star, and report total rows, current rows and revenue per table."""
    warehouse = Warehouse(spark, target_dir, database)
    store_item_star(DataFolder(spark, data_dir), warehouse, run_time)

    def compute_totals(table: str) -> DataFrame:
        is_versioned = table in DIMENSION_TABLES.values()
        aggregations = alias_columns(
            row_count="count(*)",
            current_rows="count_if(is_current)" if is_versioned else "bigint(NULL)",
            revenue=(
                to_money_or_zero(f"sum({REVENUE_EXPRS[table]})")
                if table in REVENUE_EXPRS
                else to_money("NULL")
            ),
        )
        return warehouse[table].agg(*aggregations)

    table_names = (*ITEM_DIMENSIONS, *REVENUE_EXPRS)
    return union_with_labels(
        {table: compute_totals(table) for table in table_names}, "table_name"
    )
