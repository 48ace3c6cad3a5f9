"""Verification reports for the output of each pipeline phase.

Each report takes its phase's output folder. Given a delivery of raw tables instead, it performs a
trial run of the phases and verifies that output. Findings are logged and the main one is returned.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.load import build_and_load
from feira.jobs.stage import source_tables, stage_all
from feira.jobs.transform import transform
from feira.plans.order_fact import ORDER_STAR
from feira.plans.stars import order_star_in
from feira.quality.inventory import (
    INVENTORY_SCHEMA,
    collect_inventory,
    list_tables_by_size,
)
from feira.quality.profiles import profile_order_fact
from feira.quality.references import audit_stored_fact
from feira.reporting import log_findings, log_samples, create_report_df
from feira.reports import overview
from feira.sources.lake import Lake
from feira.sources.tables import DataFolder, require_tables
from feira.sources.warehouse import TableFolder, Warehouse

log = logging.getLogger(__name__)

SAMPLE_ROWS = 3


def verify_staging_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, columns and size of each table in the lake, plus a ``TOTAL`` row."""
    tables = DataFolder(spark, data_dir)
    if tables.is_delivery():
        trial_lake = Lake(spark)
        stage_all(source_tables(tables, DEFAULT_RUN_TIME), trial_lake)
        data_dir = trial_lake.root

    lake = Lake(spark, data_dir)
    inventory = collect_inventory(lake, lake.names())
    if not inventory:
        log.warning("The staging folder %s is missing or empty.", data_dir)
    log_samples(
        spark,
        {table.table_name: lake[table.table_name] for table in inventory},
        SAMPLE_ROWS,
    )
    total_rows = sum(table.row_count for table in inventory)
    total_mb = sum(table.size_mb for table in inventory)
    return create_report_df(
        spark,
        [*inventory, ("TOTAL", total_rows, None, None, float(total_mb))],
        INVENTORY_SCHEMA,
    )


def verify_transformed_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report star schema row counts, order statistics, and orders by status and payment type."""
    tables, star = DataFolder(spark, data_dir), Lake(spark, data_dir)
    if tables.is_delivery():
        star = Lake(spark)
        transform(tables, star)

    existing_tables = [table for table in ORDER_STAR if table in star]
    if missing_tables := [
        table for table in ORDER_STAR if table not in existing_tables
    ]:
        log.warning("The star in %s lacks %s.", star.root, ", ".join(missing_tables))
    log_samples(spark, {table: star[table] for table in existing_tables}, SAMPLE_ROWS)

    row_counts = {
        table.table_name: table.row_count
        for table in collect_inventory(star, existing_tables)
    }
    report_rows = [
        ("rows", table, float(count), None) for table, count in row_counts.items()
    ]
    report_df = create_report_df(
        spark, report_rows, "section string, label string, value double, pct double"
    )
    if "fct_orders" in missing_tables:
        return report_df
    return report_df.unionByName(
        profile_order_fact(star["fct_orders"], row_counts["fct_orders"])
    )


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log warehouse tables, distributions and foreign key checks, and return summary metrics."""
    tables = DataFolder(spark, data_dir)
    warehouse = TableFolder(spark, data_dir)
    if tables.is_delivery():
        warehouse = Warehouse(spark)
        build_and_load(tables, warehouse, DEFAULT_RUN_TIME)
    require_tables(warehouse, ORDER_STAR)

    star = order_star_in(warehouse)
    findings = {
        "Tables and views": list_tables_by_size(warehouse),
        "Order statuses": overview.compute_status_distribution(star),
        "Leading categories": overview.compute_top_categories(star),
        "Sales by region": overview.aggregate_sales_by_region(star),
        "Foreign keys": audit_stored_fact(warehouse, "fct_orders"),
    }
    log_findings(findings)
    return overview.compute_summary_metrics(star)
