"""Optimizer statistics for warehouse tables, computed by Spark and stored in its catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from feira.concurrency import map_parallel, run_parallel
from feira.functions.numbers import to_money_or_zero
from feira.functions.orders import IS_DELIVERED
from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.daily_load import daily_incremental_load
from feira.jobs.fact_merge import merge_order_updates, initialize_order_star
from feira.plans.order_fact import ORDER_FACT_COLUMNS, fct_orders
from feira.reporting import create_report_df
from feira.sources.schemas import CONTROL_TABLES
from feira.sources.tables import DataFolder
from feira.sources.warehouse import TableFolder, Warehouse

PUBLISH_REPORT_SCHEMA = (
    "table_name string, row_count bigint, statistics_rows bigint, delivered_orders bigint,"
    " revenue decimal(18,2), size_bytes bigint, size_rank int"
)
COLUMN_STATS_SCHEMA = (
    "column_name string, row_count bigint, null_count bigint, min_value double, max_value double,"
    " distinct_estimate bigint"
)


def publish_warehouse(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register a folder's tables in the catalog, refresh statistics and list them largest first.

    Run this after incremental loads to compact their upserts, or to populate a new catalog. Control
    tables are published but omitted from the report. If ``data_dir`` is a raw delivery, this
    publishes a trial warehouse built from its order star schema and order updates.
    """
    tables = DataFolder(spark, data_dir)
    is_trial = tables.is_delivery()
    warehouse = (
        _build_trial_warehouse(tables)
        if is_trial
        else Warehouse(spark, data_dir, database)
    )

    def publish_table(table: str) -> tuple:
        warehouse.publish(table)
        warehouse.analyze(table)
        df = spark.table(warehouse.sql_name(table))
        has_status = table in ("orders", "fct_orders")
        has_revenue = table == "fct_orders"
        row_count, delivered_count, revenue = df.agg(
            F.count("*"),
            F.expr(f"count_if({IS_DELIVERED})" if has_status else "NULL"),
            to_money_or_zero("sum(order_total_value)") if has_revenue else F.lit(None),
        ).first()
        size_bytes = warehouse.table(table).size_in_bytes()
        return (
            table,
            row_count,
            warehouse.analyzed_rows(table),
            delivered_count,
            revenue,
            size_bytes,
        )

    table_stats = map_parallel(spark, warehouse.names(), publish_table)
    report_rows = [
        row for table, row in table_stats.items() if table not in CONTROL_TABLES
    ]
    ranked_rows = enumerate(
        sorted(report_rows, key=lambda row: (-row[-1], row[0])), start=1
    )
    return create_report_df(
        spark, [(*row, rank) for rank, row in ranked_rows], PUBLISH_REPORT_SCHEMA
    )


def _build_trial_warehouse(delivery: DataFolder) -> Warehouse:
    warehouse = Warehouse(delivery.spark)

    def load_star() -> None:
        initialize_order_star(delivery, warehouse, DEFAULT_RUN_TIME)
        merge_order_updates(delivery, warehouse, DEFAULT_RUN_TIME)

    load_orders = partial(
        daily_incremental_load, warehouse.spark, delivery.root, warehouse.root
    )
    run_parallel(warehouse.spark, {"star": load_star, "orders": load_orders})
    return warehouse


def fact_column_statistics(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Refresh and return each fact column's null count, min, max and approximate distinct count.

    If ``data_dir`` is a warehouse, the statistics are persisted on its fact table. If it contains
    source tables, the fact table is first built in a scratch warehouse.
    """
    if "fct_orders" in TableFolder(spark, data_dir):
        warehouse = Warehouse(spark, data_dir, database)
        warehouse.publish("fct_orders")
    else:
        warehouse = Warehouse(spark)
        warehouse.replace("fct_orders", fct_orders(spark, data_dir))
    warehouse.analyze("fct_orders")

    fact_df = warehouse["fct_orders"].select("order_key", *ORDER_FACT_COLUMNS)
    row_count = fact_df.count()

    def describe_column(field: StructField) -> tuple:
        stats = warehouse.column_statistics("fct_orders", field.name)
        has_range = isinstance(field.dataType, NumericType) and stats["min"] != "NULL"
        min_max = (
            (float(stats["min"]), float(stats["max"])) if has_range else (None, None)
        )
        null_count = int(stats["num_nulls"])
        distinct_count = int(stats["distinct_count"])
        return field.name, row_count, null_count, *min_max, distinct_count

    return create_report_df(
        spark, [describe_column(field) for field in fact_df.schema], COLUMN_STATS_SCHEMA
    )
