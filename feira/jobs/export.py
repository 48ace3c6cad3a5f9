"""CSV exports of the item star, for tools that cannot read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.plans.item_fact import fct_order_items
from feira.reports.customers import v_sales_by_state
from feira.sources import files, scratch
from feira.sources.csv_files import read_csv, write_csv, write_csv_file
from feira.sources.layout import MONTH
from feira.sources.tables import DataFolder

# One or two columns of each data type in the fact table, to verify the CSV round trip.
VERIFICATION_COLUMNS = (
    "order_id",
    "order_item_id",
    "purchase_date_key",
    "delivery_date_key",
    "price",
    "freight_value",
    "total_order_value",
    "review_score",
    "is_delayed",
    "is_cancelled",
)


def export_fact_csv(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Export the full item fact table to the CSV directory ``fct_order_items`` and read it back.

    Each task writes its own part file with a header. Any previous export is overwritten.
    """
    tables = DataFolder(spark, data_dir)
    fact_exists = "fct_order_items" in tables
    fact_df = (
        tables["fct_order_items"].drop(MONTH)
        if fact_exists
        else fct_order_items(spark, data_dir)
    )
    output_dir = _resolve_output_path(spark, target_dir, "fct_order_items")
    write_csv(fact_df, output_dir, replace=True)
    return read_csv(spark, output_dir, fact_df.schema, keep_empty_text=True).select(
        *VERIFICATION_COLUMNS
    )


def export_sales_by_state_csv(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the view ``v_sales_by_state`` to ``sales_by_state.csv``, and read it back.

    The file has one row per state, highest revenue first.
    """
    sales_df = v_sales_by_state(spark, data_dir)
    path = _resolve_output_path(spark, target_dir, "sales_by_state.csv")
    write_csv_file(
        sales_df, path, F.desc("total_revenue"), F.asc_nulls_last("customer_state")
    )
    return read_csv(spark, path, sales_df.schema, keep_empty_text=True)


def _resolve_output_path(spark: SparkSession, target_dir: str | None, name: str) -> str:
    return files.join(target_dir or scratch.new_folder(spark, "export"), name)
