"""Ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from feira.plans.source_views import SOURCE_VIEWS
from feira.sources.tables import DataFolder, query_tables


def run_query(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query over the tables and views of a folder, without a catalog."""
    folder = DataFolder(spark, data_dir)
    tables = {name: folder[name] for name in folder.names()}
    for name, view in SOURCE_VIEWS.items():
        if name in query.lower() and all(table in tables for table in view.reads):
            tables[name] = view.rows(folder)
    return query_tables(spark, query, tables)
