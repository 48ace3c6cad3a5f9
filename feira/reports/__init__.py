"""Business reports that run on a folder containing a stored star schema or the source tables.

Reports on the order star exclude canceled and unavailable orders. Reports on the item star include
every status and average at item grain: ``avg_order_value`` is the mean item value, and
``delayed_orders`` counts items. This matches the metrics the warehouse has always published.
"""

from pyspark.sql import DataFrame


def register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register a report as a session-scoped temporary view and return it. Nothing is persisted."""
    df.createOrReplaceTempView(view_name)
    return df
