"""Build a SparkSession tuned for these jobs. The library also works with any other session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration, read once at application startup.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates hundreds of classes, so the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults for runs launched without ``spark-submit``, which have no configuration of their own.
STANDALONE_SETTINGS = {"spark.driver.memory": "4g", "spark.ui.enabled": "false"}

# Applied only if not already set by the cluster, ``spark-submit`` or the caller.
QUERY_SETTINGS = {
    # Let AQE prefer a shuffled hash join to a sort-merge join when every partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    name: str = "feira", settings: Mapping[str, str] | None = None
) -> SparkSession:
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    defaults = (
        STARTUP_SETTINGS if is_spark_submit else STARTUP_SETTINGS | STANDALONE_SETTINGS
    )
    builder = SparkSession.builder.appName(name)
    spark = builder.config(map=defaults | dict(settings or {})).getOrCreate()
    query_settings = dict(QUERY_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # In local mode, the default of 200 shuffle partitions mostly adds file-open overhead.
        query_settings["spark.sql.shuffle.partitions"] = (
            4 * spark.sparkContext.defaultParallelism
        )
    for key, value in query_settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
