"""ETL control table that records the start time, end time and status of each load."""

import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions.times import elapsed_minutes, timestamp
from feira.operators.merge import key_after
from feira.reporting import create_report_df
from feira.sources.schemas import FEEDS
from feira.sources.tables import DataFolder, Tables
from feira.sources.warehouse import TableFolder

CONTROL_TABLE = "etl_control"
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


class RunLog:
    """A target folder's control table. A new table is seeded from ``earlier`` when available."""

    def __init__(self, target: TableFolder, earlier: Tables | None = None):
        self.target = target
        if CONTROL_TABLE not in target:
            has_history = earlier is not None and CONTROL_TABLE in earlier
            target.replace(
                CONTROL_TABLE, earlier[CONTROL_TABLE] if has_history else self._rows()
            )

    def start(self, name: str, start_time: datetime) -> int:
        """Record a new run as ``RUNNING`` and return its ID."""
        runs = self.target[CONTROL_TABLE]
        run_id = key_after(runs, "etl_id")
        new_run = self._rows((run_id, name, start_time, None, RUNNING, None, None))
        self.target.replace(CONTROL_TABLE, runs.unionByName(new_run).hint("rebalance"))
        return run_id

    def finish(self, run_id: int, end_time: datetime, record_count: int) -> None:
        self._end(
            run_id,
            end_time,
            status=F.lit(SUCCESS),
            records_processed=F.lit(record_count),
        )

    def fail(self, run_id: int, end_time: datetime, message: str) -> None:
        self._end(run_id, end_time, status=F.lit(FAILED), error_message=F.lit(message))

    def run(self, name: str, start_time: datetime, job: Callable[[], int]) -> None:
        """Run and log ``job``, which returns its record count. A killed run stays ``RUNNING``."""
        run_id = self.start(name, start_time)
        timer_start = time.monotonic()

        def now() -> datetime:
            return start_time + timedelta(seconds=time.monotonic() - timer_start)

        try:
            record_count = job()
        except Exception as error:
            self.fail(run_id, now(), str(error))
            raise
        self.finish(run_id, now(), record_count)

    def last_success(self, name: str) -> datetime | None:
        """Return the start time of the latest successful run with this name, if any."""
        successful_runs = self.target[CONTROL_TABLE].filter(F.col("status") == SUCCESS)
        return (
            successful_runs.filter(F.col("etl_name") == name)
            .agg(F.max("start_time"))
            .first()[0]
        )

    def _end(self, run_id: int, end_time: datetime, **updates: Column) -> None:
        is_this_run = F.col("etl_id") == run_id
        updated_columns = {
            name: F.when(is_this_run, value).otherwise(F.col(name))
            for name, value in {"end_time": timestamp(end_time), **updates}.items()
        }
        self.target.replace(
            CONTROL_TABLE, self.target[CONTROL_TABLE].withColumns(updated_columns)
        )

    def _rows(self, *rows: tuple) -> DataFrame:
        return create_report_df(self.target.spark, rows, FEEDS[CONTROL_TABLE])


def latest_runs(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest runs in a folder's control table, with their duration in minutes."""
    return (
        DataFolder(spark, data_dir)[CONTROL_TABLE]
        .orderBy(F.desc("etl_id"))
        .limit(count)
        .select(
            "etl_id",
            "etl_name",
            "start_time",
            "end_time",
            elapsed_minutes("start_time", "end_time").alias("duration_minutes"),
            "status",
            "records_processed",
        )
    )
