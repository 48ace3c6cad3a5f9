"""Tests that streaming output matches batch output regardless of micro-batching or restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feira.sources import files
from feira.sources.warehouse import TableFolder
from feira.streaming.daily_sales import stream_daily_sales
from feira.streaming.orders import stream_order_upserts, stream_orders_ingest
from tests.comparing import assert_matches_spec
from tests.odd_shop import make_edge_case_tables
from tests.shops import make_order_item, make_order


def run_and_fail_after_commit(
    monkeypatch, num_commits: int, stream, *args, **kwargs
) -> None:
    """Run a stream and inject a failure right after it commits `num_commits` writes."""
    create_marker = files.create_marker
    commit_counter = count(1)

    def commit_and_maybe_fail(spark, path: str) -> None:
        create_marker(spark, path)
        if next(commit_counter) == num_commits:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(files, "create_marker", commit_and_maybe_fail)
        stream(*args, **kwargs)


@pytest.mark.parametrize(
    "stream, streamed, result",
    [
        (stream_orders_ingest, ["orders"], "clean_orders"),
        (stream_order_upserts, ["order_updates"], "latest_order_states"),
        (stream_daily_sales, ["orders", "order_items"], "stream_daily_sales"),
    ],
)
def test_output_is_unaffected_by_batching_restarts_and_late_files(
    spark, shop, target, monkeypatch, stream, streamed, result
):
    tables = make_edge_case_tables(seed=4)
    data_dir = shop(parts=3, **tables | {name: tables[name][::2] for name in streamed})
    for _ in range(2):
        run_and_fail_after_commit(
            monkeypatch, 2, stream, spark, data_dir, target, files_per_batch=1
        )
    assert_matches_spec(
        stream(spark, data_dir, target, files_per_batch=1), result, data_dir
    )

    shop(**{name: tables[name][1::2] for name in streamed})
    run_and_fail_after_commit(monkeypatch, 1, stream, spark, data_dir, target)
    assert_matches_spec(stream(spark, data_dir, target), result, data_dir)


def test_late_records_with_lower_line_numbers_update_then_retract_order(
    spark, shop, target, monkeypatch
):
    def collect_daily_totals() -> list:
        daily_rows = stream_daily_sales(spark, data_dir, target).collect()
        return [(str(day), *totals) for day, *totals in daily_rows]

    data_dir = shop(order_items=[make_order_item(), make_order_item()])
    assert collect_daily_totals() == []
    shop(orders=[make_order(line_no=9)])
    assert collect_daily_totals() == [("2017-03-01", 1, 2, 24)]
    shop(orders=[make_order(bought="2016-12-24 10:00:00", line_no=5)])
    assert collect_daily_totals() == [("2016-12-24", 1, 2, 24)]
    shop(orders=[make_order(status="Canceled", line_no=1)])
    run_and_fail_after_commit(
        monkeypatch, 1, stream_daily_sales, spark, data_dir, target
    )
    assert collect_daily_totals() == []


def test_file_with_old_modification_time_is_ingested(spark, shop, target):
    data_dir = shop(orders=[make_order("o1")])
    stream_orders_ingest(spark, data_dir, target)
    ingested_files = set(Path(data_dir).glob("raw_orders.parquet/*"))
    shop(orders=[make_order("o2", line_no=2)])
    (backdated_file,) = (
        set(Path(data_dir).glob("raw_orders.parquet/*")) - ingested_files
    )
    os.utime(backdated_file, (10**9, 10**9))
    assert stream_orders_ingest(spark, data_dir, target).count() == 2


def test_stream_with_trigger_interval_ingests_files_until_stopped(spark, shop, target):
    def await_orders(min_count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            TableFolder(spark, target).get("landed_orders", "order_id string").count()
            < min_count
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    data_dir = shop(orders=[make_order("o1")])
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_orders_ingest, spark, data_dir, target, every="1 second"
        )
        try:
            await_orders(1)
            shop(orders=[make_order("o2", line_no=2)])
            await_orders(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert stream_future.result().count() == 2


def test_resuming_existing_totals_without_checkpoint_raises(
    spark, shop, target, tmp_path
):
    data_dir = shop(orders=[make_order()], order_items=[make_order_item()])
    stream_daily_sales(spark, data_dir, target)
    target_copy = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("_progress")
    )
    with pytest.raises(FileNotFoundError, match="no record of the files"):
        stream_daily_sales(spark, data_dir, str(target_copy))
