"""Tests for incremental loads: late and duplicate events, stable keys, audit columns, restarts."""

from datetime import date, datetime

import pytest

from feira.jobs.daily_load import daily_incremental_load
from feira.jobs.fact_merge import fct_orders_incremental_merge
from feira.jobs.history import dim_customers_history
from feira.jobs.load_audit import rows_created_today
from feira.jobs.run_log import RunLog, latest_runs
from feira.jobs.statistics import publish_warehouse
from feira.plans.history import END_OF_TIME, HISTORY_START
from feira.sources.warehouse import TableFolder
from tests.comparing import assert_matches_spec, assert_same_rows, collect_by_key
from tests.odd_shop import make_edge_case_tables
from tests.shops import (
    parse_timestamp,
    make_dimension_change,
    customer,
    make_etl_log_entry,
    make_order,
    update,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2019, 6, day) for day in (3, 4, 5))


def stop(*_):
    raise KeyboardInterrupt


def test_run_log_records_running_then_final_status(spark, target):
    run_log = RunLog(TableFolder(spark, target))

    def run_job() -> int:
        assert collect_by_key(latest_runs(spark, target), "etl_id", "status") == {
            1: "RUNNING"
        }
        return 7

    run_log.run("daily_load", MONDAY, run_job)
    with pytest.raises(ZeroDivisionError):
        run_log.run("daily_load", TUESDAY, lambda: 1 // 0)
    with pytest.raises(KeyboardInterrupt):
        run_log.run("daily_load", WEDNESDAY, stop)

    logged_runs = collect_by_key(
        latest_runs(spark, target), "etl_id", "status", "records_processed"
    )
    assert logged_runs == {1: ("SUCCESS", 7), 2: ("FAILED", None), 3: ("RUNNING", None)}
    assert (run_log.last_success("daily_load"), run_log.last_success("full_load")) == (
        MONDAY,
        None,
    )


def test_daily_load_timestamps_only_changed_rows_and_recovers_from_interrupt(
    spark, shop, target, monkeypatch
):
    def run_load(run_time: datetime) -> dict:
        orders_df = daily_incremental_load(spark, data_dir, target, run_time)
        return collect_by_key(
            orders_df, "order_id", "order_status", "created_at", "updated_at", "action"
        )

    data_dir = shop(
        orders=[
            make_order("moves", status="created"),
            make_order("confirmed", status="shipped"),
        ],
        order_updates=[
            update(1, "2019-05-01", order_id="moves", status="approved"),
            update(2, "2019-06-02", order_id="moves", status="SHIPPED"),
            update(3, "2019-06-02", order_id="confirmed", status="Shipped"),
            update(4, "2019-06-02", order_id="new", status="created"),
        ],
        etl_control=[
            make_etl_log_entry(1, "2019-05-02"),
            make_etl_log_entry(2, "2019-06-02 12:00", "FAILED"),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RunLog, "finish", stop)
        run_load(MONDAY)
    assert run_load(MONDAY) == {
        "moves": ("shipped", HISTORY_START, MONDAY, "updated"),
        "confirmed": ("shipped", HISTORY_START, HISTORY_START, "unchanged"),
        "new": ("created", MONDAY, MONDAY, "inserted"),
    }

    shop(
        order_updates=[
            update(
                5,
                "2019-06-01",
                "2019-06-03 09:00",
                order_id="confirmed",
                status="canceled",
            ),
            update(6, "2019-06-02", "2019-06-03 09:00", order_id="new", status=None),
        ]
    )
    assert run_load(TUESDAY) == {
        "moves": ("shipped", HISTORY_START, MONDAY, "unchanged"),
        "confirmed": ("shipped", HISTORY_START, HISTORY_START, "unchanged"),
        "new": (None, MONDAY, TUESDAY, "updated"),
    }
    logged_runs = collect_by_key(
        latest_runs(spark, target, 3), "etl_id", "status", "records_processed"
    )
    assert logged_runs == {3: ("RUNNING", None), 4: ("SUCCESS", 0), 5: ("SUCCESS", 1)}


def test_merge_preserves_keys_extends_date_dimension_and_is_idempotent(
    spark, shop, target
):
    data_dir = shop(
        customers=[customer()],
        orders=[make_order("kept"), make_order("lost"), make_order("edited")],
    )
    fct_orders_incremental_merge(spark, data_dir, target, MONDAY)
    shop(
        order_updates=[
            update(1, "2019-06-03 09:00", order_id="kept"),
            update(2, "2019-06-03 09:00", order_id="lost", customer_id="stranger"),
            update(3, "2019-06-03 09:00", order_id="edited", status="canceled"),
            update(
                4, "2019-06-03 09:00", order_id="late b", bought="2017-03-02 08:00:00"
            ),
            update(
                5, "2019-06-03 09:00", order_id="late a", bought="2017-02-27 08:00:00"
            ),
        ]
    )
    for run_time, watermark in ((TUESDAY, MONDAY), (WEDNESDAY, None)):
        fct_orders_incremental_merge(spark, data_dir, target, run_time, watermark)
        star = TableFolder(spark, target)
        columns = ("order_key", "purchase_date_key", "created_at", "updated_at")
        assert collect_by_key(star["fct_orders"], "order_id", *columns) == {
            "kept": (1, 1, MONDAY, MONDAY),
            "edited": (3, 1, MONDAY, TUESDAY),
            "late a": (4, 2, TUESDAY, TUESDAY),
            "late b": (5, 4, TUESDAY, TUESDAY),
        }
        dates = [
            date(2017, 3, 1),
            date(2017, 2, 27),
            date(2017, 2, 28),
            date(2017, 3, 2),
        ]
        assert collect_by_key(star["dim_date"], "date_key", "full_date") == dict(
            enumerate(dates, start=1)
        )

    created_counts = rows_created_today(
        spark, target, TUESDAY.replace(hour=23)
    ).collect()
    assert created_counts == [
        ("dim_customers", 0),
        ("dim_products", 0),
        ("fct_orders", 2),
    ]
    published_counts = collect_by_key(
        publish_warehouse(spark, target, "merged"), "table_name", "row_count"
    )
    assert published_counts["fct_orders"] == 4
    assert_same_rows(
        spark.table("merged.fct_orders").collect(), star["fct_orders"].collect()
    )
    assert spark.table("merged.fct_orders").columns[:2] == ["order_key", "order_id"]


def test_late_arriving_change_rewrites_only_affected_scd2_versions(spark, shop, target):
    def make_address_change(
        change_id: int, changed_at: str, state: str, received: str | None = None
    ) -> dict:
        address = {"zip_code_prefix": "01310", "city": " Santos", "state": state}
        return make_dimension_change(
            change_id, changed_at, received=received, **address
        )

    def load_history(run_time: datetime, since: datetime | None = None) -> dict:
        dim_customers_history(spark, data_dir, target, run_time, since)
        history_df = TableFolder(spark, target)["dim_customers_history"]
        columns = (
            "customer_state",
            "valid_from",
            "valid_to",
            "created_at",
            "updated_at",
        )
        return collect_by_key(history_df, "customer_key", *columns)

    data_dir = shop(
        customers=[customer(state="SP")],
        dimension_changes=[
            make_address_change(1, "2017-01-01", "sp"),
            make_address_change(2, "2017-03-01", "RJ"),
            make_address_change(3, "2017-09-01", "BA"),
        ],
    )
    assert load_history(MONDAY) == {
        1: ("SP", HISTORY_START, parse_timestamp("2017-03-01"), MONDAY, MONDAY),
        2: (
            "RJ",
            parse_timestamp("2017-03-01"),
            parse_timestamp("2017-09-01"),
            MONDAY,
            MONDAY,
        ),
        3: ("BA", parse_timestamp("2017-09-01"), END_OF_TIME, MONDAY, MONDAY),
    }
    shop(
        dimension_changes=[
            make_address_change(4, "2017-06-01", "BA", received="2019-06-03 09:00")
        ]
    )
    expected = {
        1: ("SP", HISTORY_START, parse_timestamp("2017-03-01"), MONDAY, MONDAY),
        2: (
            "RJ",
            parse_timestamp("2017-03-01"),
            parse_timestamp("2017-06-01"),
            MONDAY,
            TUESDAY,
        ),
        4: ("BA", parse_timestamp("2017-06-01"), END_OF_TIME, TUESDAY, TUESDAY),
    }
    assert load_history(TUESDAY, since=MONDAY) == expected
    assert load_history(WEDNESDAY) == expected


def test_incremental_history_matches_full_load(strained, shop, target):
    tables = make_edge_case_tables(seed=3)
    watermark = datetime(2018, 1, 1)
    change_feed = tables.pop("dimension_changes")
    data_dir = shop(
        **tables,
        dimension_changes=[
            row for row in change_feed if row["received_at"] <= watermark
        ]
    )
    initial_rows = dim_customers_history(strained, data_dir, target, MONDAY).collect()
    shop(
        dimension_changes=[row for row in change_feed if row["received_at"] > watermark]
    )
    merged_df = dim_customers_history(
        strained, data_dir, target, TUESDAY, since=watermark
    )

    assert_matches_spec(
        merged_df.drop("customer_key"), "dim_customers_history", data_dir
    )
    versions_by_key = collect_by_key(
        merged_df, "customer_key", "customer_id", "valid_from"
    )
    for row in initial_rows:
        version = (row.customer_id, row.valid_from)
        assert versions_by_key.get(row.customer_key) == (
            version if version in versions_by_key.values() else None
        )
