"""Tests for subsequent batch loads, checked against hand-computed values and a full rebuild."""

from datetime import datetime
from pathlib import Path

import pytest

from feira.jobs import item_merge
from feira.jobs.daily_load import daily_incremental_load
from feira.jobs.fact_merge import fct_orders_incremental_merge
from feira.jobs.history import update_history
from feira.jobs.item_star import build_item_star
from feira.jobs.months import partition_facts_by_month
from feira.jobs.new_exports import load_new_exports
from feira.jobs.versioned_star import item_star_with_history
from feira.plans.calendars import Period
from feira.plans.history import SCD2_SPECS
from feira.plans.source_views import SOURCE_VIEWS
from feira.plans.stars import VERSIONED_FACT
from feira.quality.references import fact_foreign_key_audit
from feira.reports.sales import sales_by_year_month
from feira.reports.sellers import v_seller_performance
from feira.sources.tables import DataFolder
from feira.sources.warehouse import TableFolder
from feira.specification import build_specification_sql
from tests.comparing import assert_same_rows, collect_by_key, run_sql
from tests.shops import (
    make_dimension_change,
    customer,
    deliver,
    make_order_item,
    make_etl_log_entry,
    make_order,
    make_payment,
    make_product,
    make_seller,
    update,
)

FIRST, SECOND, THIRD = (datetime(2019, month, 1) for month in (1, 2, 3))
DIMENSION_ROWS = {
    "customers": [customer()],
    "products": [make_product()],
    "sellers": [make_seller()],
}


def get_expected_rebuild(table: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Return columns and rows rebuilt from the latest order states, minus a fact's surrogate key."""
    orders_sql = "SELECT 1 AS line_no, COLUMNS(* EXCLUDE (update_id, changed_at))::VARCHAR FROM states"
    columns, rows = run_sql(
        f"WITH states AS MATERIALIZED ({build_specification_sql('latest_order_states')})"
        f" FROM (WITH raw_orders AS ({orders_sql}) FROM ({build_specification_sql(table)}))",
        data_dir,
    )
    start_index = int(table.startswith("fct_"))
    return columns[start_index:], [row[start_index:] for row in rows]


def assert_matches_rebuild(
    star: TableFolder, tables: tuple[str, ...], data_dir: str
) -> None:
    for table in tables:
        columns, rows = get_expected_rebuild(table, data_dir)
        assert_same_rows(star[table].select(*columns).collect(), rows)


def stop(*_):
    raise RuntimeError("made-up stop")


def test_item_merge_retry_leaves_no_stale_summaries(
    strained, odd_shop, target, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(item_merge, "_refresh_customers", stop)
        item_merge.item_fact_incremental_merge(strained, odd_shop, target, FIRST)
    items_df = item_merge.item_fact_incremental_merge(
        strained, odd_shop, target, SECOND
    )

    star = TableFolder(strained, target)
    assert_matches_rebuild(
        star, ("fct_order_items", *item_merge.SUMMARY_BUILDERS), odd_shop
    )
    assert star["fct_order_items"].filter(f"updated_at > '{FIRST}'").isEmpty()
    month_window = "OVER (PARTITION BY product_key, purchase_date_key DIV 100)"
    customer_window = "OVER (PARTITION BY customer_key)"
    totals_match_df = items_df.selectExpr(
        f"month_quantity = count(*) {month_window} AND month_revenue = sum(price) {month_window}"
        f" AND customer_orders = size(collect_set(order_id) {customer_window})"
        f" AND customer_spent = sum(total_order_value) {customer_window}"
    )
    assert totals_match_df.distinct().collect() == [(True,)]


def test_pending_records_load_when_dimension_member_arrives(
    spark, tmp_path, target, caplog
):
    orders = [
        make_order("o1", "c2", bought="2017-02-01 00:00:00"),
        make_order("o2"),
        make_order("o3"),
        make_order("o4"),
    ]
    items = [
        make_order_item("o1"),
        make_order_item("o2", seller_id="s2"),
        make_order_item("o3"),
        make_order_item("o4"),
    ]
    first_batch = deliver(
        tmp_path / "first", orders=orders, order_items=items, **DIMENSION_ROWS
    )
    second_batch = deliver(
        tmp_path / "second",
        customers=[customer("c1", state="BA", line_no=8), customer("c2", line_no=9)],
        sellers=[make_seller("s2", line_no=9)],
        orders=[
            make_order("o4", status="canceled", line_no=8),
            make_order("o5", "nobody", line_no=9),
        ],
        order_payments=[make_payment("o3")],
    )
    load_new_exports(spark, first_batch, target, FIRST)
    caplog.clear()
    columns = (
        "order_id",
        "order_key",
        "customer_key",
        "seller_key",
        "item_rows",
        "action",
    )
    loaded = collect_by_key(
        load_new_exports(spark, second_batch, target, SECOND), *columns
    )
    assert loaded == {
        "o1": (4, 2, 1, 1, "inserted"),
        "o2": (1, 1, 2, 1, "updated"),
        "o3": (2, 1, 1, 1, "updated"),
        "o4": (3, 1, 1, 1, "unchanged"),
    }
    assert "Dropped 1 orders" in caplog.text

    reloaded = collect_by_key(
        load_new_exports(spark, second_batch, target, THIRD), *columns
    )
    assert reloaded == {
        order_id: (*row[:-1], "unchanged") for order_id, row in loaded.items()
    }
    assert [spark.table(view).count() for view in SOURCE_VIEWS] == [4, 4]
    with pytest.raises(Exception, match="already been staged with another id"):
        load_new_exports(
            spark, deliver(tmp_path / "third", sellers=[make_seller("s3")]), target
        )


@pytest.mark.parametrize(
    "kind, order_of_arrival", [("customer", 1), ("product", -1), ("seller", -1)]
)
def test_separate_batches_produce_same_history_as_single_feed(
    spark, tmp_path, kind, order_of_arrival
):
    scd2_spec = SCD2_SPECS[kind]
    natural_key = f"{kind[0]}1"
    star = TableFolder(spark, str(tmp_path / "target"))
    keys = {}
    for year, state in [(2017, "BA"), (2018, "MG")][::order_of_arrival]:
        change = make_dimension_change(
            year, f"{year}-01-01", kind, natural_key, state=state, product_weight_g=year
        )
        exports = DIMENSION_ROWS if year == 2017 else {}
        data_dir = deliver(tmp_path / str(year), dimension_changes=[change], **exports)
        update_history(scd2_spec, DataFolder(spark, data_dir), star, FIRST)
        previous_keys = keys
        keys = collect_by_key(star[scd2_spec.table], "valid_from", scd2_spec.key)
    validity_df = star[scd2_spec.table].selectExpr(
        "year(valid_from)", "year(valid_to)", "is_current"
    )
    assert sorted(validity_df.collect()) == [
        (2016, 2017, False),
        (2017, 2018, False),
        (2018, 9999, True),
    ]
    assert previous_keys.items() <= keys.items() and len(set(keys.values())) == 3


def test_stale_update_in_later_batch_is_ignored(spark, tmp_path, target):
    for status, changed_at in (("delivered", "2018-02-01"), ("shipped", "2018-01-01")):
        change_feed = [update(len(status), changed_at, status=status)]
        data_dir = deliver(
            tmp_path / status,
            orders=[make_order(status="created")],
            order_updates=change_feed,
            **DIMENSION_ROWS,
        )
        (merged_row,) = fct_orders_incremental_merge(spark, data_dir, target).collect()
        assert merged_row.order_status == "delivered"


def test_late_arriving_change_rekeys_only_affected_fact_row(spark, shop, target):
    orders = [
        make_order("o1", bought="2015-12-31 00:00:00"),
        make_order("o2", bought="2018-01-01 00:00:00"),
    ]
    data_dir = shop(
        orders=orders,
        order_items=[make_order_item("o1"), make_order_item("o2", price="30")],
        **DIMENSION_ROWS,
    )
    item_star_with_history(spark, data_dir, target, FIRST)
    shop(
        dimension_changes=[
            make_dimension_change(1, "2018-01-01", "seller", "s1", state="BA")
        ]
    )
    items_df = item_star_with_history(spark, data_dir, target, SECOND)

    seller_by_order = collect_by_key(
        items_df, "order_id", "seller_state", "seller_is_current"
    )
    assert seller_by_order == {"o1": ("RJ", False), "o2": ("BA", True)}
    updated_at_by_key = collect_by_key(
        TableFolder(spark, target)[VERSIONED_FACT], "order_fact_key", "updated_at"
    )
    assert updated_at_by_key == {1: FIRST, 2: SECOND}
    revenue = collect_by_key(
        v_seller_performance(spark, target), "seller_state", "total_revenue"
    )
    assert revenue == {"RJ": 12, "BA": 32}


def test_month_partition_pruning_and_single_partition_reload(spark, tmp_path, target):
    days = ("03-10", "04-11", "04-12", "05-13")
    orders = [make_order(f"o{day}", bought=f"2017-{day} 00:00:00") for day in days]

    def write_batch(price: str, count: int) -> str:
        items = [make_order_item(row["order_id"], price=price) for row in orders]
        return deliver(
            tmp_path / price,
            orders=orders[:count] + orders[3:],
            order_items=items,
            **DIMENSION_ROWS,
        )

    partition_facts_by_month(spark, write_batch("10", 3), target, database="monthly")
    assert (
        spark.table("monthly.fct_order_items").filter("purchase_month = 201704").count()
        == 2
    )
    april_df = sales_by_year_month(
        spark, target, Period.parse("2017-04-12..2017-04-30")
    )
    assert april_df.select("month", "num_orders").collect() == [(4, 1)]
    assert (
        "PartitionFilters: [isnotnull(purchase_month"
        in april_df._jdf.queryExecution().toString()
    )

    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(target).glob("*/*/purchase_month=*/*")
    }
    monthly_df = partition_facts_by_month(
        spark, write_batch("50", 2), target, month=201704
    )
    for fact_table in ("fct_orders", "fct_order_items"):
        revenue = collect_by_key(
            monthly_df.filter(f"table_name = '{fact_table}'"), "month", "revenue"
        )
        assert revenue == {3: 12, 4: 52, 5: 12}
    assert original_mtimes == {
        path: path.stat().st_mtime_ns
        for path in Path(target).glob("*/*/purchase_month=*/*")
    }
