"""Tests for the stored order item star schema, its calendar dimension and its CSV exports."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feira.jobs import DEFAULT_RUN_TIME, LoadError, item_star
from feira.jobs.export import export_fact_csv, export_sales_by_state_csv
from feira.plans.calendars import build_date_range
from feira.plans.history import END_OF_TIME, VALIDITY_COLUMNS
from feira.plans.item_fact import ITEM_FACT_COLUMNS, item_fact
from feira.plans.stars import item_star_in
from feira.quality.source_checks import duplicate_natural_keys
from feira.sources.layout import MONTH
from feira.sources.warehouse import TableFolder
from tests.comparing import assert_matches_spec, collect_by_key, get_expected_rows
from tests.shops import make_order


@pytest.fixture(scope="module")
def built(spark, small_shop, tmp_path_factory):
    star = TableFolder(spark, str(tmp_path_factory.mktemp("item_star")))
    item_star.build_item_star(spark, small_shop, star.root, datetime(2019, 1, 1))
    report_df = item_star.build_item_star(spark, small_shop, star.root)
    return star, collect_by_key(report_df, *report_df.columns)


def test_rebuild_overwrites_all_eight_tables(built, small_shop):
    star, report = built
    revenue = sum(
        row[2] for row in get_expected_rows("item_payment_allocation", small_shop)
    )
    assert len(report) == 8
    for table, metrics in report.items():
        row_count = len(get_expected_rows(table, small_shop))
        stored_df = star[table]
        current_count = row_count if "is_current" in stored_df.columns else None
        assert metrics == (
            row_count,
            current_count,
            revenue if "fct" in table else None,
        )
        extra_columns = (
            "geolocation_key",
            "created_at",
            "updated_at",
            *VALIDITY_COLUMNS,
        )
        assert_matches_spec(stored_df.drop(*extra_columns, MONTH), table, small_shop)
        assert stored_df.first().created_at == DEFAULT_RUN_TIME
    assert star["dim_sellers"].select(*VALIDITY_COLUMNS).first() == (
        DEFAULT_RUN_TIME,
        END_OF_TIME,
        True,
    )


def test_build_fails_on_orphaned_foreign_key(spark, small_shop, monkeypatch):
    def build_fact_with_orphans(*inputs):
        return item_fact(*inputs).withColumn("seller_key", -F.col("seller_key"))

    monkeypatch.setattr(item_star, "item_fact", build_fact_with_orphans)
    with pytest.raises(LoadError, match="dimensions lack"):
        item_star.build_item_star(spark, small_shop)


def test_reports_exclude_items_with_expired_dimension_versions(built):
    tables = {name: built[0][name] for name in built[1]}
    tables["dim_sellers"] = tables["dim_sellers"].withColumn(
        "is_current", F.expr("seller_key > 5")
    )
    reported_count = item_star_in(tables).facts("seller").count()
    assert (
        0 < reported_count == tables["fct_order_items"].filter("seller_key > 5").count()
    )
    assert reported_count < tables["fct_order_items"].count()


def test_detects_duplicate_natural_keys_in_current_rows(spark, built, target):
    assert duplicate_natural_keys(spark, built[0].root).isEmpty()
    current_df = built[0]["dim_customers"].filter("customer_key = 1")
    expired_df = current_df.withColumns(
        {"is_current": F.lit(False), "customer_city": F.lit("elsewhere")}
    )
    TableFolder(spark, target).replace(
        "dim_customers", current_df.union(current_df).union(expired_df)
    )
    duplicates = duplicate_natural_keys(spark, target).collect()
    assert duplicates == [("dim_customers", current_df.first().customer_id, 2, False)]


def test_fill_calendar_preserves_existing_dates(spark, target):
    star = TableFolder(spark, target)
    first_run = datetime(2019, 1, 1)
    second_run = datetime(2019, 2, 1)
    item_star.fill_calendar(
        star, build_date_range(spark, date(2016, 12, 31), date(2017, 1, 1)), first_run
    )
    item_star.fill_calendar(
        star, build_date_range(spark, date(2017, 1, 1), date(2017, 1, 2)), second_run
    )
    assert collect_by_key(
        star["dim_calendar"], "date_key", "day_name", "week", "created_at"
    ) == {
        20161231: ("Saturday ", 52, first_run),
        20170101: ("Sunday   ", 52, first_run),
        20170102: ("Monday   ", 1, second_run),
    }


def test_fact_export_overwrites_previous_export(spark, built, small_shop, target):
    export_fact_csv(spark, built[0].root, target)
    exported_df = export_fact_csv(spark, built[0].root, target)
    assert_matches_spec(exported_df, "export_fact_csv", small_shop)
    lines_per_file = [
        path.read_text().splitlines()
        for path in Path(target).glob("fct_order_items/*.csv")
    ]
    assert lines_per_file and all(
        lines[0].startswith(",".join(ITEM_FACT_COLUMNS)) for lines in lines_per_file
    )
    records = [record for lines in lines_per_file for record in csv.DictReader(lines)]
    assert {record["price"][-3] for record in records} == {"."}
    assert "" in {record["review_score"] for record in records}


def test_sales_by_state_exports_single_file_sorted_by_revenue_desc(
    spark, built, small_shop, target
):
    for _ in range(2):
        export_sales_by_state_csv(spark, built[0].root, target)
    with Path(target, "sales_by_state.csv").open(newline="") as file:
        revenues = [Decimal(record["total_revenue"]) for record in csv.DictReader(file)]
    expected = [row[3] for row in get_expected_rows("v_sales_by_state", small_shop)]
    assert revenues == sorted(expected, reverse=True)
    assert spark.table("v_sales_by_state").count() == len(expected)


def test_fact_is_sorted_by_date_within_files(built):
    part_files = built[0]["fct_order_items"].inputFiles()
    date_keys_per_file = [
        pq.read_table(path)["purchase_date_key"].to_pylist() for path in part_files
    ]
    assert date_keys_per_file and all(
        keys == sorted(keys) for keys in date_keys_per_file
    )


def test_existing_calendar_dimension_can_be_extended(spark, shop, target):
    data_dir = shop()
    item_star.build_item_star(spark, data_dir, target)
    shop(orders=[make_order(bought="2021-01-01 08:00:00")])
    new_dates_df = item_star.dim_calendar(spark, data_dir, target).filter("year > 2020")
    assert collect_by_key(new_dates_df, "date_key", "season") == {20210101: "Verano"}
