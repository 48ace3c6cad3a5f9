"""Tests for the four-phase CSV-to-warehouse pipeline, phase skipping and failure handling."""

import csv
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feira.cli import main
from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.clean import clean_all_tables, clean_customers
from feira.jobs.extract import ingest_csv, ingest_csv_sources
from feira.jobs.full_run import etl_full_run, get_phases_to_run, reset_sources
from feira.jobs.statistics import fact_column_statistics
from feira.jobs.verify import (
    verify_staging_lake,
    verify_transformed_star,
    verify_warehouse,
)
from feira.operators.merge import AUDIT_COLUMNS
from feira.plans.order_fact import ORDER_STAR
from feira.quality.references import fact_foreign_key_audit
from feira.sources.layout import MONTH
from feira.sources.schemas import EXPORTS
from feira.sources.warehouse import TableFolder
from tests.comparing import (
    assert_matches_spec,
    assert_same_rows,
    collect_by_key,
    get_expected_rows,
)
from tests.odd_shop import INVALID_TIMESTAMPS, make_edge_case_tables
from tests.shops import deliver

# CSV cannot distinguish empty strings from nulls.
EXPORTED_TABLES = {
    table: [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]
    for table, rows in make_edge_case_tables(seed=2).items()
    if table in EXPORTS
}


def write_exports(export_dir: Path) -> str:
    for table, rows in EXPORTED_TABLES.items():
        with (export_dir / f"shop_{table}_all.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.DictWriter(file, EXPORTS[table].schema.names)
            writer.writeheader()
            writer.writerows(rows)
    return str(export_dir)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("exports"))


@pytest.fixture(scope="module")
def same_rows(tmp_path_factory):
    """Write the exported rows as Parquet input for the SQL specifications."""
    return deliver(tmp_path_factory.mktemp("delivery"), **EXPORTED_TABLES)


@pytest.fixture(scope="module")
def finished_run(spark, exports, tmp_path_factory):
    root = tmp_path_factory.mktemp("run")
    return root, etl_full_run(spark, exports, str(root), database="full_run").collect()


def test_full_run_reports_all_tables_for_each_phase(spark, finished_run, same_rows):
    source_totals = get_expected_rows("source_table_totals", same_rows)
    star_totals = get_expected_rows("order_star_totals", same_rows)
    expected = [
        *(
            (phase, *row[:2], None)
            for phase in ("extract", "stage")
            for row in source_totals
        ),
        *(
            (phase, row[0], *row[2:])
            for phase in ("transform", "load")
            for row in star_totals
        ),
    ]
    assert_same_rows(finished_run[1], expected)
    for table in ORDER_STAR:
        loaded_df = spark.table(f"full_run.{table}")
        assert_matches_spec(loaded_df.drop(*AUDIT_COLUMNS, MONTH), table, same_rows)
        assert (
            loaded_df.select("created_at", "updated_at").first()
            == (DEFAULT_RUN_TIME,) * 2
        )


def test_phases_without_input_are_skipped_with_warning(caplog):
    assert (
        get_phases_to_run(["load"]) == ["extract", "stage", "transform"]
        and not caplog.text
    )
    assert get_phases_to_run(["stage"]) == ["extract"]
    assert (
        "Skipping the transform phase" in caplog.text
        and "Skipping the load" in caplog.text
    )
    with pytest.raises(ValueError, match="extract"):
        get_phases_to_run(["extract"])


def test_invalid_export_aborts_run_with_nonzero_exit_code(spark, tmp_path, target):
    write_exports(tmp_path)
    (tmp_path / "shop_orders_all.csv").write_text("order_id\no1\n")
    assert main(["etl_full_run", str(tmp_path), "--target-dir", target]) == 1
    sources = TableFolder(spark, f"{target}/sources")
    assert (
        "customers" in sources
        and "orders" not in sources
        and "order_items" not in sources
    )
    assert not Path(target, "staging").exists()


def test_extract_counts_duplicates_and_invalid_timestamps_and_reset_truncates(
    spark, exports, target
):
    report_df = ingest_csv_sources(spark, exports, f"{target}/sources")
    expected = {}
    for table, rows in EXPORTED_TABLES.items():
        export, deduped_rows = EXPORTS[table], rows
        if table in ("customers", "order_reviews"):
            rows_desc = sorted(rows, key=lambda row: -row["line_no"])
            deduped_rows = {
                row[export.primary_key[0]]: row for row in rows_desc
            }.values()
        invalid_count = sum(
            row.get(column) in INVALID_TIMESTAMPS[1:]
            for row in deduped_rows
            for column in export.times
        )
        expected[table] = (
            len(rows),
            len(rows) - len(deduped_rows),
            len(deduped_rows),
            invalid_count,
        )
    assert collect_by_key(report_df, *report_df.columns) == expected
    reset_report_df = reset_sources(spark, target)
    assert collect_by_key(reset_report_df, "table_name", "row_count") == dict.fromkeys(
        EXPORTS, 0
    )


def test_ingest_csv_preserves_text_and_casts_types(spark, exports, same_rows):
    reviews_df = ingest_csv(spark, exports, "order_reviews").drop(
        "line_no", "created_at"
    )
    assert_matches_spec(reviews_df, "first_reviews", same_rows)
    geolocation_df = ingest_csv(spark, exports, "geolocation")
    assert_matches_spec(
        geolocation_df.drop("created_at"), "typed_map_points", same_rows
    )
    assert geolocation_df.select("created_at").distinct().collect() == [
        (DEFAULT_RUN_TIME,)
    ]


def test_staging_lake_report_matches_snappy_parquet_files(
    spark, finished_run, same_rows, caplog
):
    staging_dir = finished_run[0] / "staging"
    expected = []
    for table, row_count, _ in get_expected_rows("source_table_totals", same_rows):
        part_files = list(staging_dir.glob(f"{table}/*.parquet"))
        columns = [*EXPORTS[table].schema.names, "created_at"]
        assert (
            pq.read_metadata(part_files[0]).row_group(0).column(0).compression
            == "SNAPPY"
        )
        size_mb = sum(path.stat().st_size for path in part_files) / 2**20
        expected.append((table, row_count, len(columns), ", ".join(columns), size_mb))
    total_row = (
        "TOTAL",
        sum(row[1] for row in expected),
        None,
        None,
        sum(row[4] for row in expected),
    )
    with caplog.at_level(logging.INFO, "feira"):
        assert_same_rows(
            verify_staging_lake(spark, str(staging_dir)).collect(),
            [*expected, total_row],
        )
    assert "books" in caplog.text


def test_star_and_warehouse_verification_match_specs(
    spark, finished_run, same_rows, caplog
):
    star_dir, warehouse_dir = (
        str(finished_run[0] / name) for name in ("star", "warehouse")
    )
    assert_matches_spec(
        verify_transformed_star(spark, star_dir), "verify_transformed_star", same_rows
    )
    with caplog.at_level(logging.INFO, "feira"):
        assert_matches_spec(
            verify_warehouse(spark, warehouse_dir), "verify_warehouse", same_rows
        )
    for expected_text in (
        "size_mb",
        "canceled",
        "without_category",
        "Sudeste",
        "Seller FK",
    ):
        assert expected_text in caplog.text


def test_statistics_are_stored_in_catalog(spark, finished_run):
    report = fact_column_statistics(
        spark, str(finished_run[0] / "warehouse"), "full_run"
    ).collect()
    fact_df = spark.table("full_run.fct_orders").drop(*AUDIT_COLUMNS, MONTH)
    rows = fact_df.collect()
    assert [stats.column_name for stats in report] == fact_df.columns
    for stats, (name, dtype) in zip(report, fact_df.dtypes):
        values = [row[name] for row in rows if row[name] is not None]
        has_min_max = dtype not in ("string", "boolean")
        min_max = (
            (float(min(values)), float(max(values))) if has_min_max else (None, None)
        )
        assert stats[1:5] == (len(rows), len(rows) - len(values), *min_max)
        assert stats.distinct_estimate == pytest.approx(
            len(set(values)), rel=0.2, abs=2
        )
    table_stats_df = spark.sql("DESCRIBE EXTENDED full_run.dim_sellers").filter(
        "col_name = 'Statistics'"
    )
    assert " rows" in table_stats_df.first().data_type
