"""Test the command-line interface."""

from datetime import datetime
from pathlib import Path

from feira.catalog import ENTRY_POINTS
from feira.cli import build_parser, main
from tests.shops import customer, make_order


def test_help_lists_all_entry_points():
    help_text = build_parser().format_help()
    assert all(f"\n  {name}\n" in help_text for name in ENTRY_POINTS)


def test_parses_options_by_type():
    start_time = datetime.now().replace(microsecond=0)
    etl_args = build_parser().parse_args(
        ["etl_full_run", "exports", "--skip", "transform", "load"]
    )
    assert (etl_args.csv_dir, etl_args.skip, etl_args.target_dir) == (
        "exports",
        ["transform", "load"],
        None,
    )
    assert etl_args.run_time >= start_time
    history_args = build_parser().parse_args(
        ["dim_sellers_history", "in", "--since", "2019-06-01 03:00"]
    )
    assert history_args.since == datetime(2019, 6, 1, 3)


def test_report_is_printed_or_written_to_csv(spark, small_shop, target, capsys):
    assert main(["top_categories", small_shop, "--count", "3", "--to-csv", target]) == 0
    (part_file,) = Path(target).glob("*.csv")
    _, top_row, *other_rows = part_file.read_text().splitlines()
    assert len(other_rows) == 2
    assert main(["top_categories", small_shop, "--count", "1"]) == 0
    assert top_row.split(",")[0] in capsys.readouterr().out


def test_runs_ad_hoc_sql_on_source_folder(spark, shop, capsys):
    folder = shop(
        customers=[customer(state="RJ")], orders=[make_order("o1"), make_order("o2")]
    )
    query = """SELECT concat(customer_state, ':', count(*)) AS answer
               FROM orders JOIN customers USING (customer_id) GROUP BY customer_state;"""
    assert main(["run_query", folder, query]) == 0
    assert "RJ:2" in capsys.readouterr().out
