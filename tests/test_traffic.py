"""Tests for the shuffle and write volume of load jobs when tables are too large to broadcast."""

from collections.abc import Callable
from contextlib import suppress
from hashlib import sha512
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feira.catalog import ENTRY_POINTS
from feira.jobs import DEFAULT_RUN_TIME
from feira.jobs.extract import build_source_table
from feira.jobs.increments import (
    prune_dimensions,
    insert_missing_members,
    get_orders_with_children,
)
from feira.jobs.item_merge import ensure_star_tables
from feira.jobs.versioned_star import item_star_with_history
from feira.operators.dedupe import first_in_place, first_per_key
from feira.operators.numbering import compute_block_sizes, with_rank_by_blocks
from feira.operators.sizes import hash_if_small
from feira.operators.skew import filter_by_keys
from feira.operators.temporal import as_of_join
from feira.plans.dimensions import DIMENSION_TABLES, listed
from feira.plans.order_fact import build_orders_with_dimension_keys
from feira.plans.order_states import get_latest_states
from feira.quality.source_checks import source_constraint_violations
from feira.sources.stored_table import StoredTable
from feira.sources.tables import DataFolder
from feira.sources.warehouse import TableFolder
from tests.comparing import (
    assert_matches_spec,
    assert_same_rows,
    collect_by_key,
    get_expected_rows,
)
from tests.shops import (
    customer,
    deliver,
    make_order_item,
    make_order,
    make_product,
    make_review,
    make_seller,
)

ROWS = 2_000
ID_COLUMN_BYTES = 128 * ROWS


def make_long_id(entity: str, index: int) -> str:
    """Return a synthetic ID long enough that ID columns dominate the row size."""
    return sha512(f"{entity} {index}".encode()).hexdigest()


@pytest.fixture(scope="module")
def frugal(spark: SparkSession) -> SparkSession:
    """Return a session whose broadcast threshold fits key filters and bitmaps, but not tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="module")
def tables(
    frugal: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFolder:
    ids = [[make_long_id(entity, i) for entity in "ocpsr"] for i in range(ROWS)]
    data_dir = deliver(
        tmp_path_factory.mktemp("long"),
        customers=[customer(c, person="anyone") for _, c, *_ in ids],
        products=[make_product(p) for _, _, p, *_ in ids],
        sellers=[make_seller(s) for *_, s, _ in ids],
        orders=[make_order(o, c) for o, c, *_ in ids + ids[:5]],
        order_items=[make_order_item(o, 1, p, s) for o, _, p, s, _ in ids],
        order_reviews=[
            make_review(r, o, review_comment_message="made up") for o, *_, r in ids
        ],
    )
    return DataFolder(frugal, data_dir)


@pytest.fixture
def shuffled(spark: SparkSession) -> Callable[[Callable], float]:
    """Return a function that measures an action's shuffle writes in units of ID_COLUMN_BYTES."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def measure_shuffle_size(action: Callable) -> float:
        files_before = list_shuffle_files()
        total_bytes = 0
        action()
        for path in list_shuffle_files() - files_before:
            # Spark may already be cleaning up the shuffle files of a finished job.
            with suppress(FileNotFoundError):
                total_bytes += path.stat().st_size
        return total_bytes / ID_COLUMN_BYTES

    return measure_shuffle_size


def test_orders_are_deduplicated_without_shuffling_unique_rows(tables, shuffled):
    states_df = get_latest_states(tables["orders"], tables["order_updates"])
    assert shuffled(states_df.collect) < 0.5
    assert states_df.count() == ROWS


@pytest.mark.parametrize("keys", [4_990, 2_000])
def test_in_place_deduplication_keeps_first_rows_at_any_duplicate_rate(frugal, keys):
    df = frugal.range(5_000).selectExpr(
        "id AS line_no", f"nullif(id % {keys}, 3) AS key"
    )
    df = df.union(df.filter("line_no = 1999"))
    actual, expected = (
        dedupe(df, ["key"]).collect() for dedupe in (first_in_place, first_per_key)
    )
    assert_same_rows(actual, expected)


def test_both_fact_tables_share_one_lookup_per_dimension(
    strained, odd_shop, monkeypatch
):
    sources = DataFolder(strained, odd_shop)
    star = TableFolder(strained, None)
    lookup_columns = []

    def spy_on_join_hint(lookup_df):
        lookup_columns.extend(
            name for name in lookup_df.columns if len(lookup_df.columns) == 2
        )
        return hash_if_small(lookup_df)

    insert_missing_members(sources, star, DEFAULT_RUN_TIME)
    monkeypatch.setattr("feira.operators.skew.hash_if_small", spy_on_join_hint)
    ensure_star_tables(sources, star, DEFAULT_RUN_TIME)
    assert [lookup_columns.count(f"{entity}_id") for entity in DIMENSION_TABLES] == [
        1,
        1,
        1,
    ]
    for fact_name in ("fct_orders", "fct_order_items"):
        expected_df = ENTRY_POINTS[fact_name](strained, odd_shop)
        assert_same_rows(
            star[fact_name].select(expected_df.columns).collect(), expected_df.collect()
        )


def test_filter_by_keys_does_not_shuffle_unmatched_rows(tables, shuffled):
    order_ids_df = tables["orders"].filter("line_no <= 100").select("order_id")
    matched_df = filter_by_keys(tables["order_items"], order_ids_df, "line_no")
    assert shuffled(matched_df.collect) < 1
    assert sorted(row.line_no for row in matched_df.collect()) == list(range(1, 101))


def test_child_rows_of_changed_orders_are_selected_without_being_shuffled(
    tables, shuffled
):
    orders_df = tables["orders"].filter("line_no <= 500")
    sources = {}
    assert (
        shuffled(lambda: sources.update(get_orders_with_children(orders_df, tables)))
        < 0.2
    )
    for name in ("order_items", "order_reviews"):
        line_numbers = [row.line_no for row in sources[name].collect()]
        assert (
            set(line_numbers) >= set(range(1, 501))
            and len(line_numbers) == len(set(line_numbers)) < 600
        )


def test_extracted_ids_are_not_shuffled_and_are_stored_compressed(
    frugal, tables, shuffled, target
):
    table = StoredTable(frugal, target)
    customers_df = build_source_table(
        tables["customers"], "customers", DEFAULT_RUN_TIME
    )
    assert shuffled(lambda: table.replace(customers_df)) < 0.5
    assert (
        table.size_in_bytes() < 0.7 * ID_COLUMN_BYTES and table.read().count() == ROWS
    )


def test_constraint_audit_shuffles_only_foreign_and_referenced_keys(
    frugal, tables, shuffled
):
    violations = []

    def run_audit() -> None:
        violations.extend(source_constraint_violations(frugal, tables.root).collect())

    assert shuffled(run_audit) < 14
    assert_same_rows(
        violations, get_expected_rows("source_constraint_violations", tables.root)
    )


def test_as_of_join_input_excludes_item_ids_and_measures(frugal, odd_shop, monkeypatch):
    input_dtypes = []

    def spy_on_as_of_join(events, *args):
        input_dtypes.append([dtype for _, dtype in events.dtypes])
        return as_of_join(events, *args)

    monkeypatch.setattr("feira.jobs.versioned_star.as_of_join", spy_on_as_of_join)
    result_df = item_star_with_history(frugal, odd_shop)
    assert input_dtypes == 3 * [["bigint", "bigint", "timestamp_ntz"]]
    assert_matches_spec(result_df, "item_star_with_history", odd_shop)


def test_compaction_shuffles_only_changed_rows(frugal, tables, shuffled, target):
    table = StoredTable(frugal, target, ["order_id"])
    items_df = tables["order_items"]
    table.replace(items_df)
    for num_changed in (10, 20):
        changed_df = items_df.filter(f"line_no <= {num_changed}")
        table.upsert(changed_df.withColumn("price", changed_df["freight_value"]))
        assert shuffled(table.compact) < 0.5
        assert table.snapshot().filter("price = freight_value").count() == num_changed
        assert table.lookup(items_df).count() == table.snapshot().count() == ROWS


def test_orders_are_joined_to_customers_before_items(tables, shuffled):
    dimensions = {
        table: listed(tables, entity) for entity, table in DIMENSION_TABLES.items()
    }
    keys_df = build_orders_with_dimension_keys(tables, dimensions, "items").select(
        "order_id", "customer_key", "product_key", "seller_key"
    )
    assert shuffled(keys_df.collect) < 17
    expected = [
        (make_long_id("o", key - 1), key, key, key) for key in range(1, ROWS + 1)
    ]
    assert_same_rows(keys_df.collect(), expected)


def test_merge_prunes_unused_columns_and_dimension_rows(tables):
    sources = get_orders_with_children(
        tables["orders"].filter("line_no <= 100"), tables
    )
    assert sources["order_reviews"].drop(
        "line_no", "review_id", "order_id"
    ).columns == ["review_score"]
    star = {table: listed(tables, entity) for entity, table in DIMENSION_TABLES.items()}
    for entity, table in DIMENSION_TABLES.items():
        ids_by_key = collect_by_key(
            prune_dimensions(sources, star)[table], f"{entity}_key", f"{entity}_id"
        )
        assert ids_by_key.keys() >= set(range(1, 101)) and len(ids_by_key) < 200


def test_single_split_dimension_is_written_by_multiple_balanced_tasks(
    frugal, tables, target
):
    table = StoredTable(frugal, target, ["line_no"])
    table.replace(tables["customers"])
    rows_per_file = table.snapshot().groupBy("_metadata.file_name").count().collect()
    task_ids = {file_name.split("-")[1] for file_name, _ in rows_per_file}
    assert (
        len(task_ids) == len(rows_per_file) > 1
        and max(count for _, count in rows_per_file) < 0.6 * ROWS
    )


def test_consecutive_keys_are_assigned_without_shuffling_rows(tables, shuffled):
    sparse_position_expr = "(line_no - 900) * 2 + (line_no DIV 500 - 1) * 5000000"
    df = tables["customers"].selectExpr(
        "line_no", "customer_id", f"{sparse_position_expr} AS place"
    )
    ranked_df = with_rank_by_blocks(
        df, "key", "place", compute_block_sizes(df, "place")
    )
    assert shuffled(ranked_df.collect) < 0.1
    assert collect_by_key(ranked_df, "key", "line_no") == {
        key: key for key in range(1, ROWS + 1)
    }


def test_duplicate_line_numbers_get_unique_keys(frugal):
    df = frugal.range(ROWS).selectExpr("id DIV 2 AS line_no")
    ranked_df = with_rank_by_blocks(
        df, "key", "line_no", compute_block_sizes(df, "line_no")
    )
    assert collect_by_key(ranked_df, "key", "line_no") == {
        i + 1: i // 2 for i in range(ROWS)
    }
