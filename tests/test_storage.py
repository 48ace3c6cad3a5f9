"""Tests for stored tables, the warehouse catalog and scratch storage."""

from pathlib import Path

import pytest

from feira.sources import scratch, stored_table
from feira.sources.stored_table import StoredTable
from feira.sources.warehouse import TableFolder, Warehouse
from tests.comparing import collect_by_key


@pytest.fixture
def table(spark, target):
    seeded_table = StoredTable(spark, target, key=["id"])
    seeded_table.replace(spark.range(5_000).selectExpr("id", "id AS value"))
    return seeded_table


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "id", "if(id = 8, raise_error('made up'), -1L) AS value"
    )


def read_first_values(table: StoredTable) -> dict:
    return collect_by_key(table.read().filter("id < 3"), "id", "value")


def test_replace_accepts_dataframe_derived_from_same_table(table, target):
    for _ in range(3):
        table.replace(table.read().selectExpr("id", "value + 1 AS value"))
    assert read_first_values(table) == {0: 3, 1: 4, 2: 5}
    assert len(list(Path(target).iterdir())) == 2


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.upsert])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, table, target, write
):
    with pytest.raises(Exception, match="made up"):
        write(table, make_failing_df(spark))
    reopened = StoredTable(spark, target, key=["id"])
    assert read_first_values(reopened) == {0: 0, 1: 1, 2: 2}
    write(reopened, spark.range(3).selectExpr("id", "7L AS value"))
    assert read_first_values(reopened) == {0: 7, 1: 7, 2: 7}


def test_upserts_insert_update_and_delete_without_rewriting_snapshot(spark, table):
    snapshot_files = table.snapshot().inputFiles()
    schema = "id long, value long, _deleted boolean"
    table.upsert(
        spark.createDataFrame([(-1, 1, False), (0, None, False), (1, 1, True)], schema)
    )
    table.upsert(spark.createDataFrame([(-1, 2, False), (2, 2, True)], schema))
    table.upsert(spark.createDataFrame([(2, 9, False)], schema))
    assert read_first_values(table) == {-1: 2, 0: None, 2: 9}
    assert table.snapshot().inputFiles() == snapshot_files
    table.compact()
    assert collect_by_key(table.snapshot().filter("id < 3"), "id", "value") == {
        -1: 2,
        0: None,
        2: 9,
    }


def test_many_small_upserts_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 2)
    for key in (0, 1):
        table.upsert(spark.range(key, key + 1).selectExpr("id", "7L AS value"))
    assert collect_by_key(table.snapshot().filter("id < 3"), "id", "value") == {
        0: 7,
        1: 7,
        2: 2,
    }


def test_upserts_with_precedence_are_independent_of_write_order(spark, table, target):
    min_value_table = StoredTable(spark, target, key=["id"], precedence="value")
    min_value_table.upsert(
        spark.createDataFrame([(0, 5), (1, -5), (2, -1)], "id long, value long")
    )
    min_value_table.upsert(
        spark.createDataFrame([(1, -2), (2, -2)], "id long, value long")
    )
    assert read_first_values(min_value_table) == {0: 0, 1: -5, 2: -2}


def test_sql_readers_see_only_committed_versions(spark, target):
    warehouse = Warehouse(spark, target)

    def count_rows() -> int:
        return spark.table(warehouse.sql_name("numbers")).count()

    warehouse.replace("numbers", spark.range(3))
    version = warehouse.prepare("numbers", spark.range(4))
    assert count_rows() == 3
    warehouse.commit("numbers", version)
    assert count_rows() == 4
    warehouse.replace("numbers", spark.range(5).selectExpr("string(id) AS text"))
    assert count_rows() == 5
    warehouse.truncate("numbers")
    assert (count_rows(), warehouse["numbers"].columns) == (0, ["text"])


def test_managed_table_with_same_name_is_not_overwritten(spark, target):
    warehouse = Warehouse(spark, target, "shared_database")
    spark.range(3).write.saveAsTable("shared_database.numbers")
    with pytest.raises(ValueError, match="does not belong"):
        warehouse.replace("numbers", spark.range(1).selectExpr("string(id) AS text"))
    assert spark.table("shared_database.numbers").count() == 3


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_DIR)).as_uri()
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(path.startswith(checkpoint_uri) for path in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_release_removes_only_temporary_resources_of_current_run(
    spark, tmp_path, target
):
    session = spark.newSession()
    checkpoint_dir = tmp_path / "shared"
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR, str(checkpoint_dir))
    (checkpoint_dir / "another_run").mkdir(parents=True)
    warehouse = Warehouse(session, target)
    warehouse.replace("numbers", scratch.materialize(session.range(3), "numbers"))

    scratch.release()
    assert [path.name for path in checkpoint_dir.iterdir()] == ["another_run"]
    assert not spark.catalog.databaseExists(warehouse.database)
    assert warehouse["numbers"].count() == 3


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.left.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.new_folder(spark, "numbers")


def test_read_after_upsert_pushes_down_filters_without_shuffling_snapshot(
    strained, target
):
    table = StoredTable(strained, target, key=["id"])
    table.replace(
        strained.range(9_000).selectExpr(
            "id", "id AS value", "int(id % 3) AS purchase_month"
        )
    )
    table.upsert(
        strained.range(100).selectExpr("id", "5000L AS value", "2 AS purchase_month")
    )
    filtered_df = (
        StoredTable(strained, target, key=["id"])
        .read()
        .filter("value = 5000 AND purchase_month = 2")
    )
    assert filtered_df.count() == 101

    plan = filtered_df._jdf.queryExecution().executedPlan().toString().splitlines()
    join_index = next(i for i, line in enumerate(plan) if "LeftAnti" in line)
    scan_index = next(i for i, line in enumerate(plan) if "Bucketed: true" in line)
    assert join_index < scan_index and not any(
        "Exchange" in line for line in plan[join_index:scan_index]
    )
    assert (
        "EqualTo(value,5000)" in plan[scan_index]
        and "PartitionFilters: []" not in plan[scan_index]
    )


def test_bulk_lookup_does_not_shuffle_bucketed_snapshot(strained, target):
    table = StoredTable(strained, target, key=["id"])
    table.replace(strained.range(9_000).selectExpr("id", "id AS value"))
    for _ in range(2):
        matched_df = table.lookup(strained.range(50, 150))
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
        plan_above_scan = plan[: plan.index("Bucketed: true")].rsplit("LeftSemi", 1)[1]
        assert matched_df.count() == 100 and "Exchange" not in plan_above_scan
        table.upsert(strained.range(100).selectExpr("id", "0L AS value"))


def test_published_table_reflects_compactions_by_any_writer(spark, target):
    Warehouse(spark, target, "followed").replace(
        "dim_date", spark.range(3).toDF("date_key")
    )
    for key in (3, 4, 5):
        table = TableFolder(spark, target).table("dim_date")
        table.upsert(spark.range(key, key + 1).toDF("date_key"))
        table.compact()
        assert spark.table("followed.dim_date").count() == key + 1


def test_writer_without_catalog_access_preserves_published_snapshot(
    spark, target, monkeypatch
):
    Warehouse(spark, target, "unseen").replace("numbers", spark.range(3))
    monkeypatch.setattr(spark.catalog, "tableExists", lambda name: False)
    for row_count in (4, 5, 6):
        TableFolder(spark, target).replace("numbers", spark.range(row_count))
    assert spark.table("unseen.numbers").count() == 3
    assert TableFolder(spark, target)["numbers"].count() == 6


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_month_partitioned_table_is_queryable_even_when_empty(request, target, session):
    spark = request.getfixturevalue(session)
    warehouse = Warehouse(spark, target)
    for row_count in (4, 0, 2):
        orders_df = spark.range(row_count).selectExpr(
            "int(id) AS purchase_month", "id AS order_id"
        )
        warehouse.replace("fct_orders", orders_df)
        for df in (
            spark.table(warehouse.sql_name("fct_orders")),
            TableFolder(spark, target)["fct_orders"],
        ):
            assert collect_by_key(df, "order_id", "purchase_month") == {
                i: i for i in range(row_count)
            }


def test_intermediate_files_are_removed_after_result_is_materialized(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR))
    with scratch.temporary_copies():
        result_df = scratch.materialize_and_clean_up(
            lambda: scratch.materialize(spark.range(3), "means"), "end"
        )
        assert result_df.count() == 3 and not list(checkpoint_dir.glob("*/means_*"))
    assert not list(checkpoint_dir.glob("*/end_*"))
