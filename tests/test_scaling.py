"""Tests for cluster scalability: physical query plans and recovery from task failures."""

import re
from collections import Counter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from feira.plans.cleaning import clean_orders
from feira.plans.locations import centroids
from feira.plans.stars import open_order_star
from feira.reports import categories, order_views, sellers
from feira.sources.tables import DataFolder


def get_physical_plan(df: DataFrame) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffle_keys(df: DataFrame) -> Counter:
    return Counter(
        re.findall(r"Exchange hashpartitioning\((\w+)#", get_physical_plan(df))
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_each_table_is_shuffled_by_order_id_only_once(strained, empty_shop):
    assert (
        count_shuffle_keys(categories.category_metrics(strained, empty_shop))[
            "order_id"
        ]
        == 3
    )
    payments_df = order_views.payment_analysis(open_order_star(strained, empty_shop))
    assert count_shuffle_keys(payments_df)["order_id"] == 4


def test_only_category_translation_is_broadcast_by_default(strained, empty_shop):
    plan = get_physical_plan(categories.category_metrics(strained, empty_shop))
    assert re.findall(r"BroadcastHashJoin \[(\w+)#", plan) == ["product_category_name"]
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_report_scans_use_predicate_pushdown_and_column_pruning(spark, small_shop):
    plan = get_physical_plan(sellers.top_sellers(spark, small_shop))
    assert "GreaterThanOrEqual(price,0.00)" in plan and "TakeOrderedAndProject" in plan
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "review_score" in read_schemas
    assert not re.search(
        "comment|city|shipping_limit|approved|payment|weight", read_schemas
    )


def test_duplicate_keys_are_dropped_before_shuffle(spark, small_shop):
    _, before_shuffle = get_physical_plan(clean_orders(spark, small_shop)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_all_skewed_item_star_join_keys_are_salted(strained, odd_shop):
    plan = get_physical_plan(categories.category_metrics(strained, odd_shop))
    salted_keys = set(re.findall(r"Exchange hashpartitioning\((\w+)#\d+, _salt#", plan))
    assert salted_keys == {"order_id", "customer_id", "product_id", "seller_id"}


def test_both_median_stages_share_one_scan(spark, small_shop):
    points_df = DataFolder(spark, small_shop)["geolocation"]
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    centroids(
        {"geolocation": points_df.mapInArrow(count_rows, points_df.schema)}
    ).collect()
    assert rows_scanned.value == points_df.count()
