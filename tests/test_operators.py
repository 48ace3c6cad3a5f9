"""Tests for the generic operators, checked against brute-force results on skewed data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from feira.operators.allocation import allocate
from feira.operators.components import connected_components
from feira.operators.dedupe import first_per_key, deduplicate_with_counts
from feira.operators.median import exact_median
from feira.operators.merge import compute_upserts
from feira.operators.numbering import with_row_numbers
from feira.operators.series import fill_gaps
from feira.operators.skew import find_hot_keys_by_column, find_hot_keys, salted_join
from feira.operators.temporal import as_of_join, to_validity_intervals
from tests.comparing import assert_same_rows, collect_by_key

START = datetime(2017, 10, 13)


def hours(count: int) -> datetime:
    return START + timedelta(hours=count)


def test_deduplication_keeps_first_row_regardless_of_partitioning(spark):
    rows = [
        (7, "a", "late"),
        (2, "a", None),
        (9, None, "late"),
        (4, None, "x"),
        (5, "b", "y"),
    ]
    df = spark.createDataFrame(
        rows, "line_no long, id string, value string"
    ).repartition(4)
    expected = [(2, "a", None), (4, None, "x"), (5, "b", "y")]
    assert_same_rows(first_per_key(df, ["id"]).collect(), expected)
    expected_with_counts = [(*row, count) for row, count in zip(expected, (2, 2, 1))]
    assert_same_rows(
        deduplicate_with_counts(df, ["id"]).collect(), expected_with_counts
    )


def test_row_numbers_are_consecutive_across_partitions(strained):
    line_numbers = [-(2**63), 2**63 - 1, *Random(1).sample(range(10**6), 500)]
    df = strained.createDataFrame([(line_no,) for line_no in line_numbers], "line long")
    numbered_df = with_row_numbers(df, "key", ["line"], first=10)
    assert collect_by_key(numbered_df, "key", "line") == dict(
        enumerate(sorted(line_numbers), start=10)
    )


def test_unordered_numbering_skips_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).filter("id BETWEEN 25 AND 34 OR id > 95")
    assert sorted(collect_by_key(with_row_numbers(df, "key"), "key", "id")) == list(
        range(1, 15)
    )


@pytest.fixture
def skewed(strained):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id WHEN 2 THEN if(id % 2 = 0, NULL, id) END AS key"
    return strained.range(30_000).selectExpr("id", key_expr)


def test_detects_hot_keys_including_null(skewed):
    hot_keys = find_hot_keys_by_column(skewed, "key", "id")
    assert (set(hot_keys["key"]), hot_keys["id"]) == ({7, None}, {})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    lookup_df = strained.range(0, 30_000, 7).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(
        skewed, lookup_df, "key", {7: 64, None: 16, 8: 4, 14: 4}, "id", how
    )
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_hot_key_across_all_partitions(strained, skewed):
    lookup_df = strained.range(30_000).toDF("key")
    joined_df = salted_join(
        skewed, lookup_df, "key", find_hot_keys(skewed, "key"), "id", "left"
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 0.4 * 30_000


def test_exact_median_of_small_and_large_groups(strained):
    rng = Random(2)
    groups = {
        "one": [5],
        "two far apart": [-(2**34), 2**34 + 1],
        "all equal": [3] * 40,
        "ties at the middle": [1, 2, 2, 2, 9, 9],
        **{str(n): rng.choices(range(-(2**21), 2**21), k=n) for n in (3, 4, 999, 1000)},
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians_df = exact_median(
        strained.createDataFrame(rows, "name string, x long"), ["name"], "x"
    )
    expected = {name: (len(values), median(values)) for name, values in groups.items()}
    assert collect_by_key(medians_df, "name", "count", "median") == expected


def test_connected_components_of_chain_star_and_cycle_graphs(strained):
    chain = Random(3).sample(range(100, 140), 40)
    star = [(999, leaf) for leaf in range(500, 700)]
    cycle = [(1, 2), (2, 3), (3, 1), (2, 1)]
    edges_df = strained.createDataFrame(
        [*pairwise(chain), *star, *cycle, (8, 8)], "a int, b int"
    )
    expected = {2: 1, 3: 1, 999: 500} | dict.fromkeys(range(101, 140), 100)
    expected |= dict.fromkeys(range(501, 700), 500)
    assert collect_by_key(connected_components(edges_df), "node", "root") == expected


@pytest.mark.parametrize("hot", [[], ["thirds", "weightless"]])
def test_allocations_sum_exactly_to_total(strained, hot):
    groups = {
        "thirds": ("100", ["1", "1", "1"], ["33.33", "33.33", "33.34"]),
        "weightless": ("5", ["0", "0"], ["0", "5"]),
        "large": ("99999999.99", ["99999999.99", "0.01"], ["99999999.98", "0.01"]),
        "unpaid": (None, ["1", "0"], [None, None]),
    }
    rows = [
        (
            name,
            index,
            amount and Decimal(amount),
            Decimal(weight),
            share and Decimal(share),
        )
        for name, (amount, weights, shares) in groups.items()
        for index, (weight, share) in enumerate(zip(weights, shares))
    ]
    schema = "id string, place int, paid decimal(18,2), weight decimal(18,2), wanted decimal(18,2)"
    df = strained.createDataFrame(rows, schema)
    allocated_df = allocate(
        df, "got", key="id", amount="paid", weight="weight", last="place", hot=hot
    )
    assert_same_rows(allocated_df.collect(), [(*row, row[-1]) for row in rows])


def test_validity_intervals_collapse_consecutive_duplicates_within_and_across_days(
    strained,
):
    rng = Random(4)
    states = [
        (key, hours(hour), rng.choice([None, "a", "a", "b"]))
        for key in range(40)
        for hour in sorted(rng.sample(range(120), rng.choice([1, 3, 10, 100])))
    ]
    state_changes = [
        next(group) for _, group in groupby(states, lambda state: (state[0], state[2]))
    ]
    expected = [
        (*state, next_state[1] if next_state[0] == state[0] else None)
        for state, next_state in pairwise([*state_changes, (None, None)])
    ]
    df = strained.createDataFrame(
        states, "id int, valid_from timestamp_ntz, value string"
    )
    assert_same_rows(to_validity_intervals(df, "id", ["value"]).collect(), expected)


@pytest.mark.parametrize("hot", [[], [0, 1, 5]])
def test_as_of_join_matches_version_effective_at_event_time(strained, hot):
    rng, starts_by_key = Random(5), defaultdict(list)
    for key, count in enumerate([60, 2, 1, 9]):
        starts_by_key[key] = sorted(map(hours, rng.sample(range(50, 250), count)))
    keys = rng.choices([0, 0, 1, 2, 3, 4, 5], k=400)
    events = [(key, hours(rng.randrange(300))) for key in keys]

    def get_valid_from(key: int, event_time: datetime) -> datetime | None:
        eligible_starts = (start for start in starts_by_key[key] if start <= event_time)
        return max(eligible_starts, default=min(starts_by_key[key], default=None))

    versions = [
        (key, start) for key, starts in starts_by_key.items() for start in starts
    ]
    joined_df = as_of_join(
        strained.createDataFrame(events, "id int, time timestamp_ntz"),
        strained.createDataFrame(versions, "id int, valid_from timestamp_ntz"),
        "id",
        "time",
        hot,
    )
    expected = [
        (*event, get_valid_from(*event), get_valid_from(event[0], datetime.max))
        for event in events
    ]
    actual = joined_df.select(
        "id", "time", "version.valid_from", "latest.valid_from"
    ).collect()
    assert_same_rows(actual, expected)


def test_series_gaps_are_filled_with_zeros(spark):
    rows = [("a", 1, 4, 10), ("a", 3, 4, 30), ("b", 4, 4, 5), ("b", 6, 4, 9)]
    totals_df = spark.createDataFrame(
        rows, "series string, step int, last int, total int"
    )
    filled_rows = fill_gaps(totals_df, "step", "last", within=["series"]).collect()
    assert_same_rows(
        filled_rows, [("a", 1, 10), ("a", 2, 0), ("a", 3, 30), ("a", 4, 0), ("b", 4, 5)]
    )


def test_compute_upserts_returns_only_changed_rows(spark):
    previous_run, current_run = hours(0), hours(24)
    target_df = spark.createDataFrame(
        [
            (1, "same", None, previous_run, previous_run),
            (2, "edited", 1, previous_run, previous_run),
            (5, "gone", 1, previous_run, previous_run),
        ],
        "key long, id string, value int, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    source_df = spark.createDataFrame(
        [("same", None), ("edited", None), ("new b", 2), ("new a", None)],
        "id string, value int",
    )
    changes_df = compute_upserts(source_df, target_df, ["id"], "key", 6, current_run)
    assert collect_by_key(
        changes_df, "id", "key", "value", "created_at", "updated_at", "_deleted"
    ) == {
        "edited": (2, None, previous_run, current_run, False),
        "gone": (5, None, previous_run, current_run, True),
        "new a": (6, None, current_run, current_run, False),
        "new b": (7, 2, current_run, current_run, False),
    }
