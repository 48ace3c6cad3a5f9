"""Find candidate pairs of similar sets across groups, preserving connectivity.

This is prefix and positional filtering, as in Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). Elements are ordered from rare to common. The overlap of two sets is
bounded by the elements each has remaining at their first shared element, so similar sets collide in
their prefixes. Sets that share only boilerplate overlap after their prefixes and are never paired.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm.copies import materialize_compact
from feira.llm.crowds import find_connecting_pairs
from feira.llm.union_find import union_find
from feira.operators.skew import find_hot_keys, salted_join

# When at least this many sets share a prefix element, compare them in tiles instead of self-joining.
LARGE_BLOCK_THRESHOLD = 16


def find_cross_group_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate id pairs (``one``, ``other``) whose Jaccard similarity may reach ``percent``.

    The candidates that do reach it connect the same groups as all similar pairs would. ``sets`` has
    ``doc_id``, ``group_id`` and an array of distinct ``elements``.
    """
    sets = materialize_compact(sets, "sets")
    collisions = materialize_compact(
        _find_prefix_collisions(
            materialize_compact(_extract_prefixes(sets, percent), "prefixes"), percent
        ),
        "meetings",
    )
    small_blocks, large_blocks = (
        collisions.filter(f"members {op} {LARGE_BLOCK_THRESHOLD}") for op in ("<", ">=")
    )
    pairs = (
        small_blocks.alias("a")
        .join(small_blocks.alias("b"), "element")
        .filter("a.group_id < b.group_id")
        .filter(
            _can_reach_threshold(
                percent, "least(a.remaining, b.remaining)", "a.size + b.size"
            )
        )
        .select(*alias_columns(one="a.doc_id", other="b.doc_id"))
    )
    if not large_blocks.isEmpty():
        pairs = pairs.union(
            find_connecting_pairs(_merge_large_blocks(large_blocks, sets), percent)
        )
    return pairs.distinct()


def _find_prefix_collisions(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return prefix entries whose element spans multiple groups, with the block size as ``members``."""
    aggregations = alias_columns(
        members="count(*)",
        is_mixed="min(group_id) < max(group_id)",
        smallest="min(size)",
        first_id="min(doc_id)",
    )
    blocks = (
        prefixes.groupBy("element")
        .agg(*aggregations)
        .filter("is_mixed")
        .drop("is_mixed")
    )
    collisions = salted_join(
        prefixes, blocks, "element", find_hot_keys(prefixes, "element"), "doc_id"
    )
    return collisions.filter(
        _can_reach_threshold(percent, "remaining", "size + smallest")
    )


def _merge_large_blocks(collisions: DataFrame, sets: DataFrame) -> DataFrame:
    """Merge large blocks that share a member, returning each set once with its block id as ``crowd``."""
    roots = union_find(collisions.select("doc_id", "first_id").distinct()).toDF(
        "doc_id", "root"
    )
    members = collisions.select("doc_id").distinct().join(roots, "doc_id", "left")
    block_ids = members.selectExpr("doc_id", "coalesce(root, doc_id) AS crowd")
    return materialize_compact(sets.join(block_ids, "doc_id"), "crowds")


def _extract_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: entries with enough cross-group elements left to reach ``percent``."""
    exploded = sets.selectExpr(
        "doc_id",
        "group_id",
        "xxhash64(elements) AS set_id",
        "size(elements) AS size",
        "elements",
    ).selectExpr("doc_id", "group_id", "set_id", "size", "explode(elements) AS element")
    cross_group_elements = (
        exploded.groupBy("element")
        .agg(
            *alias_columns(holders="count(*)", crosses="min(group_id) < max(group_id)")
        )
        .filter("crosses")
    )
    frequency_window = Window.partitionBy("doc_id", "set_id").orderBy(
        F.desc("holders"), "element"
    )
    return (
        salted_join(
            exploded,
            cross_group_elements,
            "element",
            find_hot_keys(exploded, "element"),
            "doc_id",
        )
        .withColumn("remaining", F.row_number().over(frequency_window))
        .filter(f"100L * remaining >= {percent}L * size")
        .select("element", "doc_id", "group_id", "size", "remaining")
    )


def _can_reach_threshold(percent: int, max_overlap: str, total_size: str) -> Column:
    return F.expr(
        f"100L * {max_overlap} >= {percent}L * ({total_size} - {max_overlap})"
    )
