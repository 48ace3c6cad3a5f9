"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the path length, and the edge count never grows. This version
never builds adjacency lists: each node's minimum neighbour is aggregated and joined with salting.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.operators.skew import find_hot_keys, salted_join
from feira.sources.scratch import materialize, materialize_and_clean_up


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots and nodes that only have self-loops are omitted.
    """
    src_col, dst_col = edges.columns
    links = materialize(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct(),
        "links",
    )
    if not _is_star_forest(links):
        links = materialize_and_clean_up(partial(_contract_to_stars, links), "stars")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _contract_to_stars(links: DataFrame) -> DataFrame:
    links = _small_star(_large_star(links))
    return links if _is_star_forest(links) else _contract_to_stars(links)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is a root (no lower neighbour) or a leaf (one neighbour, lower)."""
    edges_by_node = _symmetrize_edges(links).groupBy("node")
    degrees = edges_by_node.agg(
        F.count_if(F.col("neighbour") < F.col("node")).alias("lower"),
        F.count("*").alias("all"),
    )
    return degrees.filter((F.col("lower") > 0) & (F.col("all") > 1)).isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the lowest node in its neighbourhood."""
    min_neighbours = links.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = salted_join(
        links, min_neighbours, "low", find_hot_keys(links, "low"), "high", "left"
    )
    relinked = joined.select("high", F.coalesce("lowest", "low").alias("low"))
    return materialize(relinked.distinct(), "links")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and its lower neighbours, to the lowest of those neighbours."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = salted_join(
        links, min_neighbours, "high", find_hot_keys(links, "high"), "low"
    )
    node_to_relink = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    relinked = joined.select(node_to_relink.alias("high"), F.col("lowest").alias("low"))
    return materialize(relinked.distinct(), "links")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    directions = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour")),
    )
    return links.select(F.inline(directions))
