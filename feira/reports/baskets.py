"""Market basket analysis: products frequently bought together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.operators.skew import find_hot_keys_by_column, find_hot_keys, salted_join
from feira.plans.calendars import ALL_TIME, Period
from feira.plans.stars import item_star
from feira.sources.scratch import materialize, materialize_and_clean_up

PAIR_COLUMNS = ("product_id", "other_product_id")
SYMMETRIC_PAIRS_EXPR = (
    f"stack(2, one, other, other, one) AS ({', '.join(PAIR_COLUMNS)})"
)


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2, period: Period = ALL_TIME
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, in both directions.

    ``confidence`` is the fraction of the first product's orders that also contain the other.
    ``lift`` is the confidence divided by the other product's support (its share of all orders).
    """

    def build_report() -> DataFrame:
        items = item_star(spark, data_dir, period).facts("product_id")
        basket_items = materialize(
            items.select("order_id", "product_id").distinct(), "baskets"
        )
        basket_sizes = materialize(
            basket_items.groupBy("order_id").agg(*alias_columns(size="count(*)")),
            "sizes",
        )
        frequent_pairs = _find_frequent_pairs(basket_items, basket_sizes, min_orders)
        pairs = materialize(
            frequent_pairs.selectExpr(SYMMETRIC_PAIRS_EXPR, "orders_together"), "pairs"
        )

        order_counts = basket_items.groupBy("product_id").count()
        hot_keys = find_hot_keys_by_column(pairs, *PAIR_COLUMNS)
        for join_key, salt_col in (PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
            counts = order_counts.toDF(join_key, join_key.replace("_id", "_orders"))
            pairs = salted_join(
                pairs, counts, join_key, hot_keys[join_key], spread_by=salt_col
            )
        return pairs.selectExpr(
            *PAIR_COLUMNS,
            "orders_together",
            "product_orders",
            "other_product_orders",
            "orders_together / product_orders AS confidence",
            f"confidence / (other_product_orders / {basket_sizes.count()}) AS lift",
        )

    return materialize_and_clean_up(build_report, "bought_together")


def _find_frequent_pairs(
    basket_items: DataFrame, basket_sizes: DataFrame, min_orders: int
) -> DataFrame:
    """Return the pairs ``one`` < ``other`` whose ``orders_together`` is at least ``min_orders``.

    A frequent pair must also co-occur outside the ``min_orders - 1`` largest baskets of either
    product. Those baskets are therefore only used for lookups, not for candidate generation, which
    avoids a quadratic blowup on a single very large order.
    """
    items_with_size = salted_join(
        basket_items,
        basket_sizes,
        "order_id",
        find_hot_keys(basket_items, "order_id"),
        "product_id",
    )
    rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("size"), "order_id")
    )
    largest_basket_items = materialize(
        items_with_size.withColumn("rank", rank)
        .filter(F.col("rank") < min_orders)
        .select(basket_items.columns),
        "largest",
    )
    remaining_items = materialize(
        basket_items.join(largest_basket_items, basket_items.columns, "left_anti"),
        "others",
    )
    candidates = materialize(
        remaining_items.toDF("order_id", "one")
        .join(remaining_items.toDF("order_id", "other"), "order_id")
        .filter("one < other")
        .groupBy("one", "other")
        .count(),
        "candidates",
    )
    largest_basket_counts = (
        candidates.selectExpr("one", "other", SYMMETRIC_PAIRS_EXPR)
        .join(largest_basket_items, "product_id")
        .join(
            basket_items.toDF("order_id", PAIR_COLUMNS[1]),
            ["order_id", PAIR_COLUMNS[1]],
            "left_semi",
        )
        .groupBy("one", "other")
        .agg(*alias_columns(count="count(DISTINCT order_id)"))
    )
    grouped_pairs = candidates.union(largest_basket_counts).groupBy("one", "other")
    return grouped_pairs.agg(*alias_columns(orders_together="sum(count)")).filter(
        f"orders_together >= {min_orders}"
    )
