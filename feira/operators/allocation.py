"""Allocate a monetary amount pro rata across the rows of a group, exact to the cent."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.functions.numbers import to_hundredths_sql, to_money
from feira.operators.skew import null_safe_isin
from feira.sources.scratch import materialize

# A row's share in cents, rounded down. Falls back to decimal only if the product overflows 64 bits.
SHARE_EXPR = """coalesce(
    try_multiply(_amount, _weight) DIV greatest(_group_weight, 1),
    CAST(_amount AS decimal(18,0)) * _weight DIV greatest(_group_weight, 1)
)"""


def allocate(
    df: DataFrame,
    output_col: str,
    *,
    key: str,
    amount: str,
    weight: str,
    last: str,
    hot: Collection,
) -> DataFrame:
    """Add ``output_col`` with each row's share of its group's ``amount``, prorated by ``weight``.

    Shares are rounded down to a cent, and are 0 if the group's total weight is zero. The row with
    the highest ``last`` gets the remainder, so a group's shares sum exactly to its amount.
    ``amount`` must be constant within a group. A null amount yields null shares.

    Group totals are computed with window functions, except for ``hot`` keys. To avoid sending a
    hot key to a single task, its totals are aggregated to one row and broadcast-joined back.
    """

    def compute_shares(
        input_df: DataFrame, with_totals: Callable[..., DataFrame]
    ) -> DataFrame:
        scaled_df = input_df.select(
            "*",
            *alias_columns(
                _amount=to_hundredths_sql(amount), _weight=to_hundredths_sql(weight)
            ),
        )
        totals_df = with_totals(
            scaled_df, _group_weight="sum(_weight)", _last=f"max({last})"
        )
        shares_df = with_totals(
            totals_df.withColumn("_share", F.expr(SHARE_EXPR)), _given="sum(_share)"
        )
        cents = f"_share + if({last} = _last, _amount - _given, 0)"
        return shares_df.select(
            *input_df.columns, to_money(f"({cents}) * 0.01").alias(output_col)
        )

    def with_window_totals(input_df: DataFrame, **aggs: str) -> DataFrame:
        over_clause = f"OVER (PARTITION BY {key})"
        return input_df.withColumns(
            {name: F.expr(f"{agg} {over_clause}") for name, agg in aggs.items()}
        )

    def with_broadcast_totals(input_df: DataFrame, **aggs: str) -> DataFrame:
        return input_df.join(
            F.broadcast(input_df.groupBy(key).agg(*alias_columns(**aggs))), key
        )

    if not hot:
        return compute_shares(df, with_window_totals)
    df = materialize(df, output_col)
    is_hot = null_safe_isin(key, hot)
    regular_df = df.filter(~is_hot)
    hot_df = df.filter(is_hot)
    return compute_shares(regular_df, with_window_totals).unionByName(
        compute_shares(hot_df, with_broadcast_totals)
    )
