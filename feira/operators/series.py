"""Fill gaps in a series of consecutive integers, such as month indices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    totals: DataFrame, step: str, end: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-filled row for each missing ``step`` from the start of a series through ``end``.

    ``totals`` must be aggregated to one row per ``within`` and ``step``. Its ``end`` column holds
    the last step to include; later steps are dropped.
    """
    measures = [name for name in totals.columns if name not in (*within, step, end)]
    next_step = F.lead(step).over(Window.partitionBy(*within).orderBy(step))
    return (
        totals.filter(f"{step} <= {end}")
        .withColumn("_until", F.coalesce(next_step - 1, end))
        .withColumn("_filled", F.explode(F.sequence(step, "_until")))
        .selectExpr(
            *within,
            f"_filled AS {step}",
            *(f"if(_filled = {step}, {name}, 0) AS {name}" for name in measures),
        )
    )
