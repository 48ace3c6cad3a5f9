"""Validity intervals and point-in-time lookups.

The standard approaches put a key's whole timeline into one window partition or compare each of its
events with each of its versions. Here timelines are partitioned by day. Most work happens within a
day, and only a few boundary rows per day go to a single task to carry state across days.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.operators.skew import null_safe_isin
from feira.sources.scratch import materialize


def to_validity_intervals(
    states: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Drop consecutive duplicate states and add ``valid_to``, which is null for a key's last state.

    ``states`` has one row per ``key`` and ``valid_from``. ``tracked_cols`` use null-safe equality.
    """
    values = F.struct(*tracked_cols)
    day_window = Window.partitionBy(key, "_day").orderBy("valid_from")
    changes = (
        states.withColumn("_day", F.to_date("valid_from"))
        .withColumn("_repeats", F.equal_null(values, F.lag(values).over(day_window)))
        .filter("NOT _repeats")
        .withColumns(
            {
                "_place": F.row_number().over(day_window),
                "_next": F.lead("valid_from").over(day_window),
            }
        )
    )

    # A day's first state may duplicate the previous day's last, which then ends at the second state.
    # Only those three rows need a cross-day comparison; the rest stay partitioned by day.
    cross_day_window = Window.partitionBy(key, "_settled_in").orderBy("valid_from")
    resolved_day = F.expr("if(_place > 2 AND _next IS NOT NULL, _day, NULL)")
    return (
        changes.withColumn("_settled_in", resolved_day)
        .withColumn(
            "_repeats", F.equal_null(values, F.lag(values).over(cross_day_window))
        )
        .filter("NOT (_place = 1 AND _repeats)")
        .withColumn(
            "valid_to", F.coalesce("_next", F.lead("valid_from").over(cross_day_window))
        )
        .select(*states.columns, "valid_to")
    )


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, at: str, hot: Collection
) -> DataFrame:
    """Add two structs to each event: the ``version`` valid at event time and its key's ``latest``.

    ``versions`` has one row per ``key`` and ``valid_from``. An event that predates its key's first
    version gets that version. If the key has no versions, both structs are null. Every event is
    returned exactly once. Events and versions are unioned into one timeline, which takes a single
    shuffle; only the timelines of ``hot`` keys are also partitioned by day.
    """
    # valid_from is the first struct field, so min and max give the earliest and latest versions.
    attribute_cols = [
        name for name in versions.columns if name not in (key, "valid_from")
    ]
    version = F.struct("valid_from", *attribute_cols)
    version_starts = versions.select(
        key, F.col("valid_from").alias(at), version.alias("_start")
    )
    timeline = events.unionByName(version_starts, allowMissingColumns=True).withColumn(
        "_day", F.when(null_safe_isin(key, hot), F.to_date(at))
    )
    if hot:
        timeline = materialize(timeline, "timeline")

    window = Window.partitionBy(key, "_day").orderBy(at, F.isnull("_start"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matched = timeline.withColumns(
        {
            "_begun": F.last("_start", ignorenulls=True).over(running_window),
            "_otherwise": F.first("_start", ignorenulls=True).over(full_window),
            "latest": F.last("_start", ignorenulls=True).over(full_window),
        }
    ).filter("_start IS NULL")
    if hot:
        matched = matched.join(
            _get_day_boundary_versions(timeline, key), [key, "_day"], "left"
        ).withColumns(
            {
                "_otherwise": F.coalesce("_carried", "_otherwise"),
                "latest": F.coalesce("_latest", "latest"),
            }
        )
    return matched.selectExpr(
        *events.columns, "coalesce(_begun, _otherwise) AS version", "latest"
    )


def _get_day_boundary_versions(timeline: DataFrame, key: str) -> DataFrame:
    """For each hot key and day, return the start-of-day version and the key's latest version."""
    window = Window.partitionBy(key).orderBy("_day")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opening_version = F.coalesce(
        F.max("_closing").over(preceding_window), F.min("_opening").over(full_window)
    )
    return (
        timeline.filter("_day IS NOT NULL")
        .groupBy(key, "_day")
        .agg(*alias_columns(_opening="min(_start)", _closing="max(_start)"))
        .select(
            key,
            "_day",
            *alias_columns(
                _carried=opening_version, _latest=F.max("_closing").over(full_window)
            )
        )
    )
