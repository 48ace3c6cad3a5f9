"""Read a very large CSV file in parallel, even if its quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a split cannot tell whether it starts
inside a quoted field. However, each split can independently compute its end state for both cases,
and these transitions can be chained from the start of the file. They follow the CSV parser's
grammar, where a quote only opens a field as its first character, so the parsed records do not
depend on file size. Lines that continue a record from an earlier split are then reassigned to that
record's chunk.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.operators.sizes import broadcast_if_small, estimated_bytes
from feira.sources import scratch

# Files spanning at most this many input splits are read by a single task.
SPLITS_PER_TASK = 4

SPLIT_KEY_COLUMNS = ["file_path", "file_block_start"]

OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
ENDS_IN_QUOTED_FIELD_PATTERN = rf'\A(?:(?:{OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{OPEN_QUOTED_FIELD_PATTERN}\z'


def prepare_parallel_read(
    spark: SparkSession, paths: list[str], header: str, line_sep: str
) -> dict:
    """Return CSV reader paths and options that avoid oversized tasks, chunking files if needed."""
    text_df = spark.read.text(paths, lineSep=line_sep)
    max_bytes = SPLITS_PER_TASK * spark._jconf.filesMaxPartitionBytes()
    if (
        estimated_bytes(text_df) <= max_bytes
        or text_df.filter(f"_metadata.file_size > {max_bytes}").isEmpty()
    ):
        return {"path": paths, "multiLine": True}

    lines_df = text_df.selectExpr(
        *(f"_metadata.{name}" for name in SPLIT_KEY_COLUMNS),
        "monotonically_increasing_id() AS place",
        "value",
    )
    splits_df = scratch.materialize(_compute_quote_transitions(lines_df), "splits")
    if splits_df.filter("opens_a_field").isEmpty():
        return {"path": paths, "multiLine": False}

    folder = scratch.copy_folder(spark, "chunks")
    _assign_record_chunks(lines_df, splits_df, header).write.partitionBy("chunk").text(
        folder, lineSep=line_sep
    )
    return {"path": folder, "multiLine": True, "recursiveFileLookup": True}


def _compute_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Compute each split's end state for a start outside and a start inside a quoted field.

    Only lines containing a quote affect the state. A task holds three small values in memory for
    each such line in its split.
    """
    transition_columns = alias_columns(
        place="place",
        from_outside=F.col("value").rlike(ENDS_IN_QUOTED_FIELD_PATTERN),
        from_inside=F.concat(F.lit('"'), "value").rlike(ENDS_IN_QUOTED_FIELD_PATTERN),
    )
    transitions = F.sort_array(
        F.collect_list(
            F.when(F.col("value").contains('"'), F.struct(*transition_columns))
        )
    )

    def apply_transition(state: Column, transition: Column) -> Column:
        ends_inside = F.when(state["ends_inside"], transition["from_inside"]).otherwise(
            transition["from_outside"]
        )
        first_end = F.coalesce(
            state["first_end"], F.when(~ends_inside, transition["place"])
        )
        return F.struct(*alias_columns(ends_inside=ends_inside, first_end=first_end))

    def compute_end_state(starts_inside: bool) -> Column:
        initial_state = F.struct(
            *alias_columns(ends_inside=F.lit(starts_inside), first_end="bigint(NULL)")
        )
        return F.aggregate("steps", initial_state, apply_transition)

    state_columns = alias_columns(
        opens_a_field="array_contains(steps.from_outside, true)",
        outside=compute_end_state(starts_inside=False),
        inside=compute_end_state(starts_inside=True),
    )
    return (
        lines_df.groupBy(*SPLIT_KEY_COLUMNS)
        .agg(transitions.alias("steps"))
        .select(*SPLIT_KEY_COLUMNS, *state_columns)
    )


def _with_initial_quote_state(splits_df: DataFrame) -> DataFrame:
    """Add a ``starts_inside`` column that flags splits starting inside a quoted field.

    A split either preserves its initial state, toggles it, or resets it to a fixed value. The
    current state is therefore the value of the last reset with all later toggles applied. The
    window processes only one row per split.
    """
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    toggle_count = F.count_if(
        F.expr("outside.ends_inside AND NOT inside.ends_inside")
    ).over(file_window)
    reset_expr = "if(outside.ends_inside = inside.ends_inside, inside.ends_inside != flipped, NULL)"
    base_state = F.coalesce(
        F.last(F.expr(reset_expr), ignorenulls=True).over(file_window), F.lit(False)
    )
    return (
        splits_df.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("ends_inside", base_state != F.col("flipped"))
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
    )


def _assign_record_chunks(
    lines_df: DataFrame, splits_df: DataFrame, header: str
) -> DataFrame:
    """Partition the lines into ordered chunks of complete records, each starting with a header.

    The window processes only one row per split. Chunk names sort in record order.
    """
    boundaries_df = (
        _with_initial_quote_state(splits_df)
        .withColumn(
            "carried_until", F.expr("if(starts_inside, inside.first_end, NULL)")
        )
        .withColumn(
            "opens_chunk", F.expr("NOT starts_inside OR carried_until IS NOT NULL")
        )
        .withColumn(
            "number",
            F.expr(
                f"count_if(opens_chunk) OVER (ORDER BY {', '.join(SPLIT_KEY_COLUMNS)})"
            ),
        )
    )
    chunked_df = (
        lines_df.join(broadcast_if_small(boundaries_df), SPLIT_KEY_COLUMNS)
        .withColumn("number", F.expr("number - if(place <= carried_until, 1, 0)"))
        .select("number", "file_block_start", "place", "value")
    )
    headers_df = boundaries_df.filter("opens_chunk AND file_block_start > 0").select(
        "number", "file_block_start", F.lit(-1), F.lit(header)
    )
    return (
        chunked_df.union(headers_df)
        .withColumn("chunk", F.lpad("number", 10, "0"))
        .repartition("chunk")
        .sortWithinPartitions("chunk", "file_block_start", "place")
        .select("chunk", "value")
    )
