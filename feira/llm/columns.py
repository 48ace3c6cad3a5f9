"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def group_key(*columns: str) -> Column:
    """Encode columns as a single non-null string, for use as a null-safe join key."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. cumulative sum or max) in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at(value: Column, index: Column) -> Column:
            return F.when(
                index >= stride, combine(acc[index - stride], value)
            ).otherwise(value)

        return F.transform(acc, combine_at)

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(levels, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return evaluate_once(values, scan)
