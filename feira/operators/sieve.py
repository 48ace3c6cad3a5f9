"""Map-side Bloom filtering to avoid shuffling rows unnecessarily.

The filter is built from key hashes and stored as a table of 64-bit slots, capped at the broadcast
threshold. It has no false negatives, but its false positive rate grows with the number of keys.
An exact join or ranking must follow, so the filter affects performance but never results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.operators.sizes import get_broadcast_threshold, fits_broadcast

SLOT_BYTES = 16

# Each key sets three bits, each selected by six bits of its hash. The other bits select the slot.
BIT_SHIFTS = (0, 6, 12)
SLOT_SHIFT = 18

# With up to this many keys per slot, the false positive rate is at most about 6%.
KEYS_PER_SLOT = 10


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and the table is too large to broadcast."""
    return get_broadcast_threshold(df) >= SLOT_BYTES and not fits_broadcast(df)


def fits_bloom_filter(keys_df: DataFrame) -> bool:
    """Return whether the keys fit a Bloom filter with few false positives. Triggers a count."""
    return keys_df.count() <= KEYS_PER_SLOT * (
        get_broadcast_threshold(keys_df) // SLOT_BYTES
    )


def hash_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash each row's key. Equal keys of the same types get the same hash, including nulls."""
    return df.select(F.xxhash64(*key).alias("_print"))


def find_duplicate_key_hashes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        hash_keys(df, key)
        .groupBy("_print")
        .count()
        .filter("count > 1")
        .select("_print")
    )


def join_bloom_filter(
    df: DataFrame, key: Sequence[str], key_hashes: DataFrame, how: str
) -> DataFrame:
    """Keep rows that match (``left_semi``) or miss (``left_anti``) a filter of ``key_hashes``.

    With ``left``, return all rows and flag the matches in ``_caught``.
    """
    num_slots = get_broadcast_threshold(df) // SLOT_BYTES

    def build_slot_and_mask(hash_expr: str) -> tuple[str, str]:
        bits = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in BIT_SHIFTS
        )
        return (
            f"pmod(shiftright({hash_expr}, {SLOT_SHIFT}), {num_slots})",
            f"({' | '.join(bits)})",
        )

    slot, mask = build_slot_and_mask("_print")
    bloom_filter = key_hashes.groupBy(*alias_columns(_slot=slot)).agg(
        *alias_columns(_bits=f"bit_or({mask})")
    )
    slot, mask = build_slot_and_mask(f"xxhash64({', '.join(key)})")
    might_contain = F.expr(f"{slot} = _slot AND (_bits & {mask}) = {mask}")
    joined = df.join(F.broadcast(bloom_filter), might_contain, how)
    if how == "left":
        return joined.select(*df.columns, F.isnotnull("_slot").alias("_caught"))
    return joined


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a definitely unique key and possible duplicates. No key is in both."""
    duplicate_hashes = find_duplicate_key_hashes(df, key)
    unique_rows, candidates = (
        join_bloom_filter(df, key, duplicate_hashes, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows, candidates


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a cheaply computed superset of the rows that match ``keys_df`` on its columns."""
    key = keys_df.columns
    if not should_use_bloom_filter(df) or df.select(*key).dtypes != keys_df.dtypes:
        return df
    return join_bloom_filter(df, key, hash_keys(keys_df, key), "left_semi")
