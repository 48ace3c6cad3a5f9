"""Utilities for running NumPy on size-bounded Arrow batches, including vectorized tokenization."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Arrow rejects invalid UTF-8, so convert invalid bytes to replacement characters first.
VALID_UTF8_EXPR = "make_valid_utf8(string(text))"

# Bytes of text a task processes at a time. A batch can exceed this by at most one document.
TEXT_BYTES_PER_BATCH = 4 * 1024 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

BatchColumns = Mapping[str, pa.Array | np.ndarray | list]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as valid UTF-8, as every operator expects."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{VALID_UTF8_EXPR} AS text")


def arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_text_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], BatchColumns],
    schema: StructType | str,
    text_bytes: int = TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Apply a function to batches with about ``text_bytes`` of ``text``, without splitting rows."""
    _limit_arrow_batches(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _parts(batch["text"], text_bytes):
                yield pa.RecordBatch.from_pydict(function(batch[chunk]), output_schema)
            free_unused_memory()

    apply.__name__ = function.__name__
    return rows.mapInArrow(apply, schema)


def free_unused_memory() -> None:
    """Release unused Arrow memory so that a reused worker does not retain its peak allocation."""
    pa.default_memory_pool().release_unused()


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorized predicate on ``text``. No other column leaves the JVM."""
    _limit_arrow_batches(docs.sparkSession)

    @F.arrow_udf("boolean")
    def passes_filter(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    predicate(texts[chunk])
                    for chunk in _parts(texts, TEXT_BYTES_PER_BATCH)
                ]
            )
        )

    return docs.where(passes_filter(F.expr(VALID_UTF8_EXPR)))


def _parts(texts: pa.Array, text_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return starmap(
        slice,
        pairwise(find_run_boundaries(lengths_to_offsets(sizes)[:-1] // text_bytes)),
    )


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suited to text, unless the session already has one."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, TEXT_BYTES_PER_BATCH)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_each(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in reading order.

    For each word, ``entries`` holds its index in ``vocabulary``, ``rows`` the index of its text
    and ``positions`` its zero-based position within that text.
    """

    vocabulary: pa.Array
    entries: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    n_texts: int

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        positions = np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows))[rows]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), rows, positions, len(texts)
        )

    def letters_only(self) -> "Words":
        """Lowercase the words and strip non-letters, dropping any word that has no letters."""
        stripped = pc.replace_substring_regex(self.vocabulary, r"^\PL+|[^\pL\pM]+", "")
        encoded = pc.utf8_lower(stripped).dictionary_encode()
        has_letters = pc.binary_length(stripped).to_numpy()[self.entries] > 0
        entries = encoded.indices.to_numpy()[self.entries[has_letters]]
        return Words(
            encoded.dictionary,
            entries,
            self.rows[has_letters],
            self.positions[has_letters],
            self.n_texts,
        )

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word ``values`` for each text, or count its words if ``values`` is omitted."""
        return np.bincount(self.rows, values, minlength=self.n_texts)

    def window_hashes(self, width: int, count: int = 1) -> list[np.ndarray]:
        """Compute ``count`` independent hashes of the ``width``-word window starting at each word.

        Windows are truncated at the end of their text.
        """
        padded_indices = np.arange(len(self.rows)) + self.rows * width
        length = len(self.rows) + self.n_texts * width
        padded_hashes = np.zeros(length + width, np.uint64)
        padded_hashes[padded_indices] = hash_each(self.vocabulary)[self.entries]
        hashes = []
        for seed in range(1, count + 1):
            state = np.full(length, seed * SPLITMIX_GAMMA % 2**64, np.uint64)
            for offset in range(width):
                state ^= padded_hashes[offset : offset + length]
                state *= SPLITMIX_MULTIPLIERS[0]
                state ^= state >> 32
            hashes.append(state[padded_indices])
        return hashes
