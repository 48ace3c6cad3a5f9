"""Deduplicate substrings across documents using a compacted de Bruijn graph.

1. :mod:`feira.llm.kmer_edges` finds each document's segments of repeated edges.
2. Self-joins merge adjacent segments into complete walks.
3. The graph branches only where a walk starts or ends. Joining each such junction to the next
   compacts the nonbranching path between them into one unitig, however many documents share it.
4. Each unitig's text is extracted once from its source, and each walk's is built from its unitigs.
5. A walk's words are removed from a document only after they are verified to match that text.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm.batches import BatchColumns, map_text_batches, select_texts
from feira.llm.columns import group_key, evaluate_once, words
from feira.llm.copies import materialize_compact
from feira.llm.kmer_edges import TEXT_BYTES_PER_BUCKET, find_repeated_segments
from feira.operators.sizes import broadcast_if_small
from feira.operators.skew import find_hot_keys, salted_join
from feira.sources.scratch import materialize_and_clean_up

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Segments can be merged only if they match on all of these columns.
ALIGNMENT_KEYS = ["doc_id", "source_id", "block", "shift"]

WORD_WITH_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")

TRIMMED_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "spans array<struct<start int, end int, source_id bigint, source_start int>>"
)


def remove_repeated_spans(
    docs: DataFrame, k: int = 13, bucket_bytes: int = TEXT_BYTES_PER_BUCKET
) -> DataFrame:
    """Remove every ``k``-word window that also occurs in a document with a smaller ``doc_id``.

    Returns, per row, ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``
    and the removed ``spans`` as word offsets, each with the location of its first occurrence. Words
    are compared without normalization, and retained words keep their trailing whitespace. Repeats
    within a document, or across rows with the same id, are preserved. Rows with a null id are never
    trimmed or used as a source. Null text stays null. ``bucket_bytes`` is the amount of text whose
    edges form one reducer's group.
    """
    texts = select_texts(docs)

    def build_candidate_spans() -> DataFrame:
        segments = materialize_compact(
            find_repeated_segments(texts, k, bucket_bytes).distinct(), "stretches"
        )
        walks = materialize_compact(_merge_adjacent_segments(segments), "walks")
        return _attach_walk_text(
            walks, _attach_unitig_text(_build_unitigs(walks), texts, k)
        )

    with _eager_shuffle_cleanup(docs.sparkSession):
        candidate_spans = materialize_and_clean_up(build_candidate_spans, "claims")
    return _trim_documents(texts.join(candidate_spans, "doc_id", "left"), k)


def _merge_adjacent_segments(segments: DataFrame) -> DataFrame:
    """Build walks by pairing each segment with no predecessor to the next with no successor."""
    left = segments.alias("own")
    right = segments.alias("other")
    same_alignment = " AND ".join(
        f"own.{name} = other.{name}" for name in ALIGNMENT_KEYS
    )
    has_predecessor = F.expr(
        f"{same_alignment} AND other.head < own.head AND own.head <= other.tail"
    )
    has_successor = F.expr(
        f"{same_alignment} AND other.head <= own.tail AND own.tail < other.tail"
    )
    heads = left.join(right, has_predecessor, "left_anti").drop("tail")
    tails = left.join(right, has_successor, "left_anti").drop("head")
    endpoints = heads.join(tails, ALIGNMENT_KEYS).filter("head < tail")
    return endpoints.groupBy(*ALIGNMENT_KEYS, "head").agg(F.min("tail").alias("tail"))


def _build_unitigs(walks: DataFrame) -> DataFrame:
    """Return the paths between consecutive junctions that are covered by at least one walk."""
    node_window = Window.partitionBy("source_id", "block").orderBy("node")
    junctions = (
        walks.selectExpr(
            "source_id", "block", "stack(2, head, 1, tail, -1) AS (node, entering)"
        )
        .groupBy("source_id", "block", "node")
        .agg(F.sum("entering").alias("entering"))
        .withColumns(
            {
                "walks": F.sum("entering").over(node_window),
                "turn": F.row_number().over(node_window),
            }
        )
    )
    heads = junctions.filter("walks > 0").selectExpr(
        "source_id", "block", "turn", "node AS head"
    )
    tails = junctions.selectExpr(
        "source_id", "block", "turn - 1 AS turn", "node AS tail"
    )
    return heads.join(tails, ["source_id", "block", "turn"]).drop("turn")


def _attach_unitig_text(unitigs: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Group unitigs by source block, adding each edge's first word and the last node's text."""
    unitigs_by_source = materialize_compact(
        unitigs.groupBy("source_id", "block")
        .agg(*alias_columns(unitigs="sort_array(collect_list(struct(head, tail)))"))
        .groupBy("source_id")
        .agg(*alias_columns(blocks="collect_list(struct(block, unitigs))")),
        "unitigs",
    )

    def add_block_text(source_words: Column) -> Column:
        def add_text(unitig: Column) -> Column:
            head, tail = unitig["head"], unitig["tail"]
            label = F.array_join(F.slice(source_words, head + 1, tail - head), " ")
            last_node = F.array_join(F.slice(source_words, tail + 1, k - 1), " ")
            return unitig.withField("label", label).withField("last_node", last_node)

        return F.transform(
            "blocks",
            lambda block: block.withField(
                "unitigs", F.transform(block["unitigs"], add_text)
            ),
        )

    sources = texts.toDF("source_id", "text").join(
        broadcast_if_small(unitigs_by_source), "source_id"
    )
    blocks_with_text = sources.select(
        "source_id", F.inline(evaluate_once(words("text"), add_block_text))
    )
    return blocks_with_text.select(
        group_key("source_id", "block").alias("place"), "unitigs"
    ).distinct()


def _attach_walk_text(walks: DataFrame, unitigs: DataFrame) -> DataFrame:
    """Return each document's candidate duplicate spans, one per walk, with their source text."""
    keyed_walks = walks.withColumn("place", group_key("source_id", "block"))
    walk_unitigs_expr = (
        "filter(unitigs, unitig -> unitig.head >= head AND unitig.tail <= tail)"
    )
    candidate_fields = alias_columns(
        start="head - shift",
        source_id="source_id",
        source_start="head",
        spelling="binary(concat_ws(' ', followed.label, element_at(followed, -1).last_node))",
    )
    return (
        salted_join(
            keyed_walks, unitigs, "place", find_hot_keys(keyed_walks, "place"), "doc_id"
        )
        .withColumn("followed", F.expr(walk_unitigs_expr))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct(*candidate_fields))).alias("claims"))
    )


def _trim_documents(docs_with_candidates: DataFrame, k: int) -> DataFrame:
    def trim_batch(batch: pa.RecordBatch) -> BatchColumns:
        inputs = zip(
            batch["text"].cast(pa.binary()).to_pylist(), batch["claims"].to_pylist()
        )
        outputs = zip(
            *(
                _remove_repeated_spans(text, candidates or [], k)
                for text, candidates in inputs
            )
        )
        names = ("text", "n_words", "n_removed", "spans")
        return {"doc_id": batch["doc_id"]} | dict(zip(names, outputs))

    return map_text_batches(docs_with_candidates, trim_batch, TRIMMED_SCHEMA)


def _remove_repeated_spans(
    text: bytes | None, candidates: list[dict], k: int
) -> tuple[bytes | None, int, int, list]:
    doc_words = (text or b"").split()
    spans = sorted(
        {
            span
            for candidate in candidates
            for span in _verify_span(doc_words, k, **candidate)
        }
    )
    keep_mask = bytearray([True]) * len(doc_words)
    for start, end, _, _ in spans:
        keep_mask[start:end] = bytes(end - start)
    if spans:
        text = b"".join(compress(WORD_WITH_WHITESPACE_PATTERN.findall(text), keep_mask))
    return text, len(doc_words), keep_mask.count(False), spans


def _verify_span(
    doc_words: list[bytes],
    k: int,
    start: int,
    source_id: int,
    source_start: int,
    spelling: bytes,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the whole candidate span on an exact match, otherwise its matching k-word windows."""
    source_words = spelling.split()
    if (
        len(source_words) >= k
        and doc_words[start : start + len(source_words)] == source_words
    ):
        yield start, start + len(source_words), source_id, source_start
        return
    for offset in range(len(source_words) - k + 1):
        if (
            doc_words[start + offset : start + offset + k]
            == source_words[offset : offset + k]
        ):
            yield start + offset, start + offset + k, source_id, source_start + offset


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each query instead of at a later garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
