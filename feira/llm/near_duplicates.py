"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Exact duplicates are collapsed first, so each distinct text is compared only once.
2. Texts that match in an LSH band of their SuperMinHash signatures share a bucket.
3. Each bucket's members are verified against the bucket centre rather than pairwise, and
   union-find turns the verified edges into connected components.
4. Buckets whose non-centre members are already in one component need no more work. Members of the
   remaining buckets go through an exact prefix filter, which compares large blocks in tiles, and
   the resulting candidate pairs are verified too.

No bucket is capped, skipped or expanded into all its pairs.
"""

from dataclasses import dataclass
from functools import lru_cache
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm.batches import (
    BatchColumns,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    select_texts,
)
from feira.llm.copies import materialize_compact
from feira.llm.prefix_filter import find_cross_group_pairs
from feira.llm.superminhash import compute_band_keys, compute_shingle_sets, signatures
from feira.llm.union_find import union_find
from feira.operators.sizes import broadcast_if_small
from feira.operators.skew import find_hot_keys_by_column, find_hot_keys, salted_join
from feira.sources.scratch import materialize_and_clean_up


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``width``-word shingles reaches ``percent``.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no LSH band.
    """

    percent: int = 80
    width: int = 5
    slots_per_band: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError("The similarity must lie between 0 and 100 percent.")

    @property
    def bands(self) -> int:
        return ceil(
            log(self.miss_rate) / log1p(-((self.percent / 100) ** self.slots_per_band))
        )


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Only ASCII letters are lowercased. A text shorter than the shingle width forms a single shingle.
    A null or blank text has no shingles and matches nothing. Rows that share an id are one document,
    which can match through any of its texts. A row with a null id is kept and has no component.
    """
    texts = select_texts(docs)

    def build_components() -> DataFrame:
        doc_signatures = materialize_compact(
            _compute_signatures(texts, likeness), "signatures"
        )
        eligible_docs = doc_signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        unique_docs = materialize_compact(
            eligible_docs.groupBy("digest").agg(
                *alias_columns(first_id="min(doc_id)", bands="first(bands)")
            ),
            "originals",
        )
        exact_duplicates = salted_join(
            eligible_docs,
            unique_docs.drop("bands"),
            "digest",
            find_hot_keys(eligible_docs, "digest"),
            "doc_id",
        ).filter("doc_id != first_id")
        edges = _find_near_duplicate_edges(unique_docs, texts, likeness).union(
            exact_duplicates.select("doc_id", "first_id")
        )
        return _assign_group_ids(doc_signatures, union_find(edges)).selectExpr(
            "doc_id",
            "n_shingles",
            "group_id AS component_id",
            "doc_id <=> group_id AS kept",
        )

    return materialize_and_clean_up(build_components, "near_duplicates")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows are also deduplicated on id and text, treating nulls as equal. This only involves rows with
    a repeated id, so other texts are not shuffled as long as the dropped ids can be broadcast.
    """

    def join_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids), docs["doc_id"].eqNullSafe(ids["doc_id"]), how
        )

    flagged_ids = materialize_compact(
        group_near_duplicates(docs, likeness)
        .groupBy("doc_id")
        .agg(*alias_columns(kept="bool_and(kept)", is_repeated="count(*) > 1"))
        .filter("is_repeated OR NOT kept"),
        "exceptions",
    )
    unique_rows = join_ids(flagged_ids, "left_anti")
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = join_ids(materialize_compact(repeated_ids, "repeated"), "left_semi")
    return unique_rows.union(repeated_rows.dropDuplicates(["doc_id", "text"]))


def _compute_signatures(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> BatchColumns:
        sizes, shingles = compute_shingle_sets(batch["text"], likeness.width)
        minhashes = signatures(
            sizes, shingles, likeness.bands * likeness.slots_per_band
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "n_shingles": sizes,
            "bands": compute_band_keys(minhashes, likeness.bands),
        }

    schema = "doc_id bigint, digest string, n_shingles bigint, bands array<bigint>"
    return map_text_batches(
        texts.withColumn("digest", F.sha2("text", 256)), hash_batch, schema
    )


def _find_near_duplicate_edges(
    unique_docs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough edges between distinct texts to connect all similar pairs that share a bucket."""
    members = _find_shared_buckets(unique_docs)
    candidates = materialize_compact(
        _filter_texts_by_id(texts, members.select("doc_id")).distinct(), "candidates"
    )
    non_centres = members.filter("doc_id != centre")
    components = union_find(
        _verify_candidate_pairs(
            non_centres.select("centre", "doc_id").distinct(), candidates, likeness
        )
    )

    grouped = materialize_compact(
        _assign_group_ids(non_centres.filter("members > 2"), components), "grouped"
    )
    mixed_buckets = (
        grouped.groupBy("bucket")
        .agg(*alias_columns(mixed="min(group_id) < max(group_id)"))
        .filter("mixed")
    )
    unresolved = salted_join(
        grouped, mixed_buckets, "bucket", find_hot_keys(grouped, "bucket"), "doc_id"
    )
    shingle_sets = _build_shingle_sets(
        _filter_texts_by_id(candidates, unresolved.select("doc_id", "group_id")),
        likeness.width,
    )
    return components.union(
        _verify_candidate_pairs(
            find_cross_group_pairs(shingle_sets, likeness.percent), candidates, likeness
        )
    )


def _find_shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return one row per member of each multi-member bucket, with the bucket's size and ``centre``.

    The centre is the member with the largest total bucket size. Among edited copies of a text this
    is the least edited one, which is the most likely to match each of the others.
    """
    entries = unique_docs.selectExpr("first_id AS doc_id", "explode(bands) AS bucket")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(*alias_columns(members="count(*)"))
        .filter("members > 1")
    )
    members = salted_join(
        entries, shared_buckets, "bucket", find_hot_keys(entries, "bucket"), "doc_id"
    )
    total_bucket_size = F.sum("members").over(Window.partitionBy("doc_id"))
    members = materialize_compact(
        members.withColumn("company", total_bucket_size), "members"
    )
    centres = members.groupBy("bucket").agg(
        *alias_columns(centre="min_by(doc_id, (-company, doc_id))")
    )
    with_centres = salted_join(
        members, centres, "bucket", find_hot_keys(members, "bucket"), "doc_id"
    )
    return materialize_compact(with_centres.drop("company"), "centred")


def _filter_texts_by_id(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(materialize_compact(ids.distinct(), "wanted")), "doc_id"
    )


def _assign_group_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("group_id", F.coalesce("root", "doc_id")).drop("root")


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> BatchColumns:
        sizes, shingles = compute_shingle_sets(batch["text"], width)
        elements = to_list_array(shingles.view(np.int64), lengths_to_offsets(sizes))
        return {
            "doc_id": batch["doc_id"],
            "group_id": batch["group_id"],
            "elements": elements,
        }

    return map_text_batches(
        texts, shingle_batch, "doc_id bigint, group_id bigint, elements array<bigint>"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity meets the threshold, comparing words, not hashes."""
    pairs = materialize_compact(pairs.toDF("one", "other"), "pairs")
    hot_keys = find_hot_keys_by_column(pairs, "one", "other")
    pairs = salted_join(
        pairs, texts.toDF("one", "one_text"), "one", hot_keys["one"], "other"
    )
    pairs = salted_join(
        pairs, texts.toDF("other", "text"), "other", hot_keys["other"], "one"
    )

    def verify_batch(batch: pa.RecordBatch) -> BatchColumns:
        @lru_cache(maxsize=8)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(likeness.width, len(words)))
                    )
                )
            )

        def meets_jaccard_threshold(left: set, right: set) -> bool:
            overlap = len(left & right)
            return (
                100 * overlap
                >= likeness.percent * (len(left) + len(right) - overlap)
                > 0
            )

        text_columns = (
            batch[name].cast(pa.binary()).to_pylist() for name in ("one_text", "text")
        )
        matches = batch.filter(
            [
                meets_jaccard_threshold(get_shingles(a), get_shingles(b))
                for a, b in zip(*text_columns)
            ]
        )
        return {"one": matches["one"], "other": matches["other"]}

    return map_text_batches(pairs, verify_batch, "one bigint, other bigint")
