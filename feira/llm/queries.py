"""Queries that run each corpus operator with production settings on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm.columns import words
from feira.llm.languages import fit_language_model, identify_languages
from feira.llm.mixing import sample_copy_counts, plan_mix
from feira.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from feira.llm.packing import pack_sequences
from feira.llm.personal_data import find_personal_data, fit_span_classifier
from feira.llm.personal_data_labelers import RECOGNIZERS, PII_TYPES
from feira.llm.quality import evaluate_quality
from feira.llm.substrings import remove_repeated_spans
from feira.llm.token_counts import compute_length_histogram
from feira.llm.tokenizing import count_tokens
from feira.llm.top_k import quantize_embedding, top_k_inner_products
from feira.llm.toxicity import fit_toxicity_model, score_toxicity
from feira.sources import files

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)

# Hold out a third of the documents, selected by id, for model evaluation.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
HELD_OUT_EXPR = f"coalesce({IS_HELD_OUT}, false) AS held_out"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on five-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and switch count. Training excludes the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(f"NOT {IS_HELD_OUT}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id",
        HELD_OUT_EXPR,
        "lang_pred",
        "score",
        "greatest(size(spans) - 1, 0) AS n_switches",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Training excludes the labels of the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return score_toxicity(docs, fit_toxicity_model(docs, labels)).selectExpr(
        "doc_id",
        HELD_OUT_EXPR,
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus a list of all spans."""

    def format_spans(spans: Column | str) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            text = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "text"
            )
            return F.struct(
                F.array_position(F.lit(list(PII_TYPES)), span["kind"]),
                span["start"],
                text,
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    docs = read_table(spark, data_dir, "documents")
    count_exprs = {
        f"n_{recognizer.kind}": f"bigint(size(filter(base, span -> span.kind = '{recognizer.kind}')))"
        for recognizer in RECOGNIZERS
        if recognizer.is_base
    }
    return (
        find_personal_data(docs, fit_span_classifier(docs))
        .withColumn("base", F.expr("filter(spans, span -> span.is_base)"))
        .select(
            "doc_id",
            *alias_columns(
                **count_exprs,
                base_sha256=F.sha2(format_spans("base"), 256),
                spans=format_spans("spans"),
            ),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution (at most two copies) to a mix of 150% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return sample_copy_counts(docs, plan_mix(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it meets its language and source thresholds."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_signals, ',') AS failed_signals",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every fiftieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding("embedding", 256).alias("vector")
    )
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_lengths(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return a histogram of document token counts with totals, quantiles and truncation stats."""
    return compute_length_histogram(
        count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign each document's tokens to positions in packed sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and a digest of the result."""
    trimmed = remove_repeated_spans(read_table(spark, data_dir, "documents"), k=13)
    digest = F.sha2(F.array_join(words("text"), " "), 256)
    return trimmed.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
