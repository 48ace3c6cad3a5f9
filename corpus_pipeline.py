"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the input table directory. All
stages except the last preserve their input columns, including any extra ones. Every stage
processes the full text of each document and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.mixing import mix_sources, plan_mix
from feira.llm.near_duplicates import drop_near_duplicates
from feira.llm.packing import pack_sequences
from feira.llm.personal_data import fit_span_classifier, redact_personal_data
from feira.llm.queries import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, read_table
from feira.llm.tokenizing import count_tokens
from feira.llm.toxicity import drop_toxic, fit_toxicity_model
from feira.sources.scratch import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Model training also uses the ``labels`` table.

    Scores depend only on the text, so duplicate rows get the same result. Null or empty texts
    are kept.
    """
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles).

    The lowest id is kept exactly once, even if its row is duplicated. Rows with no words or no id
    are also kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists.

    No rows are dropped. Texts without PII, including null or empty ones, are unchanged.
    """
    redacted_df = redact_personal_data(docs, fit_span_classifier(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source towards its weight. Upsampled documents keep their ids.

    A null source is its own group, a null text counts as zero words, and duplicate rows get the
    same sampling decision.
    """
    return mix_sources(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into training sequences.

    A null or empty text yields a row with no sequence, and a very long text is split into chunks.
    """
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized to shared storage, so losing an executor recomputes at most
    part of one stage. Only the final output remains after the run.
    """

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir), name)
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_and_clean_up(apply_stages, "sequences")
