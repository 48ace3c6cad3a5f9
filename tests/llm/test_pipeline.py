"""End-to-end pipeline tests on a synthetic corpus seeded with known cases."""

from collections import Counter
from pathlib import Path
from random import Random

import corpus_pipeline
from feira.llm.packing import SEQUENCE_COSTS
from feira.llm.tokenizing import count_tokens
from feira.sources import scratch
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_words
from tests.llm.test_packing import validate_and_unpack

TOXIC, COPIES = range(0, 120, 10), (200, 201)


def write_documents(spark, data_dir: Path, rows: list[tuple]) -> str:
    docs = make_corpus(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = docs.filter("doc_id < 60").selectExpr(
        "doc_id", "int(doc_id % 10 = 0) AS toxic"
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def make_pipeline_rows() -> list[tuple]:
    texts = {
        doc_id: " ".join(generate_words(Random(doc_id), 70)) for doc_id in range(120)
    }
    texts |= {doc_id: texts[doc_id] + " you stupid idiot" for doc_id in TOXIC}
    texts |= {200: texts[1], 201: texts[2] + " more", 3: texts[3] + " ann@example.org"}
    texts |= enumerate(EDGE_CASE_TEXTS, 300)
    rows = [
        (doc_id, text, "en", ("web", None)[doc_id % 2])
        for doc_id, text in texts.items()
    ]
    return [*rows, rows[4], (None, "no id", None, "web")]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name: str, stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*pair) for pair in corpus_pipeline.STAGES],
    )
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    chunks = corpus_pipeline.run(
        spark, write_documents(spark, tmp_path, make_pipeline_rows())
    ).collect()
    assert len(set(checkpoint_dir.glob("*/*")) - existing_checkpoints) == 1

    raw, non_toxic, deduplicated, redacted, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_inputs.values()
    )
    assert raw - non_toxic == Counter(TOXIC)
    assert non_toxic - deduplicated == Counter([*COPIES, 4])
    (redacted_row,) = set(stage_inputs["mixing"]) - set(stage_inputs["personal_data"])
    assert redacted == deduplicated and redacted_row.text.endswith(" [EMAIL]")
    assert redacted_row.n_chars == len(redacted_row.text)
    assert set(stage_inputs["packing"]) <= set(stage_inputs["mixing"])
    assert 1.4 < mixed.total() / deduplicated.total() < 1.6
    token_counts = count_tokens(
        make_corpus(spark, [row[:2] for row in stage_inputs["packing"]])
    )
    assert validate_and_unpack(chunks, SEQUENCE_COSTS) == Counter(
        map(tuple, token_counts.collect())
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).isEmpty()
