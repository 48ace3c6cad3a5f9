"""Test that results are unaffected by task retries, batch size and invalid UTF-8 bytes."""

from random import Random

import pytest
from pyspark import TaskContext

from feira.llm import batches
from feira.llm.near_duplicates import group_near_duplicates
from feira.llm.packing import pack_sequences
from feira.llm.substrings import remove_repeated_spans
from feira.llm.tokenizing import count_tokens
from tests.llm.corpora import make_corpus, generate_words


def packed(docs):
    return pack_sequences(count_tokens(docs))


@pytest.mark.parametrize(
    "operator", [group_near_duplicates, remove_repeated_spans, packed]
)
def test_results_are_unchanged_by_task_retries_and_small_batches(
    spark, monkeypatch, operator
):
    def fail_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    rows = [
        (doc_id, " ".join(generate_words(Random(doc_id % 9), 60 + doc_id)))
        for doc_id in range(40)
    ]
    # Deliberately append a byte that is not valid UTF-8.
    docs = make_corpus(spark, rows).selectExpr(
        "doc_id", "text || string(X'FF') AS text"
    )
    expected = sorted(operator(docs).collect())

    original_parts = batches._parts
    monkeypatch.setattr(batches, "_parts", lambda texts, _: original_parts(texts, 2000))
    assert (
        sorted(operator(docs.mapInArrow(fail_first_attempt, docs.schema)).collect())
        == expected
    )
