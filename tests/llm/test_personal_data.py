"""Test PII detection against a Python regex reference. All names, numbers and keys are synthetic."""

import hashlib
import re
from random import Random

import pytest

from feira.llm import queries
from feira.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
)
from tests.comparing import collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_corpus,
    get_physical_plan,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = (
    *"@.-+_() \n🙂é%a0",
    *(
        "ann@ex.org",
        "1.2.3.4",
        "256",
        "0000000000017",
        "4111 1111 1111 1111",
        "+49 30 1234",
        "99",
    ),
)


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (*match.span(), pii_type)
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_span_classifier(make_corpus(spark, []))


def test_base_spans_are_valid_leftmost_regex_matches(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)
    ]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"]
    docs = make_corpus(spark, enumerate(texts))
    spans_by_doc = collect_by_key(
        find_personal_data(docs, fit_span_classifier(docs)), "doc_id", "spans"
    )
    for doc_id, text in enumerate(texts):
        assert [span[:3] for span in spans_by_doc[doc_id] if span.is_base] == sorted(
            find_reference_spans(text)
        ), text


def test_long_runs_and_many_spans_take_linear_time(spark, untrained):
    runs = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 150_000,
        "A" * 300_000,
        "x@" + "y." * 150_000,
    ]
    docs = make_corpus(spark, enumerate([*runs, "é a@b.org " * 8_000]))
    redacted = collect_by_key(redact_personal_data(docs, untrained), "doc_id", "text")
    assert redacted == dict(enumerate([*runs[:4], "[EMAIL].", "é [EMAIL] " * 8_000]))


def test_labelers_detect_spans_by_gazetteer_and_context(spark):
    expected = {
        "Dear Maria Silva, hello": "Dear [NAME], hello",
        "call me on 555-123-4567": "call me on [PHONE]",
        "write to ann [at] example [dot] org": "write to [EMAIL]",
        "she lives at 12 Elm Street": "she lives at [ADDRESS]",
        "born on 1990-02-03, SSN 123-45-6789": "born on [BIRTHDAY], SSN [IDENTITY]",
        "IBAN DE89 3704 0044 0532 0130 00": "IBAN [ACCOUNT]",
        f'token = "{"0f" * 20}"': 'token = "[SECRET]"',
        "🙂 +1 (609) 555-0100, 4111111111111111@ex.org": "🙂 [PHONE], [CARD]",
    }
    non_pii_texts = [
        "the Public License",
        f"commit {'0f' * 20}",
        "on 2020-02-03",
        "9876543210987655",
        None,
    ]
    expected |= {text: text for text in non_pii_texts}
    docs = make_corpus(spark, [(None, text, text) for text in expected] * 2)
    redacted = redact_personal_data(docs, fit_span_classifier(docs))
    assert (redacted.columns, redacted.count()) == (docs.columns, 2 * len(expected))
    assert dict(redacted.select("lang", "text").collect()) == expected


def test_labeler_contradicted_by_corpus_is_downweighted(spark, untrained):
    docs = make_corpus(
        spark, [(doc_id, "mail ann@example.test now") for doc_id in range(200)]
    )
    reliabilities = fit_span_classifier(docs).reliabilities
    assert reliabilities["gazetteer"] == 0.5 < untrained.reliabilities["gazetteer"]
    assert reliabilities["cue"] > 0.98


def test_query_hashes_base_spans_without_python_udfs_or_shuffle(spark, medium_shop):
    texts = collect_by_key(
        queries.read_table(spark, medium_shop, "documents"), "doc_id", "text"
    )
    result = queries.personal_data(spark, medium_shop)
    assert_no_python_udfs(result)
    assert "Exchange" not in get_physical_plan(result)
    for row in result.collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        entries = [f"{pii_type}:{start}:{end}" for start, end, pii_type in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[2] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        )
        assert [entry for entry in row.spans.split(",") if entry in entries] == entries
    assert not texts
