"""Find candidate PII spans and collect votes from regex, gazetteer and context labelers.

All patterns run in time linear in the text length: their quantifiers are possessive, and none
retries inside a run of characters on which it has already failed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm.columns import evaluate_once, null_to_empty, prefix_scan

CONTEXT_CHARACTERS = 32

# Gazetteers: common email TLDs, calling codes, card issuer prefixes, IBAN country codes,
# API key prefixes of well-known services, given names and street suffixes.
EMAIL_TLDS = "br com de edu es eu fr gov info io it net nl org uk".split()
CALLING_CODES = (
    "1 7 20 27 30 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 81 86 91 351".split()
)
ISSUER_PREFIXES = "2[2-7] 34 35 37 4 5[1-5] 6011 62 65".split()
IBAN_COUNTRY_CODES = "AT BE BR CH DE DK ES FI FR GB IE IT NL NO PL PT SE".split()
API_KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb-".split()
GIVEN_NAMES = (
    "Ahmed Alice Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emma Fatima "
    "Francisco Hans James Jane Jean Jennifer João John José Joseph Juan Julia Klaus Laura Linda "
    "Lucas Maria María Marie Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Richard "
    "Robert Sarah Sophie Susan Thomas Ursula William"
).split()
STREET_SUFFIXES = (
    "Ave Avenue Blvd Boulevard Drive Lane Rd Road Square St Street Way".split()
)

# Context words suggesting that the following number or code is not a personal identifier.
NEGATIVE_CUES = (
    "build checksum commit hash invoice isbn order release serial sku version".split()
)


@dataclass(frozen=True)
class SpanRecognizer:
    """The regex and labeler settings for one kind of PII span.

    ``rule`` validates a range or a checksum. If ``is_base`` is set, every match that passes it is
    PII regardless of the other labelers' votes. ``layout`` and ``gazetteer`` are patterns that a
    typical value matches. If ``needs_cue`` is set, a missing context cue counts as a negative vote.
    """

    kind: str
    pattern: str
    cues: Sequence[str]
    is_base: bool = False
    has_digit: bool = True
    needs_cue: bool = False
    rule: Callable[[Column], Column] | None = None
    layout: str | None = None
    gazetteer: str | None = None


def _regex_alternation(choices: Sequence[str]) -> str:
    return f"(?:{'|'.join(choices)})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_valid_iban(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


EMAIL_CUES = ("contact", "correo", "courriel", "e-?mail", "mail", "write")
PHONE_CUES = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

RECOGNIZERS = (
    SpanRecognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        EMAIL_CUES,
        is_base=True,
        has_digit=False,
        rule=F.isnotnull,
        layout=r"^[A-Za-z][^@]{0,63}@.*\.[A-Za-z]{2,12}$",
        gazetteer=rf"(?i)\.{_regex_alternation(EMAIL_TLDS)}$",
    ),
    SpanRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        ("address", "client", "host", "ip", "server"),
        is_base=True,
        rule=_is_ip_address,
    ),
    SpanRecognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        ("card", "carte", "credit", "karte", "mastercard", "tarjeta", "visa"),
        is_base=True,
        rule=_is_card_number,
        layout=r"^\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})$",
        gazetteer=rf"^(?=.{{15,23}}$){_regex_alternation(ISSUER_PREFIXES)}",
    ),
    SpanRecognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        PHONE_CUES,
        is_base=True,
        rule=lambda value: F.length(_extract_digits(value)).between(8, 15),
        layout=r"^\+\d{1,3}(?:[ .-]\(?\d{2,4}\)?){3,5}$",
        gazetteer=rf"^\+{_regex_alternation(CALLING_CODES)}",
    ),
    SpanRecognizer(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        EMAIL_CUES,
        has_digit=False,
        layout=r"[\[(]dot[\])]",
        gazetteer=rf"(?i)\b{_regex_alternation(EMAIL_TLDS)}$",
    ),
    SpanRecognizer(
        "phone",
        r"(?<![0-9+][ .(-]{0,2})(?:\(\d{2,4}\) ?|\d{3,4}[ .-])\d{3,5}[ .-]\d{4}(?![ .-]?\d)",
        PHONE_CUES,
        layout=r"^(?:\(\d{2,3}\) |\d{3}-)\d{3,5}-\d{4}$",
    ),
    SpanRecognizer(
        "identity",
        r"(?<![\d.-])(?:\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2})(?!-?\d)",
        ("cpf", "social security", "ssn", "taxpayer"),
        layout=r"^(?!000|666|9\d\d-)",
    ),
    SpanRecognizer(
        "account",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b",
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
        rule=_is_valid_iban,
        gazetteer=f"^{_regex_alternation(IBAN_COUNTRY_CODES)}",
    ),
    SpanRecognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        ("api_?key", "bearer", "key", "password", "secret", "token"),
        needs_cue=True,
        layout=rf"^(?:\p{{XDigit}}{{32,64}}$|{_regex_alternation(API_KEY_PREFIXES)})",
    ),
    SpanRecognizer(
        "birthday",
        r"\b(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b",
        ("birth", "birthday", "born", "dob", "geboren", "nacimiento", "naissance"),
        needs_cue=True,
    ),
    SpanRecognizer(
        "address",
        r"\b\d{1,5}(?: \p{Lu}\p{Ll}++){2,3}",
        ("address", "deliver", "lives?", "resides?", "ship"),
        gazetteer=f" {_regex_alternation(STREET_SUFFIXES)}$",
    ),
    SpanRecognizer(
        "name",
        r"\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        (
            "dear",
            "dr",
            "frau",
            "herr",
            "mme",
            "mr",
            "mrs",
            "ms",
            "name",
            "signed",
            "sra?",
        ),
        has_digit=False,
        gazetteer=f"^{_regex_alternation(GIVEN_NAMES)} ",
    ),
)

PII_TYPES = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))
LABELERS = ("rule", "layout", "gazetteer", "cue", "counter_cue", "boundary")

# Span lengths are binned by powers of two, and digit ratios by thirds.
LENGTH_CLASSES, DIGIT_CLASSES = 7, 4


def find_candidate_spans(text: Column | str) -> Column:
    """Return all candidate spans in a text, each with ``start``, ``end`` and ``evidence``.

    The evidence holds the recognizer index (``finder``), the ``is_base`` flag, the labelers'
    ``votes`` (1 positive, -1 negative, 0 abstain), a ``length_class`` and a ``digit_class``.
    """
    text = null_to_empty(text)

    def run_recognizers(has_digit: Column) -> Column:
        matches = (
            F.when(
                has_digit | (not recognizer.has_digit),
                _find_matches(text, recognizer_index),
            )
            for recognizer_index, recognizer in enumerate(RECOGNIZERS)
        )
        return F.flatten(F.array_compact(F.array(*matches)))

    return evaluate_once(text.rlike("[0-9]"), run_recognizers)


def _find_matches(text: Column, recognizer_index: int) -> Column:
    """Return one recognizer's spans, or null. Offsets are prefix sums of match and gap lengths."""
    pattern = RECOGNIZERS[recognizer_index].pattern

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            evidence = _build_evidence(
                recognizer_index, matches[index], gaps[index], gaps[index + 1]
            )
            return F.struct(
                *alias_columns(
                    start=end - F.length(matches[index]), end=end, evidence=evidence
                )
            )

        segment_lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, add), build_span)

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            evaluate_once(
                F.split(text, pattern), lambda gaps: locate_spans(matches, gaps)
            ),
        ),
    )


def _build_evidence(
    recognizer_index: int, value: Column, left_context: Column, right_context: Column
) -> Column:
    recognizer = RECOGNIZERS[recognizer_index]

    def vote(condition: Column | None, if_true: int, if_false: int) -> Column:
        return (
            F.lit(0)
            if condition is None
            else F.when(condition, if_true).otherwise(if_false)
        )

    def follows_cue(cues: Sequence[str], max_gap_words: int) -> Column:
        gap_pattern = rf"(?:[\W_]++\w++){{0,{max_gap_words}}}[\W_]*+$"
        context = F.right(left_context, F.lit(CONTEXT_CHARACTERS))
        return context.rlike(
            rf"(?iU)(?<!\p{{L}}){_regex_alternation(cues)}{gap_pattern}"
        )

    passes_rule = recognizer.rule and recognizer.rule(value)
    adjacent_chars = F.concat(
        F.right(left_context, F.lit(1)), F.left(right_context, F.lit(1))
    )
    votes = {
        "rule": vote(passes_rule, 1, -1),
        "layout": vote(recognizer.layout and value.rlike(recognizer.layout), 1, 0),
        "gazetteer": vote(
            recognizer.gazetteer and value.rlike(recognizer.gazetteer), 1, -1
        ),
        "cue": vote(
            follows_cue(recognizer.cues, 2), 1, -1 if recognizer.needs_cue else 0
        ),
        "counter_cue": vote(follows_cue(NEGATIVE_CUES, 1), -1, 0),
        "boundary": vote(adjacent_chars.rlike(r"[\p{L}\p{N}]"), -1, 0),
    }
    digit_ratio = F.length(_extract_digits(value)) / F.length(value)
    return F.struct(
        *alias_columns(
            finder=F.lit(recognizer_index),
            is_base=passes_rule if recognizer.is_base else F.lit(False),
            votes=F.array(*(votes[name] for name in LABELERS)),
            length_class=F.least(
                F.log2(F.length(value)), F.lit(LENGTH_CLASSES - 1)
            ).cast("int"),
            digit_class=(digit_ratio * (DIGIT_CLASSES - 1)).cast("int"),
        )
    )
