"""Weak-supervision toxicity voters: lexicons, regexes, and lexicons induced from labelled texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions import alias_columns
from feira.llm.batches import BatchColumns, Words, map_text_batches
from feira.llm.copies import materialize_compact

# Regex suffix appended to a stem to match one or more additional letters.
WILDCARD_SUFFIX = ".+"
SHORTEST_STEM, LONGEST_STEM = 3, 10

# Lift thresholds for induced terms: frequency in toxic text divided by frequency in clean text.
MIN_LIFT, STRONG_LIFT = 20, 100

# Pairs of (minimum ambiguous-word matches, window size in words). Each pair gets its own voter.
PROXIMITY_THRESHOLDS = ((2, 30), (2, 100), (3, 300), (4, 1000))

# Voters with a prior weight (``hunch``) below this add signal but do not affect the harmless vote.
TOXIC_SIGNAL_THRESHOLD = 2.0


class TextBatch:
    """A tokenized batch of texts. Matches are cached and reused by voters with the same lexicon."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = Words.split(texts).letters_only()
        self._hits: dict[str, np.ndarray] = {}

    def hits(self, terms: Sequence[str]) -> np.ndarray:
        """Return the indices of the words that match ``terms``, ignoring case and punctuation."""
        pattern = f"^(?:{'|'.join(terms)})$"
        if pattern not in self._hits:
            vocab_matches = pc.match_substring_regex(self.words.vocabulary, pattern)
            is_hit = vocab_matches.to_numpy(zero_copy_only=False)[self.words.entries]
            self._hits[pattern] = np.flatnonzero(is_hit)
        return self._hits[pattern]


@dataclass(frozen=True)
class LexiconVoter:
    """Fires if a text has ``at_least`` lexicon matches in a window of ``within`` words."""

    name: str
    hunch: float
    terms: Sequence[str]
    at_least: int = 1
    within: float = inf

    def fires(self, batch: TextBatch) -> np.ndarray:
        row_ids = batch.words.rows
        hits = batch.hits(self.terms)
        ends = hits[self.at_least - 1 :]
        starts = hits[: len(ends)]
        in_window = (row_ids[starts] == row_ids[ends]) & (ends - starts < self.within)
        return np.bincount(row_ids[starts[in_window]], minlength=len(batch.texts)) > 0


@dataclass(frozen=True)
class RegexVoter:
    """Fires if a text matches a regular expression. Matching runs in linear time."""

    name: str
    hunch: float
    expression: str

    def fires(self, batch: TextBatch) -> np.ndarray:
        matches = pc.match_substring_regex(batch.texts, self.expression)
        return matches.fill_null(False).to_numpy(zero_copy_only=False)


Voter = LexiconVoter | RegexVoter

# Built-in lexicons of common abusive and polite English words.
INSULTS = (
    "cretins? clowns? dumbass idiots? imbeciles? jerks? losers? morons? scum.*".split()
)
CONTEMPT = "braindead disgusting dumb idiotic pathetic repulsive stupid trash worthless".split()
PROFANITY = (
    "assholes? bastards? bitch bitches bullshit fuck.* motherfuck.* shit shitty".split()
)
COURTESY = "appreciate grateful kindly please regards thank thanks welcome".split()

BUILT_IN_VOTERS = (
    LexiconVoter("insults", 3.0, INSULTS),
    LexiconVoter("contempt", 2.0, CONTEMPT),
    LexiconVoter("profanity", 2.0, PROFANITY),
    LexiconVoter("courtesy", -1.0, COURTESY),
    RegexVoter(
        "name_calling",
        3.0,
        rf"(?i)\byou(?:'re| are)?(?: an?| such an?| so)? (?:{'|'.join(INSULTS + CONTEMPT)})\b",
    ),
    RegexVoter(
        "threat", 3.0, r"(?i)\b(?:i|we)(?:'ll| will) (?:beat|destroy|hurt|kill) you\b"
    ),
    RegexVoter("death_wish", 3.0, r"(?i)\b(?:kill yourself|drop dead|hope you die)\b"),
    RegexVoter(
        "dismissal", 2.0, r"(?i)\b(?:shut up|go to hell|screw you|nobody likes you)\b"
    ),
    RegexVoter(
        "masked_profanity",
        2.0,
        r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|id[*!1][o0]t)\b",
    ),
    RegexVoter("shouting", 0.5, r"(?:\b[A-Z]{3,}[!,. ]+){4}"),
    RegexVoter("ranting", 0.5, r"[!?]{3}"),
)

# Name and prior weight of the first vote, set when no voter at or above the signal threshold fires.
HARMLESS, HARMLESS_HUNCH = "harmless", -4.0


def cast_votes(batch: TextBatch, voters: Sequence[Voter]) -> np.ndarray:
    """Return a 0/1 matrix with one row per text: the harmless vote, then one column per voter."""
    votes = np.stack([voter.fires(batch) for voter in voters], axis=1)
    is_harmless = ~votes[
        :, [voter.hunch >= TOXIC_SIGNAL_THRESHOLD for voter in voters]
    ].any(axis=1)
    return np.column_stack([is_harmless, votes]).astype(np.int64)


def induce_voters(examples: DataFrame, max_terms: int) -> list[LexiconVoter]:
    """Learn lexicon voters from examples in any language, with ``text`` and ``toxic`` columns.

    A single ambiguous word is a weak signal, so proximity voters require several close together.
    No voter normalizes by text length, so surrounding clean text does not dilute a toxic passage.
    """
    lifts = _find_discriminative_terms(examples, max_terms)
    strong_terms = [term for term, lift in lifts.items() if lift >= STRONG_LIFT]
    weak_terms = [term for term, lift in lifts.items() if lift < STRONG_LIFT]
    voters = [
        LexiconVoter("induced_strong", 3.0, strong_terms),
        LexiconVoter("induced_weak", 2.0, weak_terms),
        *(
            LexiconVoter(f"weak_{count}_in_{span}", 1.0, weak_terms, count, span)
            for count, span in PROXIMITY_THRESHOLDS
        ),
    ]
    return [voter for voter in voters if voter.terms]


def _find_discriminative_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the lift of each word or stem that is significantly overrepresented in toxic text.

    Occurrences are deduplicated by the two words that follow, so duplicates of a toxic text do not
    inflate the scores of its harmless words.
    """
    occurrences = map_text_batches(
        examples, _word_uses, "word string, context bigint, toxic int"
    ).distinct()
    lengths = f"filter(sequence({SHORTEST_STEM}, {LONGEST_STEM}), size -> size < length(word))"
    stems = (
        f"transform({lengths}, size -> concat(left(word, size), '{WILDCARD_SUFFIX}'))"
    )
    term_counts = materialize_compact(
        occurrences.groupBy("word")
        .agg(*alias_columns(bad="sum(toxic)", good="sum(1 - toxic)"))
        .selectExpr(f"explode(array_append({stems}, word)) AS term", "bad", "good")
        .groupBy("term")
        .agg(*alias_columns(bad="sum(bad)", good="sum(good)")),
        "terms",
    )
    is_word = ~F.col("term").endswith(WILDCARD_SUFFIX)
    total_toxic, total_clean, num_tested = term_counts.agg(
        *(F.sum(F.when(is_word, F.col(name))) for name in ("bad", "good")),
        F.count_if(F.expr("bad + good > 2")),
    ).first()
    if not (total_toxic and total_clean and num_tested):
        return {}

    def log_likelihood_expr(count_col: str, total: int) -> str:
        expected = f"(bad + good) * {total / (total_toxic + total_clean)}D"
        return f"if({count_col} = 0, 0, {count_col} * ln({count_col} / ({expected})))"

    log_likelihood_ratio = f"{log_likelihood_expr('bad', total_toxic)} + {log_likelihood_expr('good', total_clean)}"
    lift = f"bad / (good + 0.5D) * {total_clean / total_toxic}D"
    candidates = (
        term_counts.select(
            "term", *alias_columns(lift=lift, evidence=log_likelihood_ratio)
        )
        .filter((F.col("lift") >= MIN_LIFT) & (F.col("evidence") >= log(num_tested)))
        .orderBy(F.desc("evidence"), is_word.desc(), F.length("term").desc(), "term")
        .limit(max_terms)
    )
    selected = {}
    for term, lift, _ in candidates.collect():
        if not any(
            _stem_covers_term(term, other) or _stem_covers_term(other, term)
            for other in selected
        ):
            selected[term] = lift
    return selected


def _stem_covers_term(stem: str, term: str) -> bool:
    return stem.endswith(WILDCARD_SUFFIX) and term[:-1].startswith(
        stem.removesuffix(WILDCARD_SUFFIX)
    )


def _word_uses(batch: pa.RecordBatch) -> BatchColumns:
    words = Words.split(batch["text"]).letters_only()
    return {
        "word": words.vocabulary.take(words.entries),
        "context": words.window_hashes(3)[0].view(np.int64),
        "toxic": batch["toxic"].take(words.rows),
    }
