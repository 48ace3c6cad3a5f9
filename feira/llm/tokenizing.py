"""Tokenize texts or count their tokens using a pretrained tokenizer's vocabulary file."""

import base64
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from feira.llm.batches import (
    BatchColumns,
    map_text_batches,
    lengths_to_offsets,
    select_texts,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Detects whitespace pre-tokens so long that matching them with SPLIT_PATTERN risks stack overflow.
LONG_WHITESPACE_LENGTH = 10_000
LONG_WHITESPACE_PATTERN = regex.compile(
    rf"(?<!\s)(\s{{{LONG_WHITESPACE_LENGTH},}})(?!\S)"
)

Encoder = Callable[[str], list[int]]


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row. Null text has 0 tokens.

    Special tokens are neither added nor parsed. ``vocabulary`` is a ``.tiktoken`` rank file, a
    Hugging Face tokenizers ``.json`` or a SentencePiece ``.model``, and defaults to a file in
    ``TOKENIZER_DIR``. It is read on the driver and serialized with the tasks.
    """
    tokenizer = Tokenizer(vocabulary)

    def count_batch(batch: pa.RecordBatch) -> BatchColumns:
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": tokenizer.count(batch["text"].fill_null("")),
        }

    return map_text_batches(
        select_texts(docs), count_batch, "doc_id bigint, n_tokens bigint"
    )


def encode_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``tokens`` for each row, tokenized as in :func:`count_tokens`."""
    tokenizer = Tokenizer(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> BatchColumns:
        texts = batch["text"].fill_null("").to_pylist()
        return {"doc_id": batch["doc_id"], "tokens": list(map(tokenizer.encode, texts))}

    return map_text_batches(
        select_texts(docs), encode_batch, "doc_id bigint, tokens array<int>"
    )


class Tokenizer:
    """Holds a vocabulary file's bytes, from which each task lazily builds its encoder."""

    def __init__(self, vocabulary: str | None = None):
        path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if path.suffix not in ENCODER_LOADERS:
            raise ValueError(
                f"{path.name} is none of the known kinds: {', '.join(ENCODER_LOADERS)}."
            )
        self._kind = path.suffix
        self._content = path.read_bytes()

    @cached_property
    def encode(self) -> Encoder:
        return ENCODER_LOADERS[self._kind](self._content)

    def count(self, texts: pa.Array) -> np.ndarray:
        if self._kind != ".tiktoken":
            return self._lengths(texts)
        # Tokens in a rank file never cross word boundaries, so encode each distinct word only once.
        words, text_offsets = _split_at_word_boundaries(texts)
        dictionary_array = words.dictionary_encode()
        lengths = self._lengths(dictionary_array.dictionary)[
            dictionary_array.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(lengths)[text_offsets])

    def _lengths(self, texts: pa.Array) -> np.ndarray:
        encoded = map(self.encode, texts.to_numpy(zero_copy_only=False))
        return np.fromiter(map(len, encoded), np.int64, len(texts))


def _load_huggingface_encoder(content: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    return sentencepiece.SentencePieceProcessor(model_proto=content).encode


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    def build_encoder(pattern: str) -> Encoder:
        settings = {"pat_str": pattern, "mergeable_ranks": ranks, "special_tokens": {}}
        return tiktoken.Encoding("ranks", **settings).encode_ordinary

    default_encoder = build_encoder(SPLIT_PATTERN)

    def encode(text: str) -> list[int]:
        if (
            len(text) < LONG_WHITESPACE_LENGTH
            or len(parts := LONG_WHITESPACE_PATTERN.split(text)) == 1
        ):
            return default_encoder(text)
        encoder_part_pairs = zip(cycle([default_encoder, build_encoder(r"\s+")]), parts)
        return list(
            chain.from_iterable(
                encode_part(part) for encode_part, part in encoder_part_pairs
            )
        )

    return encode


ENCODER_LOADERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_huggingface_encoder,
    ".model": _load_sentencepiece_encoder,
}


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space known to precede a word; return the parts and per-text offsets."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    lead_bytes = data[spaces + 1]
    split_offsets = (
        offsets[0]
        + spaces[
            (lead_bytes > ord(" ")) & ~np.isin(lead_bytes, UNICODE_SPACE_LEAD_BYTES)
        ]
    )
    split_offsets = np.sort(np.concatenate([offsets, split_offsets]))
    parts = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), data_buffer
    )
    return parts, np.searchsorted(split_offsets, offsets)
