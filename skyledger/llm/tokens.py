"""Tokenize text with a ``tokenizers`` vocabulary file, caching the ids of each distinct word.

In most tokenizers, a token never spans a word and the space, newline or punctuation mark after it.
Texts are split at these boundaries, and only pieces missing from the worker's cache are encoded.
Plain Latin words need no pre-tokenization and go directly to the tokenizer's model. If these
optimizations change the token ids of a probe text, the encoder falls back to encoding whole texts.
"""

import os
import re
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm.batches import to_binary_array, flatten_column
from skyledger.llm.piece_cache import PieceCache

# Operators output token ids as binary values of packed little-endian unsigned 32-bit integers.
OUTPUT_ID_DTYPE = np.dtype("<u4")

_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PUNCTUATION = "!#$%&*,.:;?"
# Bit flags for the last byte of a visible character, a letter, or a newline after a visible character.
_VISIBLE, _LETTER, _LINE = 1, 2, 4
_ASCII_LETTERS = string.ascii_letters.encode()
# Lead bytes of two-byte sequences that never encode whitespace. 0xC3 covers letters, × and ÷.
_UTF8_LEAD_BYTES = range(0xC3, 0xE0)
_TOKEN_END_FLAGS = bytes(
    _VISIBLE * (0x20 < byte < 0x7F) | _LETTER * (byte in _ASCII_LETTERS)
    for byte in range(256)
)
_TOKEN_START_FLAGS = bytes(
    _VISIBLE * (byte in b" \n")
    | _LETTER * (chr(byte) in _PUNCTUATION)
    | _LINE * (byte in _ASCII_LETTERS or byte in _UTF8_LEAD_BYTES)
    for byte in range(256)
)
# Added tokens matching this pattern are never split or mistaken for a plain word.
_BRACKETED_PATTERN = re.compile(rf"[<\[][^\s{_PUNCTUATION}]+")
_PROBE_TEXT = (
    "It's a, b.c  d \n\ne\n f.\ng... 12 3,4 x,'s é! ΟΣ я\u00a0 中 h\u0301 i.) j!\nk\t l\nmN ÄßÿoP "
    + " ".join(f"the{mark}{mark}" for mark in _PUNCTUATION)
)


class Vocabulary:
    """A tokenizer definition, loaded once on the driver and broadcast, and its end-of-document id.

    A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, file: str, end_id: int):
        path = (
            Path(file)
            if os.path.dirname(file)
            else Path(os.environ["TOKENIZER_DIR"], file)
        )
        definition = path.read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2") if max_token_id < 1 << 16 else OUTPUT_ID_DTYPE
        self.end_id = end_id
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text.

        Null texts are treated as empty.
        """
        token_ids, offsets = _get_encoder(self._definition.value, self.dtype).encode(
            texts
        )
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    """A per-worker tokenizer that caches the token ids of previously seen text pieces."""

    def __init__(self, definition: str, dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = PieceCache(dtype)
        self._model = self._tokenizer.model
        self._spelling = [self._prepared(chr(code)) for code in range(256)]
        self._spelling[ord(" ")] = self._prepared(" a").removesuffix(
            self._prepared("a")
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._cuts_words = all(
            _BRACKETED_PATTERN.fullmatch(t.content) and not t.rstrip
            for t in added_tokens
        )
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != self._text_ids(
            _PROBE_TEXT
        ):
            self._cuts_words = False
            self._known.clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_column(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cuts_words:
            is_boundary[1:-1] |= _token_boundary_mask(data)
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        encoded = self._known.ids_of(pieces.dictionary, self._piece_ids).take(
            pieces.indices
        )
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(piece_offsets, offsets)
        ]
        return encoded.values.to_numpy(), token_offsets.astype(np.int64)

    def _piece_ids(self, piece: bytes) -> list[int]:
        text = piece.decode(errors="replace")
        if self._cuts_words and _PLAIN_WORD_PATTERN.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return self._text_ids(text)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to the text."""
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            "".join(word for word, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, dtype: np.dtype) -> _Encoder:
    return _Encoder(definition, dtype)


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries between adjacent UTF-8 bytes."""
    text_bytes = bytearray(data)
    end_flags = np.frombuffer(text_bytes.translate(_TOKEN_END_FLAGS), np.uint8)
    lead_indices = np.flatnonzero(data[:-1] >= _UTF8_LEAD_BYTES.start)
    lead_indices = lead_indices[data[lead_indices] < _UTF8_LEAD_BYTES.stop]
    is_letter = (
        (data[lead_indices] == 0xC3)
        & (data[lead_indices + 1] != 0x97)
        & (data[lead_indices + 1] != 0xB7)
    )
    end_flags[lead_indices + 1] = _VISIBLE | _LETTER * is_letter
    before_newlines = np.flatnonzero(data[1:] == ord("\n"))
    end_flags[before_newlines + 1] = _LINE * (end_flags[before_newlines] & _VISIBLE)
    return (
        end_flags[:-1]
        & np.frombuffer(text_bytes.translate(_TOKEN_START_FLAGS), np.uint8)[1:]
        != 0
    )
