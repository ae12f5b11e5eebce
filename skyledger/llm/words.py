"""Vectorized word tokenization for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each byte
can be classified independently, so splitting a batch needs no Python loop over its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import to_binary_array, flatten_column

_SEPARATOR = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SEPARATOR
    for byte in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> Words:
    """Split each text into UTF-8 encoded words. Null texts yield no words."""
    data, offsets = flatten_column(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_word_byte = normalized != _SEPARATOR
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_bytes = normalized[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    encoded = to_binary_array(word_bytes, word_offsets).dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_text(text: str) -> list[bytes]:
    """Split a single short text into words."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def positions_to_text_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each word position."""
    return np.searchsorted(bounds, positions, side="right") - 1
