"""NumPy kernels for near-duplicate detection: text sketching and pairwise similarity checks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm.words import split_words

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_MAX_CELLS_PER_BATCH = 1 << 20
_FIRST_BAND = 16


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash with a configurable similarity threshold and LSH parameters.

    A text is represented as a sequence of ``width``-word shingles; a shorter text is one shingle.
    The similarity of two texts is the sequence identity of their best alignment: matched shingles
    divided by alignment length. This equals their Jaccard similarity if the shared shingles appear
    in the same order, and is lower otherwise.

    Each of the ``tables`` hash functions selects the ``picks`` shingles with the lowest hashes,
    which form the bucket key in text order. Texts with similarity s collide with a probability of
    about ``s ** picks`` per table, so the defaults miss 3 in 100,000 pairs at the threshold and
    fewer above it.
    """

    width: int = 5
    threshold: float = 0.8
    picks: int = 4
    tables: int = 20

    def __post_init__(self):
        if min(self.width, self.picks, self.tables) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1."
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            _mix64(np.arange(1, self.tables + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | 1
        )

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the hashed shingles of each text, in text order."""
        words = split_words(texts)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
        )
        for start, end in pairwise(words.bounds.tolist()):
            word_hashes = hashes[words.codes[start:end]]
            width = max(1, min(self.width, len(word_hashes)))
            count = len(word_hashes) - width + 1
            shingles = word_hashes[:count]
            for shift in range(1, width):
                shingles = shingles * _GOLDEN_GAMMA + word_hashes[shift : shift + count]
            yield shingles

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket key per hash table, or an empty array if the text has no words."""
        if not len(shingles):
            return np.empty(0, np.int64)
        labels = labelled(shingles)
        sketch_size = min(self.picks, len(shingles))
        step = max(1, _MAX_CELLS_PER_BATCH // len(shingles))
        indices = np.empty((self.tables, sketch_size), np.int64)
        for start in range(0, self.tables, step):
            hashes = np.multiply.outer(self._multipliers[start : start + step], labels)
            indices[start : start + step] = hashes.argpartition(
                sketch_size - 1, axis=1
            )[:, :sketch_size]
        keys = self._multipliers
        for selected in shingles[np.sort(indices, axis=1)].T:
            keys = keys * _MIX_MULTIPLIERS[0] + selected
        return keys.view(np.int64)

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Check whether two shingle sequences meet the similarity threshold."""
        return has_alignment(
            a, b, math.ceil((len(a) + len(b)) * self.ratio / (1 + self.ratio))
        )


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles are distinct."""
    order = shingles.argsort(kind="stable")
    sorted_shingles = shingles[order]
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[order] = np.arange(len(shingles)) - sorted_shingles.searchsorted(
        sorted_shingles
    )
    return _mix64(shingles + occurrence * _GOLDEN_GAMMA)


def has_alignment(a: np.ndarray, b: np.ndarray, min_matches: int) -> bool:
    """Check whether two sequences have an alignment with at least ``min_matches`` matches.

    The result is exact: such an alignment cannot deviate from the diagonal by more than the number
    of items it may skip. The band starts narrow and widens to that bound only if needed.
    """
    if len(np.intersect1d(labelled(a), labelled(b), assume_unique=True)) < min_matches:
        return False
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    for _ in ("from the front", "from the back"):
        min_len = min(len(a), len(b))
        prefix_len = int(np.append(a[:min_len] != b[:min_len], True).argmax())
        a = a[prefix_len:][::-1]
        b = b[prefix_len:][::-1]
        min_matches = min_matches - prefix_len
    a, b = sorted((a, b), key=len)
    band, max_band = _FIRST_BAND, len(a) - min_matches
    while min_matches > 0 and _banded_lcs_length(a, b, band) < min_matches:
        if band >= max_band:
            return False
        band = min(4 * band, max_band)
    return True


def _banded_lcs_length(shorter: np.ndarray, longer: np.ndarray, band: int) -> int:
    """Return the longest common subsequence length, skipping up to ``band`` items of ``shorter``."""
    scores = np.zeros(len(longer) + 1, np.int32)
    upper_offset = len(longer) - len(shorter) + band + 1
    for row, item in enumerate(shorter):
        low = max(0, row - band)
        high = min(len(longer), row + upper_offset)
        diagonal = scores[low:high] + (longer[low:high] == item)
        cells = slice(low + 1, high + 1)
        scores[cells] = np.maximum.accumulate(np.maximum(diagonal, scores[cells]))
    return int(scores[-1])


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31
