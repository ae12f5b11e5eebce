"""Detect licences using a positional index of each notice's rarest words.

The first pass computes the document frequency of each licence word. Each notice is then indexed by
its anchor words: those with the highest inverse document frequency (IDF), just enough that every
match must contain at least one. In the second pass, each anchor occurrence gives a candidate start
position. The notice's other words are checked at their relative offsets, and its key phrases are
verified. Document text is never shuffled.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import frames
from skyledger.llm.batches import map_batches
from skyledger.llm.license_notices import MENTIONS, NOTICES, Notice
from skyledger.llm.words import (
    Words,
    positions_to_text_indices,
    split_words,
    split_text,
)

_OOV_CODE = -1
_CANDIDATE_BATCH_SIZE = 4096
_MATCHES_SCHEMA = (
    "array<struct<first_word: long, end_word: long, label: string, score: double>>"
)


class Match(NamedTuple):
    """A matched span, scored by the IDF-weighted fraction of the notice's words found."""

    first_word: int
    end_word: int
    label: str
    score: float


class _Template:
    """A compiled notice: its word codes, IDF weights and anchor word offsets."""

    def __init__(
        self,
        notice: Notice,
        codes: dict,
        idf: np.ndarray,
        min_score: float,
        max_shift: int,
    ):
        words = split_text(notice.text)
        self._label = notice.label
        self._codes = np.array([codes[word] for word in words])
        self._weights = idf[self._codes] / idf[self._codes].sum()
        phrases = notice.key_phrases or [notice.text]
        self._phrases = [
            _locate_phrase(split_text(phrase), words) for phrase in phrases
        ]
        self._min_score, self._drift = (
            (min_score, max_shift) if notice.key_phrases else (1.0, 0)
        )
        idf_order = np.argsort(-self._weights, kind="stable")
        may_be_missing = np.cumsum(self._weights[idf_order]) <= 1 - self._min_score
        self.anchors = [
            (self._codes[offset], offset)
            for offset in idf_order[: may_be_missing.sum() + 1]
        ]

    def matches(
        self, words: Words, anchor_positions: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, Match]]:
        """Yield (text index, match) for each verified candidate from ``anchor_positions``."""
        for code, offset in self.anchors:
            for start in range(0, len(anchor_positions[code]), _CANDIDATE_BATCH_SIZE):
                positions = anchor_positions[code][
                    start : start + _CANDIDATE_BATCH_SIZE
                ]
                yield from self._verified(
                    words,
                    positions_to_text_indices(words.bounds, positions),
                    positions - offset,
                )

    def _verified(self, words: Words, text_indices: np.ndarray, starts: np.ndarray):
        length, max_shift = len(self._codes), self._drift
        low = words.bounds[text_indices, None]
        high = words.bounds[text_indices + 1, None]
        positions = starts[:, None] + np.arange(-max_shift, length + max_shift)
        in_bounds = (positions >= low) & (positions < high)
        region = np.where(
            in_bounds, words.codes.take(positions, mode="clip"), _OOV_CODE
        )
        # Axes: (candidate, shift, notice word).
        match_mask = sliding_window_view(region, length, axis=1) == self._codes
        scores = 1 - ~match_mask.any(axis=1) @ self._weights
        accepted = scores >= self._min_score
        for phrase in self._phrases:
            accepted &= match_mask[:, :, phrase].all(axis=2).any(axis=1)
        for row in np.flatnonzero(accepted):
            matched_positions = sliding_window_view(positions[row] - low[row], length)[
                match_mask[row]
            ]
            span = int(matched_positions.min()), int(matched_positions.max()) + 1
            yield text_indices[row], Match(*span, self._label, float(scores[row]))


def scan_licenses(
    docs_df: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    mentions: Sequence[Notice] = MENTIONS,
    min_score: float = 0.7,
    max_shift: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``mentions`` and ``notices`` of each row.

    Both match lists are sorted by 0-based word position. Every occurrence of a mention is reported.
    A notice matches if words totalling at least ``min_score`` of its weight occur within
    ``max_shift`` words of their expected positions. For nested notices, only the longest is kept.

    Null and empty texts have no words, and long texts are scanned in full. Duplicate rows and null
    ids are processed normally, empty input returns no rows, and other columns are ignored.
    """
    license_words = sorted(
        {word for notice in (*notices, *mentions) for word in split_text(notice.text)}
    )
    vocabulary = pa.array(license_words, pa.large_binary())
    codes = {word: code for code, word in enumerate(license_words)}
    texts_df = docs_df.select(frames.doc_id(), frames.text_or_empty())
    idf = _compute_idf(texts_df, vocabulary)
    mention_templates, notice_templates = (
        [_Template(notice, codes, idf, min_score, max_shift) for notice in group]
        for group in (mentions, notices)
    )
    anchors = sorted(
        {
            code
            for template in mention_templates + notice_templates
            for code, _ in template.anchors
        }
    )

    def scan_batch(batch: pa.RecordBatch):
        words = _encode_license_words(batch["text"], vocabulary)
        hits = np.flatnonzero(np.isin(words.codes, anchors))
        hit_codes = words.codes[hits]
        anchor_positions = {code: hits[hit_codes == code] for code in anchors}
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.lengths,
            "mentions": list(
                map(
                    sorted,
                    _group_matches_by_text(mention_templates, words, anchor_positions),
                )
            ),
            "notices": list(
                map(
                    _drop_redundant_matches,
                    _group_matches_by_text(notice_templates, words, anchor_positions),
                )
            ),
        }

    schema = f"doc_id long, n_words long, mentions {_MATCHES_SCHEMA}, notices {_MATCHES_SCHEMA}"
    return map_batches(texts_df, scan_batch, schema)


def _encode_license_words(texts: pa.Array, vocabulary: pa.Array) -> Words:
    """Tokenize the texts and encode their words using the licence vocabulary."""
    words = split_words(texts)
    codes = (
        pc.index_in(words.vocabulary, value_set=vocabulary)
        .fill_null(_OOV_CODE)
        .to_numpy()
    )
    return Words(vocabulary, codes[words.codes], words.bounds)


def _compute_idf(texts_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each licence word across all documents."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(batch: pa.RecordBatch):
        words = _encode_license_words(batch["text"], vocabulary)
        positions = np.flatnonzero(words.codes != _OOV_CODE)
        distinct_doc_codes = (
            np.unique(
                positions_to_text_indices(words.bounds, positions) * vocab_size
                + words.codes[positions]
            )
            % vocab_size
        )
        counts = np.append(
            np.bincount(distinct_doc_codes, minlength=vocab_size), batch.num_rows
        )
        return {"code": np.arange(vocab_size + 1), "texts": counts}

    totals_df = (
        map_batches(texts_df, count_doc_frequencies, "code long, texts long")
        .groupBy("code")
        .agg(F.sum("texts"))
    )
    frequencies = np.zeros(vocab_size + 1)
    for code, doc_count in totals_df.collect():
        frequencies[code] = doc_count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _locate_phrase(phrase: list[bytes], words: list[bytes]) -> slice:
    for start in range(len(words)):
        if phrase and words[start : start + len(phrase)] == phrase:
            return slice(start, start + len(phrase))
    raise ValueError(
        f"The key phrase {b' '.join(phrase).decode()!r} is not part of its notice."
    )


def _group_matches_by_text(
    templates: list[_Template], words: Words, anchor_positions: dict
) -> list[list[Match]]:
    matches_by_text = [[] for _ in words.lengths]
    for template in templates:
        for text_index, match in template.matches(words, anchor_positions):
            matches_by_text[text_index].append(match)
    return matches_by_text


def _drop_redundant_matches(matches: list[Match]) -> list[Match]:
    """Drop matches that are contained in another or overlap an earlier one of the same licence."""
    deduplicated = []
    for match in sorted(
        matches, key=lambda m: (m.first_word, -m.end_word, -m.score, m.label)
    ):
        previous = deduplicated[-1] if deduplicated else Match(0, 0, "", 0.0)
        is_duplicate = (
            match.label == previous.label and match.first_word < previous.end_word
        )
        if match.end_word > previous.end_word and not is_duplicate:
            deduplicated.append(match)
    return deduplicated
