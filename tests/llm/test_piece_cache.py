"""PieceCache returns the correct token IDs at any capacity and avoids redundant encoding."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.piece_cache import PieceCache

# Pieces that differ only in trailing zero bytes, or near the cache key's length limit.
PIECES = st.builds(
    lambda prefix_length, suffix: b"x" * prefix_length + bytes(suffix),
    st.sampled_from([0, 7, 21, 23, 40]),
    st.lists(st.sampled_from([0, 1, 23, 24, 255]), max_size=3),
)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(PIECES, unique=True), max_size=8),
    st.sampled_from([1, 5, 64, 4096]),
)
def test_returns_correct_ids_at_any_capacity(batches, capacity):
    cache = PieceCache(np.dtype("<u2"), capacity)
    for pieces in batches * 2:
        actual = cache.ids_of(pa.array(pieces, pa.binary()), list)
        assert actual.to_pylist() == list(map(list, pieces))


def test_short_pieces_are_encoded_only_once():
    cache = PieceCache(np.dtype("<u2"), 5000)
    encoded_pieces = []
    pieces = [b" w%d" % i for i in range(5000)]

    def encode(piece: bytes) -> list[int]:
        encoded_pieces.append(piece)
        return list(piece)

    for batch in (pieces[:3000], pieces[2000:], pieces[::-1]):
        assert cache.ids_of(pa.array(batch), encode).to_pylist() == list(
            map(list, batch)
        )
    assert encoded_pieces == pieces
