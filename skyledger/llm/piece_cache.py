"""Per-worker cache of token ids for short text pieces, with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.batches import flatten_column

# A key is the piece's zero-padded bytes with its length in the last byte, so equal keys imply equal
# pieces. Longer pieces rarely repeat and are not cached.
_KEY_BYTES = 24
_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IDS_PER_PIECE = 8
_EMPTY_SLOT = 0


class PieceCache:
    """An array-backed hash table of up to ``capacity`` pieces that is cleared when full.

    The cost per batch is independent of the number of cached pieces. Entry indices start at 1.
    """

    def __init__(self, dtype: np.dtype, capacity: int = 1 << 21):
        self._type = pa.list_(pa.from_numpy_dtype(dtype))
        self._slots = np.zeros(2 * capacity, np.int32)
        self._keys = np.zeros((capacity + 1, _KEY_BYTES // 8), np.uint64)
        self._bounds = np.zeros(capacity + 2, np.int32)
        self._ids = np.zeros(_IDS_PER_PIECE * capacity, dtype)
        self._next = 1

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[bytes], list[int]]
    ) -> pa.ListArray:
        """Return token ids for the distinct ``pieces``, calling ``encode`` only on cache misses."""
        keys, is_cacheable = _build_cache_keys(pieces)
        entries = self._find(keys)
        is_miss = entries == _EMPTY_SLOT
        encoded = pa.array(map(encode, pieces.filter(is_miss).to_pylist()), self._type)
        cached = pa.ListArray.from_arrays(
            self._bounds[: self._next + 1], self._ids
        ).take(entries)
        self._add(keys[is_miss & is_cacheable], encoded.filter(is_cacheable[is_miss]))
        indices = np.arange(len(pieces))
        indices[is_miss] = len(pieces) + np.arange(len(encoded))
        return pa.concat_arrays([cached, encoded]).take(indices)

    def clear(self) -> None:
        self._slots[:] = _EMPTY_SLOT
        self._next = 1

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), _EMPTY_SLOT)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            entries = self._slots[slots]
            is_match = (
                self._keys.take(entries, axis=0) == keys.take(pending, axis=0)
            ).all(axis=1)
            found[pending[is_match]] = entries[is_match]
            is_collision = ~is_match & (entries != _EMPTY_SLOT)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)
        return found

    def _add(self, keys: np.ndarray, id_lists: pa.ListArray) -> None:
        ids = id_lists.flatten().to_numpy()
        offset = self._bounds[self._next]
        if self._next + len(keys) > len(self._keys) or offset + len(ids) > len(
            self._ids
        ):
            self.clear()
            return
        entries = self._next + np.arange(len(keys))
        slots = self._first_slots(keys)
        self._next += len(keys)
        self._keys[entries] = keys
        self._ids[offset : offset + len(ids)] = ids
        self._bounds[entries + 1] = offset + np.cumsum(
            id_lists.value_lengths().to_numpy()
        )
        while len(entries):
            is_free = self._slots[slots] == _EMPTY_SLOT
            self._slots[slots[is_free]] = entries[is_free]
            is_collision = self._slots[slots] != entries
            entries = entries[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes = (hashes ^ part) * _MULTIPLIER
            hashes ^= hashes >> 32
        return ((hashes >> 32) * len(self._slots) >> 32).astype(np.int64)


def _build_cache_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's cache key and a mask of the pieces short enough to cache."""
    data, offsets = flatten_column(pieces)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys &= _MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < _KEY_BYTES
