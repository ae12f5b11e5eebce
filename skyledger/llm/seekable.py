"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

Any zstd tool can decompress the whole file. The seek table lets a reader fetch individual frames
and verify their checksums. Its last entry is a skippable frame containing a JSON header.
"""

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from skyledger.llm.batches import BATCH_BYTES, slice_by_size, lengths_to_offsets

# Magic numbers and binary layouts of the format.
_HEADER_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class DamagedFile(ValueError):
    """Raised when a file is corrupt or inconsistent with its seek table."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class FrameWriter:
    """Appends frames to an open file. ``size`` counts their bytes, including seek table entries."""

    def __init__(self, file: pa.NativeFile, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.size = 0

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, header: dict) -> None:
        """Write the header and the seek table."""
        compressed_header = zstandard.ZstdCompressor(write_checksum=True).compress(
            json.dumps(header).encode()
        )
        self._append(
            _build_skippable_frame(_HEADER_FRAME_MAGIC, compressed_header), b""
        )
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        footer = _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._file.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer))

    def _append(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))
        self.size += len(frame) + _SEEK_ENTRY_DTYPE.itemsize


class FrameReader:
    """Reads frames from an open file by index. ``plain_bounds`` holds their uncompressed offsets."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._read_table()
        self._bounds = lengths_to_offsets(self._entries["stored"]).tolist()
        self.plain_bounds = lengths_to_offsets(self._entries["plain"])
        compressed_header = self._read(
            self._bounds[-2] + _SKIPPABLE_HEADER.size, self._bounds[-1]
        )
        self.header = json.loads(self._decompress(compressed_header))

    def frames(self, frame_indices: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield each requested frame's index and verified content, coalescing adjacent reads."""
        for run in np.split(
            frame_indices, np.flatnonzero(np.diff(frame_indices) != 1) + 1
        ):
            for batch_slice in slice_by_size(
                self._entries["stored"][run].astype(np.int64), BATCH_BYTES
            ):
                yield from self._neighbours(run[batch_slice].tolist())

    def _neighbours(self, frame_indices: list[int]) -> Iterator[tuple[int, bytes]]:
        offsets = self._bounds
        base = self._bounds[frame_indices[0]]
        compressed = self._read(base, offsets[frame_indices[-1] + 1])
        for frame_idx, checksum in zip(
            frame_indices, self._entries["checksum"][frame_indices].tolist()
        ):
            content = self._decompress(
                compressed[offsets[frame_idx] - base : offsets[frame_idx + 1] - base]
            )
            if _checksum(content) != checksum:
                raise DamagedFile(f"Frame {frame_idx} does not match its checksum.")
            yield frame_idx, content

    def _read_table(self) -> np.ndarray:
        end = self._file.size() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(end, end + _FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise DamagedFile("The file does not end in a seek table with checksums.")
        return np.frombuffer(
            self._read(end - n_frames * _SEEK_ENTRY_DTYPE.itemsize, end),
            _SEEK_ENTRY_DTYPE,
        )

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise DamagedFile("The file is shorter than its seek table.")
        return self._file.read_at(end - start, start)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise DamagedFile(f"A frame cannot be decompressed: {error}") from error
