"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file as a regular stream.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and struct layouts defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_TABLE_HEADER = "<II"
_TABLE_ENTRY = "<III"
_TABLE_FOOTER = "<IBI"


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._close_frame()
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._close_frame()
        footer = struct.pack(
            _TABLE_FOOTER, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        seek_table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _close_frame(self) -> None:
        if self._open_frame:
            frame = self._compressor.compress(self._open_frame)
            self._file.write(frame)
            entry = len(frame), len(self._open_frame), _checksum(self._open_frame)
            self._entries.append(struct.pack(_TABLE_ENTRY, *entry))
            self._open_frame.clear()


class SeekableReader:
    """Reads individual frames using the seek table. Raises ``ValueError`` if the file is corrupt."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_pos = file.size() - struct.calcsize(_TABLE_FOOTER)
        if footer_pos < 0:
            raise ValueError("the file does not end in a seek table")
        num_frames, flags, magic = struct.unpack(
            _TABLE_FOOTER, file.read_at(struct.calcsize(_TABLE_FOOTER), footer_pos)
        )
        table_bytes = num_frames * struct.calcsize(_TABLE_ENTRY)
        if (magic, flags) != (
            _SEEKABLE_MAGIC,
            _CHECKSUM_FLAG,
        ) or table_bytes > footer_pos:
            raise ValueError("the file does not end in a seek table")
        self._entries = list(
            struct.iter_unpack(
                _TABLE_ENTRY, file.read_at(table_bytes, footer_pos - table_bytes)
            )
        )
        self._starts = [0, *accumulate(size for size, _, _ in self._entries)]

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of the frame at ``index``."""
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._file.read_at(compressed_size, self._starts[index])
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise ValueError(f"frame {index} is damaged")
        return content


def _checksum(content: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
