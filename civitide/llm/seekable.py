"""The seekable Zstandard format: independent frames, followed by a seek table of their sizes.

The table is stored in a skippable frame, so any Zstandard tool can read the file as a plain stream.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers, struct layouts of a seek table entry and footer, and the checksum flag.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_ENTRY, _ENTRY_BYTES = "<II", 8
_FOOT, _FOOT_BYTES = "<IBI", 9
_CHECKSUM_FLAG = 0x80


class Writer:
    """Appends records to a file, starting a new frame whenever one reaches ``frame_bytes``."""

    def __init__(self, file: BinaryIO, frame_bytes: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame, self._entries = bytearray(), []
        self.size = 0

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record without splitting it; return its frame index and offset in that frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        table = b"".join(self._entries) + struct.pack(
            _FOOT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._file.write(compressed)
        self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
        self._frame, self.size = bytearray(), self.size + len(compressed)


class Reader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-_FOOT_BYTES, 2)
        num_frames, descriptor, magic = struct.unpack(_FOOT, file.read(_FOOT_BYTES))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file has no seek table; it may have been cut short.")
        entry_size = _ENTRY_BYTES + (4 if descriptor & _CHECKSUM_FLAG else 0)
        file.seek(-_FOOT_BYTES - num_frames * entry_size, 2)
        table = file.read(num_frames * entry_size)
        sizes = (
            struct.unpack_from(_ENTRY, table, i * entry_size)[0]
            for i in range(num_frames)
        )
        self._offsets = list(accumulate(sizes, initial=0))

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame, verifying its checksum."""
        self._file.seek(self._offsets[index])
        compressed = self._file.read(self._offsets[index + 1] - self._offsets[index])
        return zstandard.ZstdDecompressor().decompressobj().decompress(compressed)
