"""Seekable files of independent zstandard frames.

Layout (all numbers little-endian unsigned integers): compressed frames one
after another, then a skippable frame with one entry per frame (compressed
size, size, low 32 bits of the XXH64 of the content) and a footer (number of
frames, descriptor with the checksum flag, magic number).  Plain zstandard
tools read such a file as one stream; a reader that knows the table
decompresses only the frames it needs.
"""

from __future__ import annotations

import struct
from bisect import bisect_right
from itertools import accumulate

import xxhash
import zstandard

SKIPPABLE_MAGIC, SEEKABLE_MAGIC, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
#: Bytes of content in a frame.
FRAME_BYTES = 1 << 18


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends bytes to an open binary stream, a frame at a time."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor, self.waiting, self.entries = zstandard.ZstdCompressor(), bytearray(), []

    def write(self, content: bytes) -> None:
        self.waiting += content
        whole = len(self.waiting) // self.frame_bytes * self.frame_bytes
        for begin in range(0, whole, self.frame_bytes):
            self.frame(bytes(self.waiting[begin:begin + self.frame_bytes]))
        del self.waiting[:whole]

    def frame(self, content: bytes) -> None:
        packed = self.compressor.compress(content)
        self.stream.write(packed)
        self.entries.append(ENTRY.pack(len(packed), len(content), checksum(content)))

    def finish(self) -> None:
        """Write what waits and the seek table; the stream stays open."""
        if self.waiting:
            self.frame(bytes(self.waiting))
        table = b"".join(self.entries) + FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads stretches of content from an open random-access file."""

    def __init__(self, file, size: int):
        self.file, self.decompressor, self.held = file, zstandard.ZstdDecompressor(), (-1, b"")
        file.seek(size - FOOTER.size)
        count, descriptor, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC or descriptor != HAS_CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        file.seek(size - FOOTER.size - count * ENTRY.size)
        self.entries = list(ENTRY.iter_unpack(file.read(count * ENTRY.size)))
        self.packed_at = [0, *accumulate(e[0] for e in self.entries)]
        self.begins = [0, *accumulate(e[1] for e in self.entries)]

    def frame(self, number: int) -> bytes:
        if self.held[0] != number:
            self.file.seek(self.packed_at[number])
            content = self.decompressor.decompress(self.file.read(self.entries[number][0]))
            if checksum(content) != self.entries[number][2]:
                raise ValueError(f"frame {number} is damaged: its checksum differs")
            self.held = (number, content)
        return self.held[1]

    def read(self, begin: int, length: int) -> bytes:
        """``length`` bytes of content from ``begin``, across frames if need be."""
        parts, number = [], bisect_right(self.begins, begin) - 1
        while length > 0:
            inside = begin - self.begins[number]
            part = self.frame(number)[inside:inside + length]
            parts.append(part)
            begin, length, number = begin + len(part), length - len(part), number + 1
        return b"".join(parts)
