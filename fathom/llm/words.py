"""Hashes of the words of a text, computed for all its bytes at once."""

from __future__ import annotations

import re

import numpy as np

#: Odd base of the polynomial hash and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed at once; a longer text is cut between words.
BLOCK = 1 << 16

WHITE = re.compile(rb"[\x20\x09-\x0D]")
IS_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(BASE)
    return values ^ (values >> np.uint64(29))


def powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


BYTE_VALUES = mixed(mixed(np.arange(1, 257, dtype=np.uint64)))
UP, DOWN = powers(BASE, 2 * BLOCK), powers(INVERSE, 2 * BLOCK)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word; words end at ASCII white space, A to Z are lowered."""
    data = b" " + (text or "").encode("utf-8", "surrogatepass").lower() + b" "
    parts, begin = [], 0
    while begin < len(data) - 1:
        gap = WHITE.search(data, min(begin + BLOCK, len(data) - 1))
        parts.append(block_hashes(np.frombuffer(data, np.uint8, gap.end() - begin, begin)))
        begin = gap.start()
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def block_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in bytes that begin and end with white space."""
    up, down = (UP, DOWN) if len(data) <= len(UP) else (powers(BASE, len(data)), powers(INVERSE, len(data)))
    edges = np.flatnonzero(np.diff(IS_WHITE[data]))
    before, last = edges[::2], edges[1::2]
    sums = np.cumsum(BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)
    return mixed((sums[last] - sums[before]) * down[before])
