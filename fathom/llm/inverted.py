"""Texts as lists of postings: for each term, which rows hold it and how often."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words and rows in a segment, at most; a longer text is a segment by itself.
SEGMENT_WORDS, SEGMENT_ROWS = 1 << 19, 4096
#: The term of a segment's first row, which describes its texts; no word is empty.
TEXTS = b""


def packed(places: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pairs of a place and a count, 8 bytes each."""
    return np.stack([places, counts], axis=1).astype("<i4")


def unpacked(postings: bytes) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(postings, "<i4").reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1].astype(np.int64)


def binary_array(pairs: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Cut ``pairs`` after each of ``ends`` into values of a binary column."""
    offsets = np.concatenate([[0], ends * 8]).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(pairs.tobytes())])


def inverted(texts: DataFrame, words: Callable[[bytes], Sequence[bytes]], key: str, text: str,
             most_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Postings of all ``texts`` by segment, a group of whole texts of one task.

    One row per ``segment`` and ``term``: ``n_rows`` texts hold it, ``n_words``
    times in all; ``postings`` pairs places in the segment with counts.  In the
    row with the term :data:`TEXTS`, ``postings`` has every text's number of
    words, ``keys`` their keys in the order of places, which is ascending with
    NULL first, and ``n_rows`` counts texts with words.  A NULL text is empty.
    """
    kind = texts.schema[key].dataType.simpleString()

    def segment(number: int, keys: pa.Array, found: list[Sequence[bytes]]) -> pa.RecordBatch:
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        sizes = np.array([len(x) for x in found])
        terms = np.fromiter(map(numbers.__getitem__, chain.from_iterable(found)), np.int64, sizes.sum())
        pairs, counts = np.unique(terms * len(found) + np.repeat(np.arange(len(found)), sizes), return_counts=True)
        held = np.bincount(pairs // len(found), minlength=len(numbers))
        return pa.record_batch([
            pa.array(np.full(len(numbers) + 1, number)), pa.array([TEXTS, *numbers], pa.binary()),
            pa.array(np.append(np.count_nonzero(sizes), held)),
            pa.array(np.append(sizes.sum(), np.bincount(terms, minlength=len(numbers)))),
            binary_array(np.concatenate([packed(np.arange(len(found)), sizes), packed(pairs % len(found), counts)]),
                         len(found) + np.append(0, np.cumsum(held))),
            pa.concat_arrays([pa.array([keys], pa.list_(keys.type)), pa.nulls(len(numbers), pa.list_(keys.type))])],
            names=["segment", "term", "n_rows", "n_words", "postings", "keys"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, total = [], 0

        def finished() -> pa.RecordBatch:
            held.sort(key=lambda row: (row[0].is_valid, row[0].as_py()))
            return segment(number, pa.array([row[0].as_py() for row in held], held[0][0].type), [row[1] for row in held])

        for batch in batches:
            for row_key, content in zip(*batch.columns):
                held.append((row_key, words(content.as_py() or b"")))
                total += len(held[-1][1])
                if total >= SEGMENT_WORDS or len(held) >= most_rows:
                    yield finished()
                    number, total = number + 1, 0
                    held.clear()
        if held:
            yield finished()

    return texts.select(F.col(key), F.col(text).cast("binary")).mapInArrow(index, (
        f"segment bigint, term binary, n_rows bigint, n_words bigint, postings binary, keys array<{kind}>"))
