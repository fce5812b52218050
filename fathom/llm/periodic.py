"""Runs of words that repeat with a period, in every text.

Longest common extensions (LCE) of two places come from a sparse suffix array:
only suffixes at places whose number modulo :data:`MODULUS` is in :data:`COVER`
are sorted.  Any two places reach such a pair within a few words, from where a
range-minimum table over neighbours' common prefixes gives the rest.  Places on
a grid as wide as each period are tried, n/1 + n/2 + n/3 + ... in all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.words import mixed

#: Least words in a run, and least repeats of its period.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: Residues of sorted suffixes: any two residues differ by a pair of these.
COVER, MODULUS = (0, 1, 3), 7
#: Steps from places with residues i and j to the next pair of sorted suffixes.
STEPS = np.array([[next(s for s in range(MODULUS) if (i + s) % MODULUS in COVER and (j + s) % MODULUS in COVER)
                   for j in range(MODULUS)] for i in range(MODULUS)])
#: Words compared before any extension, and places tried together.
PROBE, PLACES = 8, 1 << 20


class CommonExtensions:
    """Answers how many words match from two places on."""

    def __init__(self, codes: np.ndarray):
        """``codes`` number the words, from 1."""
        size = len(codes)
        self.codes = np.concatenate([codes, np.zeros(2 * MODULUS, np.int64)])  # 0 marks the end
        places = np.flatnonzero(np.isin(np.arange(size) % MODULUS, COVER))
        number = np.full(size + 2 * MODULUS, -1)
        number[places] = np.arange(len(places))
        order = np.lexsort([self.codes[places + k] for k in reversed(range(MODULUS))])
        sorted_words = np.stack([self.codes[places[order] + k] for k in range(MODULUS)])
        ranks = [self.ranked(order, (np.diff(sorted_words) != 0).any(axis=0))]
        width = MODULUS
        while ranks[-1].max() < len(places) - 1:  # double the sorted width
            after = places + width
            later = np.where(after < size, ranks[-1][number[np.minimum(after, size)]], -1)
            order = np.lexsort([later, ranks[-1]])
            ranks.append(self.ranked(order, (np.diff(ranks[-1][order]) != 0) | (np.diff(later[order]) != 0)))
            width *= 2
        order = np.argsort(ranks[-1])
        self.rank = np.full(len(number), -1)
        self.rank[places] = ranks[-1]
        self.table = [self.neighbours(places, number, ranks, order)]
        while 2 ** len(self.table) <= len(self.table[0]):
            last, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def ranked(order: np.ndarray, differs: np.ndarray) -> np.ndarray:
        rank = np.empty(len(order), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(differs)])
        return rank

    def neighbours(self, places, number, ranks, order) -> np.ndarray:
        """Common prefixes of suffixes that follow each other in sorted order."""
        one, two = places[order[:-1]], places[order[1:]]
        length, end = np.zeros(len(one), np.int64), len(number) - 2 * MODULUS
        for level in reversed(range(len(ranks))):
            i, j = one + length, two + length
            inside = np.maximum(i, j) < end
            i, j = number[np.where(inside, i, 0)], number[np.where(inside, j, 0)]
            length += np.where(inside & (ranks[level][i] == ranks[level][j]), MODULUS << level, 0)
        return length + self.few_words(one + length, two + length, np.full(len(one), MODULUS))

    def few_words(self, one: np.ndarray, two: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Matching words, up to ``most``."""
        same, alive = np.zeros(len(one), np.int64), np.ones(len(one), bool)
        for k in range(int(most.max(initial=0))):
            i, j = np.minimum(one + k, len(self.codes) - 1), np.minimum(two + k, len(self.codes) - 1)
            alive = alive & (k < most) & (self.codes[i] == self.codes[j]) & (self.codes[i] > 0)
            same += alive
        return same

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Matching words from the different places ``one`` and ``two`` on."""
        steps = STEPS[one % MODULUS, two % MODULUS]
        same = self.few_words(one, two, steps)
        i, j = self.rank[one + steps], self.rank[two + steps]
        low, high = np.minimum(i, j), np.maximum(i, j)
        whole = (same == steps) & (low >= 0)
        low, high = np.where(whole, low, 0), np.where(whole, high, 1)
        level = np.frexp(high - low)[1] - 1
        rest = np.zeros(len(one), np.int64)
        for n in np.unique(level):
            at = level == n
            rest[at] = np.minimum(self.table[n][low[at]], self.table[n][high[at] - 2 ** n])
        return same + np.where(whole, rest, 0)


def grid(size: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try: a run covers two places of its period's grid,
    a step apart, and the word after the second."""
    periods = np.arange(1, size // LEAST_REPEATS + 1)
    steps = np.maximum(periods, least)
    tries = np.maximum(size - PROBE - periods, 0) // steps + 1
    ends = np.cumsum(tries)
    for part in np.split(np.arange(len(periods)), np.searchsorted(ends, np.arange(PLACES, ends[-1], PLACES))):
        period = np.repeat(periods[part], tries[part])
        nth = np.arange(len(period)) - np.repeat(np.cumsum(tries[part]) - tries[part], tries[part])
        yield nth * np.repeat(steps[part], tries[part]), period


def periodic_runs(codes: np.ndarray) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run, by start and period."""
    none = np.empty((0, 3), np.int64)
    size = len(codes) - PROBE + 1
    if len(codes) < LEAST_WORDS:
        return none
    probes = np.zeros(size, np.uint64)
    for k in range(PROBE):
        probes = mixed(probes + codes[k:k + size].astype(np.uint64))
    if len(np.unique(probes)) == size:
        return none
    hits = []
    for place, period in grid(len(codes), LEAST_WORDS // LEAST_REPEATS):
        inside = place + period < size
        place, period = place[inside], period[inside]
        same = probes[place] == probes[place + period]
        hits.append(np.stack([place[same], period[same]]))
    place, period = np.concatenate(hits, axis=1)
    if not len(place):
        return none
    after = CommonExtensions(codes)(place, place + period)
    back = len(codes) - place  # the word before a place, seen from the end
    before = CommonExtensions(codes[::-1])(back, back - period)
    runs = np.stack([place - before, before + period + after, period])
    runs = runs[:, runs[1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)]
    # A stretch also has the multiples of its smallest period.
    runs = np.unique(runs, axis=1)
    first = np.ones(runs.shape[1], bool)
    first[1:] = (np.diff(runs[:2]) != 0).any(axis=0)
    runs = runs[:, first]
    return runs[:, np.lexsort((runs[2], runs[0]))].T


def kept_words(size: int, runs: np.ndarray) -> np.ndarray:
    """Words that no run repeats: all but those after a run's first period."""
    edges = np.bincount(runs[:, 0] + runs[:, 2], minlength=size + 1) - np.bincount(
        runs[:, 0] + runs[:, 1], minlength=size + 1)
    return np.flatnonzero(np.cumsum(edges)[:size] == 0)


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Periodic runs of every document: ``doc_id``, ``runs`` (an array of
    ``start``, ``length`` and ``period`` in words) and ``collapsed``, the text with
    one period left of each run and single spaces between words.

    Words end at ASCII white space.  A run is a stretch with the smallest period
    ``period``, of at least :data:`LEAST_WORDS` words and :data:`LEAST_REPEATS`
    periods, that no neighbouring word continues.  A NULL, empty or short text has
    no runs; rows may repeat, and a NULL ``doc_id`` stays.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = [], []
            for content in batch.column(1):
                words = (content.as_py() or b"").split()  # of bytes: at ASCII white space only
                numbers = defaultdict()
                numbers.default_factory = numbers.__len__
                runs = periodic_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) + 1)
                found.append(runs)
                if len(runs):
                    words = [words[i] for i in kept_words(len(words), runs).tolist()]
                collapsed.append(b" ".join(words))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            columns = [pa.array(x) for x in np.concatenate(found).T] if found else [pa.array([], pa.int64())] * 3
            runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            yield pa.record_batch([batch.column(0), runs, pa.array(collapsed, pa.binary())],
                                  names=["doc_id", "runs", "collapsed"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("content"))
    return rows.mapInArrow(find, (
        f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary")).withColumn(
        "collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with the most repeats, and
    digests of all runs and of the collapsed text.

    Of runs with equally many repeats the first, then the one with the smaller
    period, is reported; a document without runs has NULLs there.
    """
    # Quotients of lengths below 2^26 are equal only if the exact fractions are.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return repeated_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
