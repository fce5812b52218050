"""Passages that documents repeat from one another, grouped at minimisers.

Of all places in all texts only those stay that begin a minimiser, the
smallest hash among neighbouring runs of words.  Every stretch of
:data:`PASSAGE` words belongs to the minimiser in it, and equal stretches choose
the same one.  So only stretches whose minimiser stands in several documents
are grouped, and of those every single one is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.stored import documents_in, stored
from fathom.llm.words import BASE, INVERSE, mixed, powers, word_hashes
from fathom.operators.joins import broadcast_if_small

#: Words in a reported passage at least.
PASSAGE = 50
#: Words hashed at a place, and places of which the smallest hash is kept.
#: A run and the places after it cover a passage, and leave no word uncovered.
RUN, PLACES = 26, PASSAGE - 26 + 1


def stretch_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each stretch of ``size`` words."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(INVERSE, len(words)), dtype=np.uint64)])
    return mixed((sums[size:] - sums[:-size]) * powers(BASE, len(words) - size + 1))


def minimisers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each kept suffix, where the first passage that belongs to it begins,
    how many follow one another from there, and the hash of its first run."""
    if len(words) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = stretch_hashes(words, RUN)
    chosen = sliding_window_view(runs, PLACES).argmin(axis=1) + np.arange(len(runs) - PLACES + 1)
    begins = np.flatnonzero(np.diff(chosen, prepend=-1))
    return begins, np.diff(begins, append=len(chosen)), runs[chosen[begins]]


def suffixes(rows: DataFrame) -> DataFrame:
    """``row_key``, ``begin`` and ``run`` of every kept suffix, see :func:`minimisers`."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [minimisers(word_hashes(text)) for text in part.column(1).to_pylist()]
                keys = np.repeat(part.column(0).to_numpy(), [len(begins) for begins, *_ in found])
                begins, _, runs = (np.concatenate(x) for x in zip(*found))
                yield pa.record_batch([pa.array(keys), pa.array(begins, pa.int32()), pa.array(runs.view(np.int64))],
                                      names=["row_key", "begin", "run"])

    return rows.select("row_key", "text").mapInArrow(keep, "row_key bigint, begin int, run bigint")


def with_passages(wanted: DataFrame) -> DataFrame:
    """For ``text`` and the ``begins`` of kept suffixes: ``row_key``, ``begin``,
    ``run``, and the hashes of the ``passages`` that belong to the suffix."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, found = batch.slice(start, 500), []
                for text, asked in zip(part.column(1).to_pylist(), part.column(2)):
                    words = word_hashes(text)
                    begins, sizes, runs = minimisers(words)
                    at = np.searchsorted(begins, asked.values.to_numpy())
                    begins, sizes = begins[at], sizes[at]
                    places = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    found.append((begins, sizes, runs[at], stretch_hashes(words, PASSAGE)[places]))
                keys = np.repeat(part.column(0).to_numpy(), [len(begins) for begins, *_ in found])
                begins, sizes, runs, passages = (np.concatenate(x) for x in zip(*found))
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.record_batch(
                    [pa.array(keys), pa.array(begins, pa.int32()), pa.array(runs.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(passages.view(np.int64)))],
                    names=["row_key", "begin", "run", "passages"])

    return wanted.select("row_key", "text", "begins").mapInArrow(
        look, "row_key bigint, begin int, run bigint, passages array<bigint>")


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of at least :data:`PASSAGE` words that other documents have too.

    One row per stretch: ``doc_id``, ``begin`` and ``end`` as places of words
    (the end exclusive) and ``n_words``.  Stretches that overlap or touch are
    joined.  Documents that repeat nothing, NULL and short texts have no row.
    Rows that are equal in id and text count as one document.

    Only hashes of kept places are shuffled at first.  Passages are hashed for
    runs that stand in several documents, and places with equal passages become
    one before these are grouped, so that thousands of copies make no large group.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"))
    several = (suffixes(rows).groupBy("run").agg(F.min("row_key").alias("low"), F.max("row_key").alias("high"))
               .where("low < high").select("run"))
    kept = stored(suffixes(rows).join(stored(several, "repeated-runs"), "run"), "kept-suffixes")
    asked = stored(kept.groupBy("row_key").agg(F.collect_set("begin").alias("begins")), "places")
    places = stored(with_passages(rows.drop("doc_id").join(broadcast_if_small(asked), "row_key"))
                    .withColumn("kind", F.xxhash64("passages")), "place-passages")

    kinds = stored(places.groupBy("kind", "run", "passages").agg(
        F.min("row_key").alias("low"), F.max("row_key").alias("high")), "passage-kinds")
    # All passages of a kind that several documents have are repeated.  Those of
    # other kinds are looked up one by one among all that share their run.
    whole, lone = kinds.where("low < high"), kinds.where("low = high")
    repeated = stored(kinds.join(lone.select("run").distinct(), "run", "left_semi")
                      .select("low", "high", F.explode("passages").alias("passage"))
                      .groupBy("passage").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                      .where("low < high").select("passage"), "repeated-passages")
    single = lone.select("kind", F.posexplode("passages").alias("place", "passage")).join(repeated, "passage")
    found = stored(whole.select("kind", F.lit(0).alias("place"), F.size("passages").alias("size"))
                   .union(single.select("kind", "place", F.lit(1))), "found-passages")

    spans = places.select("kind", "row_key", "begin").join(found, "kind").select(
        "row_key", (F.col("begin") + F.col("place")).cast("long").alias("begin"),
        (F.col("begin") + F.col("place") + F.col("size") + PASSAGE - 1).cast("long").alias("end")).distinct()
    earlier = Window.partitionBy("row_key").orderBy("begin", "end")
    parts = (spans.withColumn("reached", F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("part", F.count(F.when(F.col("reached").isNull() | (F.col("begin") > F.col("reached")), 1))
                         .over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("row_key", "part").agg(F.min("begin").alias("begin"), F.max("end").alias("end")))
    names = docs.select(F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"), F.col(doc_id).alias("doc_id")).distinct()
    return parts.join(names, "row_key").select("doc_id", "begin", "end", (F.col("end") - F.col("begin")).alias("n_words"))


def document_repeats_from(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that several documents of a folder share."""
    return repeated_passages(documents_in(spark, folder))
