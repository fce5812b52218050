"""Ranked search: the best documents for each of many items.

Terms belong to owners, from rare to common.  Items travel in bundles from owner
to owner, with a sparse score for each document of a segment that holds one of
their terms so far; each owner adds what its terms contribute.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.decontaminate import words
from fathom.llm.inverted import TEXTS, inverted, unpacked
from fathom.llm.stored import documents_in, stored
from fathom.operators.joins import broadcast_if_small

#: Documents listed for an item, and items in a bundle at most.
BEST, BUNDLE_ITEMS = 20, 512
#: An owner holds the terms in at most this share of the documents; the last, all others.
OWNER_SHARES = (1 / 64, 1 / 8)

BUNDLE = "segment bigint, bundle bigint, texts binary, cells binary, scores binary"


def contributions(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to documents that hold it ``counts`` times.

    ``lengths`` are 100 for a document of average length.
    """
    return 1_000_000_000 * counts // (1000 * counts + 12 * lengths)


def term_owner(n_texts: int, n_words: int):
    """Adds one owner's terms to the scores that a bundle brings along."""
    def add(_, bundle: pa.Table, terms: pa.Table) -> pa.Table:
        _, sizes = unpacked(bundle["texts"][0].as_py())
        lengths = 75 + 25 * sizes * n_texts // n_words
        scores = np.zeros(BUNDLE_ITEMS * len(sizes), np.int64)
        scores[np.frombuffer(bundle["cells"][0].as_py(), "<i4")] = np.frombuffer(bundle["scores"][0].as_py(), "<i8")
        for weight, postings, wanted in zip(*(terms[c].to_pylist() for c in ("weight", "postings", "wanted"))):
            (places, counts), (items, repeats) = unpacked(postings), unpacked(wanted)
            cells = items[:, None].astype(np.int64) * len(sizes) + places
            scores[cells] += weight * repeats[:, None] * contributions(counts, lengths[places])
        cells = np.flatnonzero(scores)
        return bundle.select(["segment", "bundle", "texts"]).append_column(
            "cells", pa.array([cells.astype("<i4").tobytes()])).append_column("scores", pa.array([scores[cells].tobytes()]))
    return add


def best_of_segments(bundles: DataFrame, best: int) -> DataFrame:
    """The ``best`` places in its segment for every item of a bundle."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, bundle, texts, cells, scores in zip(*(c.to_pylist() for c in batch.columns)):
                cells, scores = np.frombuffer(cells, "<i4"), np.frombuffer(scores, "<i8")
                item, place = np.divmod(cells, len(texts) // 8)
                order = np.lexsort([place, -scores, item])
                item = item[order]
                first = np.searchsorted(item, item)
                order = order[np.arange(len(item)) - first < best]
                yield pa.record_batch([pa.array(np.full(len(order), x)) for x in (segment, bundle)] + [
                    pa.array(x.astype(np.int64)) for x in (cells[order] // (len(texts) // 8), place[order], scores[order])],
                    names=["segment", "bundle", "item", "place", "score"])

    return bundles.mapInArrow(choose, "segment bigint, bundle bigint, item bigint, place bigint, score bigint")


def ranked_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``
    and ``score``, for scores above 0; equal scores go by ``doc_id``, NULL first.

    A score sums, over the item's terms with repeats, the term's weight (higher
    for rarer terms) times a part that grows with its count in the document and
    shrinks with the document's length, all in whole numbers.  A NULL text has no
    terms; items or documents without a common term have no rows.  Rows that
    repeat a document are ranked one by one, and so are repeated items.
    """
    bundles = stored(inverted(items, lambda x: list(words(x.decode())), item_id, item_text, BUNDLE_ITEMS), "item-terms")
    # The row that describes a segment's texts has a term of its own, which items share.
    index = stored(inverted(docs, lambda x: list(words(x.decode())), doc_id, text).join(
        broadcast_if_small(bundles.select("term").distinct()), "term", "left_semi"), "document-terms")
    texts, terms = index.where(F.col("term") == TEXTS), index.where(F.col("term") != TEXTS)
    n_texts, n_words = texts.agg(F.sum("n_rows"), F.sum("n_words")).first()
    n_texts, n_words = n_texts or 0, n_words or 1

    held = F.sum("n_rows")
    owner = F.lit(len(OWNER_SHARES))
    for number, share in reversed(list(enumerate(OWNER_SHARES))):
        owner = F.when(held <= share * n_texts, number).otherwise(owner)
    weights = terms.groupBy("term").agg(
        F.floor(1000 * F.log((2.0 * n_texts + 2) / (2 * held + 1))).alias("weight"), owner.alias("owner"))
    wanted = stored(bundles.where(F.col("term") != TEXTS).select(
        F.col("segment").alias("bundle"), "term", F.col("postings").alias("wanted")).join(weights, "term"), "wanted-terms")
    lists = terms.select("segment", "term", "postings").join(broadcast_if_small(wanted), "term").drop("term")

    none = F.lit(b"")
    moving = texts.join(lists.select("segment", "bundle").distinct(), "segment").select(
        "segment", "bundle", F.col("postings").alias("texts"), none.alias("cells"), none.alias("scores"))
    for number in range(len(OWNER_SHARES) + 1):
        owned = lists.where(F.col("owner") == number).select(
            F.col("segment").alias("at"), F.col("bundle").alias("for"), "weight", "postings", "wanted")
        moving = moving.groupBy("segment", "bundle").cogroup(owned.groupBy("at", "for")).applyInArrow(
            term_owner(n_texts, n_words), BUNDLE)

    keys = texts.select("segment", F.col("keys").alias("doc_ids"))
    found = best_of_segments(moving, best).join(broadcast_if_small(keys), "segment").select(
        "bundle", "item", F.expr("doc_ids[int(place)]").alias("doc_id"), "score")
    order = Window.partitionBy("bundle", "item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ids = bundles.where(F.col("term") == TEXTS).select(F.col("segment").alias("bundle"), F.col("keys").alias("item_ids"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(
        broadcast_if_small(ids), "bundle").select(F.expr("item_ids[int(item)]").alias("item_id"), "rank", "doc_id", "score")


def benchmark_search_from(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of a folder for each of its benchmark items."""
    return ranked_documents(documents_in(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
