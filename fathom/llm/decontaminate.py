"""Benchmark passages in training documents, found with a positional index.

The index is cut into segments of whole documents.  A segment holds, for each
term, the sorted positions at which it stands, so a search needs no shuffle of
the corpus: every task intersects the position lists of its own segments.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fathom.llm.memory import releasing
from fathom.llm.stored import documents_in, no_rows, stored
from fathom.session import limit_batches

#: A word: ASCII letters and digits and all characters beyond ASCII, as UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Consecutive words of an item that count as a copied passage.
WINDOW = 10
#: Words that a near match may be away from their place in the passage.
SLOP = 2
#: Positions left free between documents, so that no match spans two.
GAP = 64
#: Words in a segment, windows searched together, and places tried together.
SEGMENT_WORDS, BLOCK_WINDOWS, PLACES = 1 << 19, 1 << 17, 1 << 20
#: Segments that a task reads or writes at once, and documents it takes up at once.
GROUP_SEGMENTS, TAKEN_DOCUMENTS = 4, 1024


def words(text: str | None) -> Iterator[bytes]:
    """Words in order, with A to Z in lower case; long texts go in stretches."""
    content, begin = (text or "").encode("utf-8", "surrogatepass").lower(), 0
    while begin < len(content):
        end = content.find(b" ", begin + (1 << 20)) if len(content) - begin > 1 << 20 else -1
        end = len(content) if end < 0 else end
        yield from WORD.findall(content[begin:end])
        begin = end


def segment(doc_ids: list, hashes: list, sizes: list, found: list) -> pa.RecordBatch:
    """A row of the index: the postings of some documents, from the words ``found`` in each."""
    # Counting by the dictionary's own length would make it refer to itself, and
    # such a cycle stays in memory, with all its words, long after its segment.
    numbers = defaultdict(count().__next__)
    terms = np.fromiter(map(numbers.__getitem__, chain.from_iterable(found)), np.int32, sum(sizes))
    places = np.arange(len(terms), dtype=np.int64) + np.repeat(np.arange(len(sizes)) * GAP, sizes)
    order = np.argsort(terms, kind="stable")
    steps = np.diff(places[order], prepend=0).astype(np.int32)
    return pa.record_batch(
        [pa.array([x]) for x in (doc_ids, hashes, sizes)]
        + [pa.array([list(numbers)], pa.list_(pa.binary())),
           pa.array([np.bincount(terms, minlength=len(numbers))], pa.list_(pa.int64())),
           pa.array([steps], pa.list_(pa.int32()))],
        names=["doc_ids", "text_hashes", "n_words", "terms", "counts", "steps"])


def positional_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of every word of every document.

    One row per segment: ``doc_ids``, ``text_hashes`` and ``n_words`` of its
    documents, ``terms`` with their ``counts``, and ``steps``: all positions,
    term by term in order, as differences.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list, list] = ([], [], [], [])
        total = 0
        for part in (batch.slice(at, TAKEN_DOCUMENTS) for batch in batches for at in range(0, batch.num_rows, TAKEN_DOCUMENTS)):
            for row in zip(*(column.to_pylist() for column in part.columns)):
                found = list(words(row[2]))
                for column, value in zip(held, (row[0], row[1], len(found), found)):
                    column.append(value)
                total += len(found) + 1
                if total >= SEGMENT_WORDS:
                    yield segment(*held)
                    held, total = ([], [], [], []), 0
        if held[0]:
            yield segment(*held)

    return stored(rows.mapInArrow(releasing(index), (
        f"doc_ids array<{kind.simpleString()}>, text_hashes array<bigint>, n_words array<bigint>, "
        "terms array<binary>, counts array<bigint>, steps array<int>")), "positional-index", GROUP_SEGMENTS)


class Passages:
    """Windows of benchmark items, each with its words from rarest to commonest."""

    def __init__(self, windows: list[tuple[int, list[bytes]]], counts: dict[bytes, int]):
        self.terms = sorted({w for _, window in windows for w in window})
        number = {term: n for n, term in enumerate(self.terms)}
        self.items = np.array([item for item, _ in windows], np.int32)
        self.sizes = np.array([len(window) for _, window in windows], np.int64)
        self.words = np.full((len(windows), WINDOW), -1, np.int64)
        self.offsets = np.zeros((len(windows), WINDOW), np.int64)
        for row, (_, window) in enumerate(windows):
            rarest = sorted(range(len(window)), key=lambda at: (counts.get(window[at], 0), at))
            self.words[row, :len(window)] = [number[window[at]] for at in rarest]
            self.offsets[row, :len(window)] = rarest

    def find(self, terms: list[bytes], counts: np.ndarray, steps: np.ndarray, slop: int) -> Iterator:
        """Matches in one segment: arrays of window numbers, places and whether
        every word stands exactly in its place.

        Lists of postings are intersected from the rarest word of a window on,
        each moved by the word's offset; ``slop`` lets a word stand that far off.
        """
        number, ends = {term: n for n, term in enumerate(terms)}, np.cumsum(counts)
        here = np.array([number.get(term, -1) for term in self.terms], np.int64)
        places, lists, held = np.cumsum(steps), [np.empty(0, np.int64)], np.zeros(len(here) + 1, np.int64)
        for term, n in enumerate(here):
            if n >= 0:
                lists.append((term << 40) + places[ends[n] - counts[n]:ends[n]])
                held[term] = counts[n]
        postings = np.append(np.concatenate(lists), np.iinfo(np.int64).max)
        begins = np.cumsum(held) - held
        possible = np.flatnonzero(((self.words < 0) | (held[self.words] > 0)).all(axis=1))
        tried = np.cumsum(held[self.words[possible, 0]])
        for part in np.split(possible, np.searchsorted(tried, np.arange(PLACES, tried[-1] if len(tried) else 0, PLACES))):
            first = self.words[part, 0]
            window = np.repeat(part, held[first])
            nth = np.arange(len(window)) - np.repeat(np.cumsum(held[first]) - held[first], held[first])
            start = (postings[begins[self.words[window, 0]] + nth] & ((1 << 40) - 1)) - self.offsets[window, 0]
            exact = np.ones(len(window), bool)
            for column in range(1, WINDOW):
                term = self.words[window, column]
                wanted = (term << 40) + start + self.offsets[window, column]
                near = postings[np.searchsorted(postings, wanted - slop)] <= wanted + slop
                exact &= (postings[np.searchsorted(postings, wanted)] == wanted) | (term < 0)
                keep = near | (term < 0)
                window, start, exact = window[keep], start[keep], exact[keep]
            yield window, start, exact


def passage_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list]]:
    """Items and their windows, in blocks of a bounded number of windows."""
    items, windows = [], []
    for item, content in benchmark.select(item_id, text).toLocalIterator():
        found = list(words(content))
        items.append(item)
        for begin in range(max(len(found) - WINDOW + 1, min(len(found), 1))):
            windows.append((len(items) - 1, found[begin:begin + WINDOW]))
            if len(windows) >= BLOCK_WINDOWS:
                yield items, windows
                items, windows = [item], []
    if windows:
        yield items, windows


def passage_matches(index: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                    slop: int = SLOP) -> DataFrame:
    """Where items of ``benchmark`` occur in the documents of ``index``.

    One row per document, item and stretch: ``doc_id``, ``text_hash``,
    ``item_id``, ``exact``, and the stretch of words from ``begin`` to before
    ``end``.  A window is :data:`WINDOW` consecutive words of an item, or all
    words of a shorter one.  ``exact`` stretches hold whole windows word for
    word; the others are near matches, whose words stand at most ``slop`` off.

    The benchmark is the query set: it is searched in blocks, each sent to all
    segments, so any number of items works.
    """
    spark = index.sparkSession
    id_kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    item_kind = benchmark.schema[item_id].dataType
    schema = (f"doc_id {id_kind}, text_hash bigint, item_id {item_kind.simpleString()}, exact boolean, begin bigint, end bigint")
    found = no_rows(spark, schema)
    for items, windows in passage_blocks(benchmark, item_id, text):
        terms = spark.createDataFrame(pa.table({"term": pa.array({w for _, x in windows for w in x}, pa.binary())}))
        totals = (index.select(F.explode(F.arrays_zip("terms", "counts")).alias("x"))
                  .select(F.col("x.terms").alias("term"), F.col("x.counts").alias("n"))
                  .join(F.broadcast(terms), "term").groupBy("term").agg(F.sum("n").alias("n")))
        passages = Passages(windows, {bytes(term): n for term, n in totals.collect()})
        found = found.union(index.select("doc_ids", "text_hashes", "n_words", "terms", "counts", "steps")
                            .mapInArrow(releasing(searcher(passages, pa.array(items, to_arrow_type(item_kind)), slop)), schema))
    return found


def searcher(passages: Passages, items: pa.Array, slop: int):
    """The task that searches segments for one block of passages."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, hashes, sizes, terms, counts, steps = (column[row].values for column in batch.columns)
                lengths = sizes.to_numpy()
                begins = np.cumsum(lengths + GAP) - lengths - GAP
                for window, start, exact in passages.find(terms.to_pylist(), counts.to_numpy(),
                                                          steps.to_numpy(), slop):
                    doc = np.searchsorted(begins, start + GAP // 2, side="right") - 1
                    begin = start - begins[doc]
                    yield stretches(doc, passages.items[window], exact, np.maximum(begin, 0),
                                    np.minimum(begin + passages.sizes[window], lengths[doc]),
                                    doc_ids, hashes, items)
    return search


def stretches(doc, item, exact, begin, end, doc_ids, hashes, items) -> pa.RecordBatch:
    """Join matches of the same document and item that touch or overlap."""
    order = np.lexsort((begin, exact, item, doc))
    doc, item, exact, begin, end = (x[order] for x in (doc, item, exact, begin, end))
    new = np.ones(len(doc), bool)
    if len(doc):
        new[1:] = ((np.diff(doc) != 0) | (np.diff(item) != 0) | (exact[1:] != exact[:-1])
                   | (begin[1:] > end[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(first) else first
    at = pa.array(doc[first])
    return pa.record_batch([doc_ids.take(at), hashes.take(at), items.take(pa.array(item[first])),
                            pa.array(exact[first]), pa.array(begin[first], pa.int64()),
                            pa.array(end[last], pa.int64())],
                           names=["doc_id", "text_hash", "item_id", "exact", "begin", "end"])


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """What each document holds of the benchmark.

    One row per document: ``doc_id``, ``text_hash`` (xxHash64 of the text),
    ``n_words``, ``n_hit`` (words inside exact matches), ``items`` (sorted ids,
    as text, of items that match exactly) and ``near_items`` (those that match
    exactly or nearly).  A NULL or wordless text has no words and no matches,
    and an empty benchmark has no passages that could match; rows that repeat
    another row get the same result.
    """
    index = positional_index(docs, doc_id, text)
    found = stored(passage_matches(index, benchmark, item_id, item_text), "passage-matches")
    key = ["doc_id", "text_hash"]
    before = Window.partitionBy(*key).orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    hits = (found.where("exact").select(*key, "begin", "end").distinct()
            .withColumn("from", F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))))
            .groupBy(*key).agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    named = found.groupBy(*key).agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("items"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("near_items"))
    documents = index.select(F.explode(F.arrays_zip("doc_ids", "text_hashes", "n_words")).alias("x")).select(
        F.col("x.doc_ids").alias("doc_id"), F.col("x.text_hashes").alias("text_hash"),
        F.col("x.n_words").alias("n_words"))
    none = F.array().cast("array<string>")
    return (null_safe_left(null_safe_left(documents, hits, key), named, key)
            .select(*key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))


def null_safe_left(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Left join on ``key``, where NULL equals NULL."""
    other = right.withColumnsRenamed({c: f"other_{c}" for c in key})
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"other_{c}"))
    return left.join(other, same, "left").drop(*[f"other_{c}" for c in key])


def benchmark_overlap_from(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of a folder of tables."""
    found = contamination(documents_in(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage word for word."""
    found = stored(passage_matches(positional_index(docs, doc_id, text), benchmark).where("exact")
                   .select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct(),
                   "contaminated-documents")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"),
                       F.xxhash64(F.col(text)).alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    return rows.join(found, same, "left_anti").select("row.*")
