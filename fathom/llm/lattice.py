"""Probability of whole texts under a language model with subword lattices.

A word's lattice holds every way to spell it with the pieces of a vocabulary.
A forward recursion sums the probabilities of all of them.  Words that the
corpus knows also have their own share, from their counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.inverted import TEXTS, inverted, unpacked
from fathom.llm.stored import documents_in, stored
from fathom.llm.words import BLOCK, BYTE_VALUES, DOWN, INVERSE, UP, powers

#: Stands for the end of a text; no word holds white space.
END = b"\n"
#: How pieces write the space before a word.
SPACE = "▁"
#: Bytes of words put through the recursion together.
LATTICE_BYTES = 1 << 16
#: Words whose chances every task gets, at most, and the bytes of such a word.
COMMON_WORDS, COMMON_BYTES = 1 << 18, 48
#: What is summed up for each text: known words, and logarithms of chances.
SUMS = np.dtype([("known", "<i4"), ("base", "<f8"), ("score", "<f8")])


def text_words(content: bytes) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, and the end."""
    return [*content.lower().split(), END]


@lru_cache(maxsize=1)
def vocabulary(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def piece_counts(words: DataFrame, model: bytes) -> np.ndarray:
    """How often each piece of the vocabulary occurs in the different ``words``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        total = np.zeros(pieces.get_piece_size(), np.int64)
        for batch in batches:
            for ids in pieces.encode([word.decode() for word in batch.column(0).to_pylist()], num_threads=1):
                for i in ids:
                    total[i] += 1
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["piece", "n"])

    found = words.select("term").mapInArrow(count, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n")).collect()
    total = np.zeros(vocabulary(model).get_piece_size(), np.int64)
    for piece, n in found:  # one row per piece of the vocabulary at most
        total[piece] = n
    return total


class Lattice:
    """Sums over all spellings of a word."""

    def __init__(self, pieces: list[bytes], counts: np.ndarray):
        """``counts`` give each piece its probability, with 1/2 added to all."""
        scores = np.log(counts + 0.5) - np.log((counts + 0.5).sum())
        self.longest = max(map(len, pieces))
        self.tables = []
        for size in range(1, self.longest + 1):
            found: dict[int, float] = {}
            for piece, score in zip(pieces, scores):
                if len(piece) == size:  # a byte may also be a piece of text
                    code = int(prefix_sums(np.frombuffer(piece, np.uint8)[None])[0, -1])
                    found[code] = np.logaddexp(found.get(code, -np.inf), score)
            codes = np.array(sorted(found), np.uint64)
            self.tables.append((np.append(codes, np.uint64(2 ** 64 - 1)), np.array([found[int(c)] for c in codes] + [-np.inf])))

    def log_chances(self, words: np.ndarray) -> np.ndarray:
        """Natural logarithms for words of equal length, the rows of a byte matrix."""
        size, most = words.shape[1], min(self.longest, words.shape[1])
        sums = prefix_sums(words)
        down = DOWN if size <= len(DOWN) else powers(INVERSE, size)
        arcs = np.full((size + 1, most, len(words)), -np.inf)  # by end and length of a piece
        for length, (codes, scores) in enumerate(self.tables[:most], 1):
            code = (sums[:, length:] - sums[:, :-length]) * down[:size - length + 1]
            at = np.searchsorted(codes, code)
            arcs[length:, length - 1] = np.where(codes[at] == code, scores[at], -np.inf).T
        forward = np.full((most + size + 1, len(words)), -np.inf)
        forward[most] = 0
        for end in range(1, size + 1):
            before = forward[end:end + most][::-1]
            forward[most + end] = np.logaddexp.reduce(before + arcs[end], axis=0)
        return forward[-1]

    def of_words(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithms of the chances of ``words``, each after a space."""
        sizes = np.array([len(w) + 1 for w in words])
        order, result, begin = np.argsort(sizes, kind="stable"), np.empty(len(words)), 0
        while begin < len(order):
            size = int(sizes[order[begin]])
            last = int(np.searchsorted(sizes[order], size, side="right"))
            last = min(last, begin + max(1, LATTICE_BYTES // size))
            part = order[begin:last]
            content = b"".join(b" " + words[i] for i in part)
            result[part] = self.log_chances(np.frombuffer(content, np.uint8).reshape(len(part), size))
            begin = last
        return result


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums over each row's first bytes, from which stretches get their hashes."""
    up = UP if data.shape[1] <= 2 * BLOCK else powers(int(UP[1]), data.shape[1])
    sums = np.zeros((len(data), data.shape[1] + 1), np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:data.shape[1]], axis=1, out=sums[:, 1:])
    return sums


def piece_bytes(model: bytes) -> list[bytes]:
    """The vocabulary's pieces as bytes; byte pieces stand for their byte."""
    pieces = vocabulary(model)
    return [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]


def text_scores(docs: DataFrame, learn: Column, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely each whole text is, by a model of the texts where ``learn`` is true.

    One row per document: ``doc_id``, ``learnt``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that occur in learnt texts), ``train_tokens`` (all learnt
    tokens), ``base_score`` (words by their counts plus one) and ``score``, both
    as decimal logarithms.

    ``model`` is a sentencepiece vocabulary.  Each word known from ``c`` learnt
    tokens keeps ``c`` less a discount; what that frees is shared out among all
    possible words by their lattices.  The pieces' own chances come from the
    different words of the learnt texts.  A NULL or empty text is only its end;
    rows may repeat; with nothing to learn from, lattices alone decide.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    index = stored(inverted(rows.where("learn"), text_words, "doc_id", "text").withColumn("learnt", F.lit(True)).union(
        inverted(rows.where("NOT learn"), text_words, "doc_id", "text").withColumns(
            {"segment": -1 - F.col("segment"), "learnt": F.lit(False)})), "text-words")
    terms = index.where(~F.col("term").isin(TEXTS, END))
    words = stored(terms.groupBy("term").agg(
        F.coalesce(F.sum(F.when(F.col("learnt"), F.col("n_words"))), F.lit(0)).alias("n"),
        F.count(F.lit(1)).alias("segments")), "word-counts")
    n_words, known, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), *[F.count(F.when(F.expr(rule), 1)) for rule in ("n > 0", "n = 1", "n = 2")]).first()
    ends = rows.where("learn").count()
    discount = once / (once + 2 * twice) if once else 0.5
    chance_of_end = (ends + 1) / (n_words + ends + 2)
    free = discount * known / n_words if n_words else 1.0
    base_of = np.log10(n_words + ends + known + (ends > 0) + 1)
    pieces, counts = piece_bytes(model), piece_counts(words.where("n > 0"), model)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces, counts)
        for batch in batches:
            n = batch.column(1).to_numpy()
            own = np.maximum(n - discount, 0) / max(n_words, 1)
            chance = np.logaddexp(np.log(own, where=own > 0, out=np.full(len(n), -np.inf)),
                                  np.log(free) + lattice.of_words(batch.column(0).to_pylist()))
            yield pa.record_batch([*batch.columns, pa.array((chance + np.log1p(-chance_of_end)) / np.log(10))],
                                  names=[*batch.schema.names, "score"])

    chances = stored(words.mapInArrow(estimate, "term binary, n bigint, segments bigint, score double"), "word-chances")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def total(texts: pa.Table, parts: pa.Table) -> pa.Table:
        _, sizes = unpacked(texts["postings"][0].as_py())
        places = np.frombuffer(b"".join(parts["places"].to_pylist()), "<i4")
        sums = np.frombuffer(b"".join(parts["sums"].to_pylist()), SUMS)
        order = np.lexsort([sums["score"], places])  # parts arrive in any order
        known, base, score = (np.bincount(places[order], sums[c][order], len(sizes)) for c in SUMS.names)
        return pa.table({
            "doc_id": texts["keys"].combine_chunks().flatten(), "learnt": pa.array(np.full(len(sizes), texts["learnt"][0].as_py())),
            "n_tokens": pa.array(sizes), "n_known": pa.array(known.astype(np.int64) + (ends > 0)),
            "base_score": pa.array(base + np.log10(ends + 1) - sizes * base_of),
            "score": pa.array(score + np.log10(chance_of_end))})

    parts = summed_by_text(with_chances(terms.select("segment", "term", "postings"), chances))
    return (index.where(F.col("term") == TEXTS).select("segment", "postings", "keys", "learnt").groupBy("segment")
            .cogroup(parts.groupBy("at")).applyInArrow(total, (
                f"doc_id {kind}, learnt boolean, n_tokens bigint, n_known bigint, base_score double, score double"))
            .withColumn("train_tokens", F.lit(n_words + ends).cast("long")))


def with_chances(terms: DataFrame, chances: DataFrame) -> DataFrame:
    """``segment``, ``postings``, ``n`` and ``score`` of all ``terms``.

    The words of most segments, at most :data:`COMMON_WORDS` and none longer than
    :data:`COMMON_BYTES`, are sent to every task; only the others are shuffled.
    """
    spread = F.floor(F.log2("segments"))
    least, common = 64, 0
    for power, n in sorted(chances.groupBy(spread.alias("power")).count().collect(), reverse=True):
        common += n
        if common > COMMON_WORDS:
            break
        least = power
    is_common = (spread >= least) & (F.length("term") <= COMMON_BYTES)
    marked = terms.join(F.broadcast(chances.where(is_common).select("term", "n", "score")), "term", "left")
    rare = marked.where("score IS NULL").select("segment", "postings", "term").join(
        chances.where(~is_common).select("term", "n", "score"), "term")
    return marked.where("score IS NOT NULL").drop("term").unionByName(rare.drop("term"))


def summed_by_text(terms: DataFrame) -> DataFrame:
    """Sums over the terms that a task has at hand: for each segment (``at``), the
    ``places`` of texts and their :data:`SUMS`, both packed."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings = batch.column(1).to_pylist()
            places, counts = unpacked(b"".join(postings))
            repeats = np.array([len(p) // 8 for p in postings], np.int64)
            segment, n, score = (np.repeat(batch.column(c).to_numpy(), repeats) for c in (0, 2, 3))
            order = np.lexsort([places, segment])
            segment, places = segment[order], places[order]
            first = np.flatnonzero(np.diff(segment, prepend=~segment[:1]) | np.diff(places, prepend=-1))
            sums = np.empty(len(first), SUMS)
            for name, values in zip(SUMS.names, (n > 0, np.log10(n + 1), score)):
                sums[name] = np.add.reduceat((counts * values)[order], first) if len(first) else []
            segment, places = segment[first], places[first]
            begins = np.flatnonzero(np.diff(segment, prepend=~segment[:1]))
            ends = np.append(begins[1:], len(segment))
            yield pa.record_batch([
                pa.array(segment[begins]), pa.array([places[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary()),
                pa.array([sums[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary())], names=["at", "places", "sums"])

    return terms.select("segment", "postings", "n", "score").mapInArrow(add, "at bigint, places binary, sums binary")


def document_scores_from(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a folder; a seventh of them, by a hash of the id,
    is held out from learning."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return text_scores(documents_in(spark, folder), ~held_out, model).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
