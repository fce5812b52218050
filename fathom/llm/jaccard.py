"""Near duplicates: documents whose word shingles overlap by Jaccard similarity.

A set join with prefix filtering.  Only documents that share most of their
shingles with others take part.  Shingles are ordered from rare to frequent, and
two sets of the wanted similarity share one of their first shingles.
Equal sets count as one node.  Where many nodes share a shingle, they are first
compared with a few leaders only; pairs that these links already put in one
group need no comparison, and all other pairs are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from fathom.llm.components import connected
from fathom.llm.memory import releasing
from fathom.llm.stored import documents_in, no_rows, stored
from fathom.llm.words import word_hashes
from fathom.operators.joins import broadcast_if_small
from fathom.session import limit_batches

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE_WORDS, PERCENT = 5, 80
#: Bytes of text to a range of shingles counted together, and shingles in a segment.
RANGE_BYTES, SEGMENT_SHINGLES = 1 << 23, 1 << 18
#: Documents that make a shingle frequent, and frequent shingles that tasks know, at most.
FREQUENT, MOST_FREQUENT = 4, 1 << 18
#: Rounds of comparing with leaders, and leaders to a shingle class in each.
ROUNDS, LEADERS = 2, 8

MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                              0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]


def all_shingles(text: str | None) -> np.ndarray:
    """Hashes of all shingles in their order; all words make one if there are fewer."""
    codes = word_hashes(text)
    if len(codes) < SHINGLE_WORDS:
        return codes[:0] if not len(codes) else np.array([xxhash.xxh3_64_intdigest(codes.tobytes())], np.uint64)
    size = len(codes) - SHINGLE_WORDS + 1
    together = sum(codes[i:i + size] * MIX[i] for i in range(SHINGLE_WORDS))
    return together ^ (together >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles."""
    found = np.sort(all_shingles(text))
    first = np.ones(len(found), bool)
    first[1:] = found[1:] != found[:-1]
    return found[first]


def sketch(own: np.ndarray) -> np.ndarray:
    """Whether each class of shingles has an odd number in the set, as 64-bit words.

    Two sets differ in at least as many shingles as their sketches in bits.  A
    set has 4 to 8 classes for each of its shingles, in a power of two.
    """
    classes = 64 * max(8, 1 << (len(own) // 16).bit_length())
    odd = np.bincount((own % np.uint64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def differing_bits(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ, the longer one folded to half its size
    if need be; 0 if it is longer than that."""
    def folded(one: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(F.size(one) == 2 * half, F.zip_with(
            F.slice(one, 1, half), F.slice(one, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(one)

    bits = F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.coalesce(F.aggregate(bits, F.lit(0), lambda total, x: total + x), F.lit(0))


def code_parts(grams: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each shingle in the upper half, its code there in the lower."""
    low = np.uint64(0xFFFFFFFF)
    return ((grams >> np.uint64(32)) % np.uint64(ranges) << np.uint64(32)) | (grams & low)


def binary(values: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in values], pa.binary())


def shingle_counts(docs: DataFrame) -> tuple[DataFrame, int]:
    """How many shingles of each document stand in others too, and how often.

    Rows with ``n`` are documents, one each: ``doc_id``, ``row_key``,
    set size ``n``, ``node``, a hash of the set, and ``shared``, the number of its
    shingles that other documents have.  Rows with ``gram`` give the ``count`` of a
    shingle of many documents, see :func:`code_parts`.  Also returns the number of
    ranges.

    Each task counts within a segment of documents first.  A shingle that many
    documents share then crosses the network once per segment.  What a range of
    shingles finds for the documents of a segment goes back to it in one row.
    """
    ranges = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    kind = docs.schema["doc_id"].dataType
    fields = {"doc_id": to_arrow_type(kind), "row_key": pa.int64(), "n": pa.int64(), "node": pa.int64(), "shared": pa.int64(),
              "gram": pa.int64(), "count": pa.int64(), "segment": pa.int64(), "place": pa.int64(), "places": pa.binary(),
              "sizes": pa.binary(), "range": pa.int64(), "codes": pa.binary(), "common": pa.binary(), "weights": pa.binary()}
    result, counted = list(fields)[:7], list(fields)[:11]

    def batch_of(names: list[str], size: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([columns.get(c, pa.nulls(size, fields[c])) for c in names], names=names)

    def segment(number: int, ids: list, keys: list[int], found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes, keys = np.array(list(map(len, found))), np.array(keys, np.int64)
        codes = code_parts(np.concatenate(found), ranges)
        order = np.argsort(codes, kind="stable")
        codes, doc = codes[order], np.repeat(np.arange(len(found)), sizes)[order]
        first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
        repeats = np.diff(first, append=len(codes))
        alone = np.repeat(repeats == 1, repeats)
        nodes = pa.array([xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63) if len(own) else None for own in found], pa.int64())
        yield batch_of(list(fields), len(found), doc_id=pa.array(ids, fields["doc_id"]), row_key=pa.array(keys), n=pa.array(sizes),
                       node=nodes, shared=pa.array(np.bincount(doc[~alone], minlength=len(found))), range=pa.array(keys % ranges),
                       segment=pa.array([number] * len(found), pa.int64()), place=pa.array(np.arange(len(found))))
        common, weights = codes[first[repeats > 1]], repeats[repeats > 1].astype("<i4")
        codes, doc = codes[alone], doc[alone]
        cuts, common_cuts = (np.searchsorted(x, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32)) for x in (codes, common))
        columns: dict[str, list[np.ndarray]] = {c: [] for c in ("places", "sizes", "codes", "common", "weights")}
        for begin, end, other, last in zip(cuts, cuts[1:], common_cuts, common_cuts[1:]):
            by_doc = np.argsort(doc[begin:end], kind="stable")
            own = doc[begin:end][by_doc]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            for name, values in zip(columns, (own[starts].astype("<i4"), np.diff(starts, append=len(own)).astype("<i4"),
                                              codes[begin:end][by_doc].astype("<u4"), common[other:last].astype("<u4"), weights[other:last])):
                columns[name].append(values)
        yield batch_of(list(fields), ranges, range=pa.array(np.arange(ranges)), segment=pa.array([number] * ranges, pa.int64()),
                       **{c: binary(x) for c, x in columns.items()})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        total, number = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2)):
                own = shingles(row[2].as_py())
                for column, value in zip(held, (row[0], row[1], own)):
                    column.append(value)
                total += len(own) + 1
                if total >= SEGMENT_SHINGLES:
                    yield from segment(number, *held)
                    held, total, number = ([], [], []), 0, number + 1
        if held[0]:
            yield from segment(number, *held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}
        for batch in batches:
            is_document = batch["codes"].is_null()
            yield batch.filter(is_document).select(counted)
            parts = batch.filter(pc.invert(is_document)).select(["range", "segment", "places", "sizes", "codes", "common", "weights"])
            for number, *part in zip(*(x.to_pylist() for x in parts.columns)):
                waiting.setdefault(number, []).append(tuple(part))
        while waiting:
            number, parts = waiting.popitem()
            segments, *packed = zip(*parts)
            places, sizes, codes, common, weights = (
                np.frombuffer(b"".join(x), kind) for x, kind in zip(packed, ("<i4", "<i4", "<u4", "<u4", "<i4")))
            different, which = np.unique(np.concatenate([codes, common]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([np.ones(len(codes)), weights]), len(different)).astype(np.int64)
            if len(codes):
                shared = np.add.reduceat(counts[which[:len(codes)]] > 1, np.cumsum(sizes) - sizes, dtype="<i4")
                cuts = np.cumsum([len(x) // 4 for x in packed[0]])[:-1]
                found = [(s, p[n > 0], n[n > 0]) for s, p, n in zip(segments, np.split(places, cuts), np.split(shared, cuts)) if n.any()]
                yield batch_of(counted, len(found), segment=pa.array([s for s, *_ in found], pa.int64()),
                               places=binary([p for _, p, _ in found]), sizes=binary([n for *_, n in found]))
            many = counts >= FREQUENT
            yield batch_of(counted, int(many.sum()), count=pa.array(counts[many]), segment=pa.array([number] * int(many.sum()), pa.int64()),
                           gram=pa.array((number << 32) + different[many].astype(np.int64)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        # A document takes at least one of the shingles that a segment may have.
        totals: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(SEGMENT_SHINGLES, np.int64))
        for batch in batches:
            yield batch.filter(batch["gram"].is_valid()).select(result)
            held.append(batch.filter(batch["place"].is_valid()).select(counted[:9]))
            parts = batch.filter(batch["places"].is_valid()).select(["segment", "places", "sizes"])
            for number, places, sizes in zip(*(x.to_pylist() for x in parts.columns)):
                totals[number][np.frombuffer(places, "<i4")] += np.frombuffer(sizes, "<i4")
        for batch in held:
            segments, places, shared = (batch[c].to_numpy() for c in ("segment", "place", "shared"))
            shared = shared.copy()
            for number in np.unique(segments):
                own = segments == number
                shared[own] += totals[number][places[own]]
            yield pa.record_batch([pa.array(shared) if c == "shared" else batch[c] for c in result], names=result)

    types = {c: from_arrow_type(x).simpleString() for c, x in fields.items()} | {"doc_id": kind.simpleString()}
    schema = {len(names): ", ".join(f"`{c}` {types[c]}" for c in names) for names in (list(fields), counted, result)}
    found = docs.select("doc_id", "row_key", "text").mapInArrow(releasing(split), schema[len(fields)])
    found = found.repartition(ranges, "range").mapInArrow(releasing(count), schema[len(counted)])
    return stored(found.repartition(ranges, "segment").mapInArrow(releasing(add_up), schema[len(result)]), "shingle-counts"), ranges


def frequent_shingles(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, in order, and their counts; at most :data:`MOST_FREQUENT`.

    They decide only which shingles of a set are compared first.
    """
    held = counts.where("gram IS NOT NULL").select("gram", "count")
    power = F.floor(F.log2("count"))
    least, total = 63, 0
    for row in held.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("power")).collect():
        total += row.n
        if total > MOST_FREQUENT:
            break
        least = row.power
    table = held.where(power >= least).toArrow().sort_by("gram")
    return table["gram"].to_numpy().astype(np.uint64), table["count"].to_numpy()


def needed(a: Column, b: Column, percent: int) -> Column:
    """Shingles that sets of sizes ``a`` and ``b`` must share to be linked."""
    return F.ceil((a + b) * percent / (100 + percent))


def may_link(one: dict[str, Column] | Column, two: dict[str, Column] | Column, percent: int,
             first: bool = False) -> Column:
    """Whether sets of size ``n`` with a common shingle at ``place`` can be linked.

    They cannot if they differ too much in size, or share too little even if all
    shingles before and after the common one match as far as their numbers
    allow.  With ``first`` it is the first they share, and none before it matches.
    """
    most = F.least(one["n"] - one["place"], two["n"] - two["place"])
    if not first:
        most += F.least(one["place"], two["place"])
    return (F.least(one["n"], two["n"]) * 100 >= F.greatest(one["n"], two["n"]) * percent) \
        & (most >= needed(one["n"], two["n"], percent))


def candidates(counts: DataFrame, percent: int) -> DataFrame:
    """One ``row_key`` for each ``node`` that may have a link.

    Linked sets share ``percent`` per cent of each other's shingles, so a document
    with fewer shared shingles has no link.
    """
    return stored(counts.where("node IS NOT NULL").where(F.col("shared") * 100 >= F.col("n") * percent)
                  .groupBy("node").agg(F.min("row_key").alias("row_key")), "candidates")


def prefixes(docs: DataFrame, counts: DataFrame, ranges: int, percent: int) -> DataFrame:
    """For each set that may have a link: ``node``, ``row_key``, size ``n``,
    ``sketch`` (see :func:`sketch`) and ``prefix``, its rarest shingles."""
    frequent, frequency = frequent_shingles(counts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text) for text in batch.column(2).to_pylist()]
            firsts = []
            for own in found:
                count = np.zeros(len(own), np.int64)
                if len(frequent):
                    code = code_parts(own, ranges)
                    at = np.minimum(np.searchsorted(frequent, code), len(frequent) - 1)
                    count = np.where(frequent[at] == code, frequency[at], 0)
                rare = np.lexsort((own, count))
                firsts.append(own[rare[:len(own) - -(-len(own) * percent // 100) + 1]].view(np.int64))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(list(map(len, found)), pa.int64()),
                                   pa.array(map(sketch, found), pa.list_(pa.int64())), pa.array(firsts, pa.list_(pa.int64()))],
                                  names=["node", "row_key", "n", "sketch", "prefix"])

    chosen = broadcast_if_small(candidates(counts, percent))
    return stored(docs.select("row_key", "text").join(chosen, "row_key").select("node", "row_key", "text").mapInArrow(
        releasing(cut), "node bigint, row_key bigint, n bigint, sketch array<bigint>, prefix array<bigint>"), "shingle-prefixes")


def similar(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are linked, by their whole sets."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, last, one = [], None, None
            for text, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                one = one if text == last else shingles(text)
                two, last = shingles(other), text
                shared = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return pairs.mapInArrow(releasing(verify), "a bigint, b bigint")


class Comparison:
    """Compares candidate pairs of nodes, each pair once."""

    def __init__(self, docs: DataFrame, sets: DataFrame, shared: DataFrame, percent: int):
        self.docs, self.percent = docs, percent
        nodes = shared.select("node").distinct()
        self.nodes = stored(sets.join(nodes, "node").groupBy("node").agg(
            F.min("row_key").alias("row_key"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "nodes")
        self.done = self.links = no_rows(docs.sparkSession, "a bigint, b bigint")

    def compare(self, pairs: DataFrame) -> int:
        """Add the links among ``pairs`` (``a`` below ``b``); how many there are.

        Texts are fetched only for pairs whose sketches allow a link.
        """
        new = pairs.distinct().join(self.done, ["a", "b"], "left_anti")
        side = {x: self.nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"),
                                     F.col("sketch").alias(f"sketch_{x}")) for x in "ab"}
        differ = differing_bits(F.col("sketch_a"), F.col("sketch_b"))
        n = F.col("n_a"), F.col("n_b")
        new = stored(new.join(side["a"], "a").join(side["b"], "b")
                     .where(differ <= n[0] + n[1] - 2 * needed(*n, self.percent)).select("a", "b"), "pairs")
        asked = new.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(
            self.nodes.select("node", "row_key"), "node")
        texts = stored(self.docs.select("row_key", "text").join(broadcast_if_small(stored(asked, "compared-nodes")), "row_key")
                       .dropDuplicates(["node"]).select("node", "text"), "compared-texts")
        text = {x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"}
        found = stored(similar(new.join(text["a"], "a").join(text["b"], "b").select("a", "b", "text_a", "text_b"),
                               self.percent), "similar-pairs")
        self.done, self.links = self.done.union(new), self.links.union(found)
        return found.count()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` (a hash of id and text),
    ``n_shingles`` and ``root``, the same for all documents that links connect.

    Documents link when their sets of :data:`SHINGLE_WORDS`-word shingles share
    at least ``percent`` per cent of their union.  A NULL or wordless text has
    an empty set, no links and a NULL ``root``.  Rows may repeat.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"))
    counts, ranges = shingle_counts(rows)
    sets = prefixes(rows, counts, ranges, percent)
    gram = Window.partitionBy("gram")
    shared = stored(
        sets.select("node", "n", F.posexplode("prefix").alias("place", "gram"))
        .withColumns({"low": F.min("node").over(gram), "high": F.max("node").over(gram)})
        .where("low < high").select("gram", "node", "n", "place").distinct(), "shared-shingles")
    comparison, postings = Comparison(rows, sets, shared, percent), shared.count()

    grouped = shared.withColumn("root", F.col("node"))
    for number in range(ROUNDS if postings else 0):
        # Leaders differ by shingle and round; the first round prefers nodes
        # with many shared shingles, as an original has among its edited copies.
        order = F.xxhash64("node", F.pmod("gram", F.lit(LEADERS)), F.lit(number))
        if number == 0:
            share = grouped.groupBy(F.col("node").alias("hub")).agg((F.count("*") / F.first("n")).alias("share"))
            ranked = grouped.join(share, F.col("node") == F.col("hub")).withColumn(
                "rank", F.when(F.pmod("gram", F.lit(LEADERS)) < LEADERS // 2, -F.col("share")).otherwise(F.lit(0.0)))
        else:
            ranked = grouped.withColumn("rank", F.lit(0.0))
        leader = F.min(F.struct("rank", order.alias("order"), "node", "root", "n", "place")).over(gram)
        own = {c: F.col(c) for c in ("n", "place")}
        stars = ranked.withColumn("leader", leader).where(
            (F.col("root") != F.col("leader.root")) & may_link(own, F.col("leader"), percent)).select(
            F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"))
        found = comparison.compare(stars)
        if found:
            roots = connected(comparison.links)
            grouped = stored(shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")),
                             "grouped-shingles")
        sizes = grouped.groupBy("gram", "root").count().groupBy("gram").agg(
            F.sum("count").alias("all"), F.sum(F.col("count") * F.col("count")).alias("same"))
        open_pairs = sizes.agg(F.sum((F.col("all") * F.col("all") - F.col("same")) / 2)).first()[0]
        if not found or open_pairs <= 2 * postings:
            break

    one, two = (grouped.select("gram", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "place", "root")])
                for x in "ab")
    sides = [{c: F.col(f"{c}_{x}") for c in ("n", "place")} for x in "ab"]
    # Every pair meets at the first shingle it shares, so later ones need not bring it up.
    rest = one.join(two, "gram").where((F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b"))
                                       & may_link(*sides, percent, first=True))
    comparison.compare(rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    roots = connected(comparison.links)
    return counts.where("n IS NOT NULL").join(roots, "node", "left").select(
        "doc_id", "row_key", F.col("n").alias("n_shingles"), F.coalesce("root", "node").alias("root"))


def first_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with
    the smallest id, and every wordless document.  All columns stay; of rows
    with the same id and text one stays."""
    found = stored(near_duplicates(docs, doc_id, text), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    chosen = found.groupBy(F.coalesce("root", "row_key")).agg(first["row_key"].alias("key"))
    repeated = found.groupBy(F.col("row_key").alias("key")).count()
    keys = stored(chosen.join(repeated, "key"), "kept-documents")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"))
    kept = rows.join(broadcast_if_small(keys), F.col("row_key") == F.col("key"))
    return kept.where("count = 1").union(kept.where("count > 1").dropDuplicates(["key"])).select("row.*")


def document_near_duplicates_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the smallest id in its group."""
    found = stored(near_duplicates(documents_in(spark, folder)), "near-duplicates")
    groups = found.where("root IS NOT NULL").groupBy(F.col("root").alias("group_root")).agg(
        F.min("doc_id").alias("first_id"))
    return found.join(groups, F.col("root") == F.col("group_root"), "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"))
