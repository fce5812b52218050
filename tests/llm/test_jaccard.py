from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus import documents, odd_rows, random_text
from fathom.llm import jaccard
from fathom.llm.components import connected
from fathom.llm.jaccard import first_of_each, near_duplicates


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected(rows):
    """Every pair compared; groups by union-find."""
    sets, above = [shingle_set(text) for _, text, *_ in rows], list(range(len(rows)))

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                above[top(i)] = top(j)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(top(i), []).append(i)
    return {frozenset(g) for g in groups.values()}, [len(s) for s in sets]


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10_000)}"
    return " ".join(words)


@pytest.mark.parametrize("seed", [11, 12])
def test_groups_as_by_comparing_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = [(i, text, lang, source) for i, text, lang, source in odd_rows() if i is not None][:-1]
    boilerplate = random_text(rng, 60)
    for i in range(100, 420):
        kind = rng.randrange(5)
        if kind == 0 or i < 110:
            text = random_text(rng, rng.randrange(3, 120))
        elif kind == 1:
            text = f"{boilerplate} {random_text(rng, rng.randrange(5, 40))}"
        else:
            text = edited(rng, rng.choice(rows[8:])[1] or "a b", rng.randrange(4))
        rows.append((i, text, "en", "a"))
    groups, sizes = expected(rows)
    got = {r.doc_id: r for r in near_duplicates(documents(spark, rows).repartition(5)).collect()}
    assert [got[i].n_shingles for i, *_ in rows] == sizes
    found = {}
    for i, (doc_id, *_) in enumerate(rows):
        found.setdefault(got[doc_id].root if got[doc_id].root is not None else ("alone", i), []).append(i)
    assert {frozenset(g) for g in found.values()} == groups


def test_many_edited_copies_without_their_original(spark):
    rng = random.Random(13)
    original = random_text(rng, 100, 5000)
    rows = [(i, edited(rng, original, 1 + i % 2), "en", "hot") for i in range(400)]
    groups, _ = expected(rows)
    got = near_duplicates(documents(spark, rows)).collect()
    found = {}
    for r in got:
        found.setdefault(r.root, []).append(r.doc_id)
    assert {frozenset(g) for g in found.values()} == groups


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(14)
    text = random_text(rng, 80)
    rows = odd_rows() + [(50, text, "en", "a"), (51, edited(rng, text, 1), "en", "b"), (52, random_text(rng, 80), None, None)]
    docs = documents(spark, rows)
    kept = first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 3, 4, 5, 6, 7, 8, 50, 52, None], key=str)
    assert first_of_each(docs.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(15)
    names = rng.sample(range(10_000), 300)
    links = list(zip(names[:100], names[1:100])) + [(names[100], x) for x in names[101:250]] + [(names[260], names[261])]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {x: min(names[:100]) for x in names[:100]} | {x: min(names[100:250]) for x in names[100:250]} \
        | {x: min(names[260:262]) for x in names[260:262]}
    assert got == want


def test_shingle_counts_cover_every_document(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SEGMENT_SHINGLES", 50)
    monkeypatch.setattr(jaccard, "RANGE_BYTES", 1000)
    texts = ["a b c d e"] * 500 + ["f g h i j", "a b c d e f", "f g h i k", "", None] + ["p q r s t u"] * 3
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").withColumn("row_key", F.col("doc_id") + 7)
    counts, ranges = jaccard.shingle_counts(docs)
    assert ranges > 1 and sorted(jaccard.frequent_shingles(counts)[1].tolist()) == [501]
    shared = {r.row_key - 7: r.n for r in counts.where("row_key IS NOT NULL").groupBy("row_key").agg(F.sum("shared").alias("n")).collect()}
    assert shared == {i: 0 if i in (500, 502, 503, 504) else 2 if i > 504 else 1 for i in range(len(texts))}
    assert counts.where("n IS NOT NULL").count() == len(texts)


def test_shared_shingles_come_in_one_row_per_document(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "RANGE_BYTES", 500)
    rng = random.Random(17)
    texts = [random_text(rng, 60, 5000) for _ in range(40)] * 2
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").withColumn("row_key", F.col("doc_id"))
    counts, ranges = jaccard.shingle_counts(docs)
    found = counts.where("row_key IS NOT NULL").collect()
    assert ranges > 20 and sorted(r.row_key for r in found) == list(range(80))
    assert all(r.shared == r.n == len(shingle_set(texts[r.doc_id])) for r in found)


def test_frequent_shingles_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MOST_FREQUENT", 3)
    rows = [(None, i, 2 ** (i % 6 + 2)) for i in range(12)]
    counts = spark.createDataFrame(rows, "row_key long, gram long, count long")
    assert jaccard.frequent_shingles(counts)[1].tolist() == [128, 128]


def test_sketches_never_differ_in_more_bits_than_sets_in_shingles(spark):
    rng, rows = np.random.default_rng(16), []
    for size in (0, 5, 127, 128, 255, 256, 500, 2040, 5000):
        one = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        for other in (one, one[size // 6:], np.concatenate([one, rng.integers(0, 1 << 63, size // 5, np.uint64)]), one[:size // 9]):
            rows.append((len(np.setxor1d(one, other)), jaccard.sketch(one).tolist(), jaccard.sketch(np.unique(other)).tolist()))
    got = spark.createDataFrame(rows, "differ long, a array<long>, b array<long>").select(
        "differ", jaccard.differing_bits(F.col("a"), F.col("b")).alias("bits"),
        jaccard.differing_bits(F.col("b"), F.col("a")).alias("back")).collect()
    assert all(r.bits == r.back <= r.differ for r in got)
    assert any(r.bits > 0.8 * r.differ > 500 for r in got)
