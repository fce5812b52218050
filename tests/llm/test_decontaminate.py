from __future__ import annotations

import gc
import random
import re

import pyarrow.parquet as pq
from corpus import documents, odd_rows, random_text
from pyspark.sql import functions as F

from fathom.llm import decontaminate
from fathom.llm.decontaminate import clean_documents, contamination

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(rows, items):
    windows = {}
    for item, text in items:
        found = words(text)
        for begin in range(max(len(found) - 9, min(len(found), 1))):
            windows.setdefault(tuple(found[begin:begin + 10]), set()).add(str(item))
    result = []
    for doc_id, text, *_ in rows:
        found, hit, names = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for begin in range(len(found) - size + 1):
                if (window := tuple(found[begin:begin + size])) in windows:
                    hit |= set(range(begin, begin + size))
                    names |= windows[window]
        result.append((doc_id, len(found), len(hit), sorted(names)))
    return sorted(result, key=str)


def test_exact_passages_as_by_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", 150)  # several blocks of the benchmark
    monkeypatch.setattr(decontaminate, "PLACES", 500)
    rng = random.Random(9)
    items = [(i, random_text(rng, rng.choice([3, 9, 10, 25, 60]), 30)) for i in range(12)]
    items += [(20, None), (21, "..."), (22, "Ünï-Code 日本"), (23, items[4][1]), (24, "w1 w1 w1 w1 w1 w1 w1 w1 w1 w1 w1")]
    rows = odd_rows() + [(50, "ünï code 日本 Ünï CODE 日本", "en", "a"), (51, "W1 " * 40, "en", "a")]
    for i in range(60, 300):
        cut = items[rng.randrange(12)][1].split()
        begin = rng.randrange(len(cut))
        rows.append((i, f"{random_text(rng, rng.randrange(9), 30)}, {' '.join(cut[begin:begin + rng.randrange(40)]).upper()}. "
                        f"{random_text(rng, rng.randrange(9), 30)}", "en", "a"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(documents(spark, rows).repartition(3), benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == expected(rows, items)


def test_near_passages(spark):
    rng = random.Random(10)
    passage = random_text(rng, 12, 10_000).split()
    moved = passage[:5] + ["inserted"] + passage[5:]
    rows = [(1, " ".join(passage), "en", "a"), (2, " ".join(moved), "en", "a"),
            (3, " ".join(reversed(passage)), "en", "a"), (4, " ".join(passage[:6]), "en", "a")]
    benchmark = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in contamination(documents(spark, rows), benchmark).collect()}
    assert got == {1: (["7"], ["7"]), 2: ([], ["7"]), 3: ([], []), 4: ([], [])}


def test_parts_without_matches_between_others(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SEGMENT_WORDS", 3)  # every document is its own part
    rows = [(1, "alpha beta gamma", "en", "a"), (2, "nothing of that", "en", "a"), (3, "x alpha beta gamma", "en", "a")]
    for kind in ("int", "string"):
        benchmark = spark.createDataFrame([(7, "alpha beta gamma")], "item_id long, text string").withColumn(
            "item_id", F.col("item_id").cast(kind))
        got = contamination(documents(spark, rows).coalesce(1), benchmark).collect()
        assert sorted((r.doc_id, r.n_hit, r["items"]) for r in got) == [(1, 3, ["7"]), (2, 0, []), (3, 3, ["7"])]


def test_clean_documents_keep_columns_of_any_name(spark):
    rows = odd_rows() + [(90, "alpha beta gamma", "en", "a")]
    docs = documents(spark, rows).withColumnsRenamed({"shard": "hit_id", "size": "hit_hash"})
    benchmark = spark.createDataFrame([(7, "alpha beta gamma")], "item_id long, text string")
    got = clean_documents(docs, benchmark)
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, docs.where("NOT doc_id <=> 90").collect()))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(documents(spark, []), none).collect() == []
    assert [r.n_hit for r in contamination(documents(spark, odd_rows()), none).collect()] == [0] * len(odd_rows())


def test_tasks_hold_few_segments_of_the_index_at_once(spark):
    segments = 2 * decontaminate.GROUP_SEGMENTS + 1
    docs = spark.range(0, segments, 1, 1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), decontaminate.SEGMENT_WORDS).alias("text"))
    index = decontaminate.positional_index(docs)
    groups = [file.metadata.row_group(at).num_rows for path in index.inputFiles()
              for file in [pq.ParquetFile(path.removeprefix("file://"))] for at in range(file.num_row_groups)]
    assert sum(groups) == index.count() == segments and max(groups) <= decontaminate.GROUP_SEGMENTS


def test_a_written_segment_leaves_nothing_in_memory():
    found = [[b"one", b"two", b"one"], [b"two"]]
    gc.collect()
    gc.disable()
    try:
        row = decontaminate.segment([1, 2], [3, 4], [3, 1], found)
        assert gc.collect() == 0
    finally:
        gc.enable()
    assert row["terms"].to_pylist() == [[b"one", b"two"]] and row["counts"].to_pylist() == [[2, 2]]
