from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from corpus import documents, odd_rows, random_text

from fathom.llm import inverted, search
from fathom.llm.search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain_ranking(rows, items, best=20):
    docs = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text, *_ in rows]
    n_texts, n_words = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in docs:
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                if tf := counts[term]:
                    m = 100 - 25 + 25 * counts.total() * n_texts // n_words
                    weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held[term] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(result, key=str)


@pytest.mark.parametrize("segment_words", [200, 1 << 19])
def test_ranking_as_by_scoring_every_document(spark, monkeypatch, segment_words):
    monkeypatch.setattr(inverted, "SEGMENT_WORDS", segment_words)
    rng = random.Random(11)
    rows = odd_rows() + [(i, random_text(rng, rng.randrange(80), rng.choice([20, 90])).title(), "en", "a")
                         for i in range(20, 500)]
    rows += [(i, "Same words; same-score W3", "en", "a") for i in range(600, 650)]
    items = [(i, random_text(rng, rng.choice([1, 4, 30]), 90)) for i in range(30)]
    items += [(40, None), (41, "..."), (42, "same w3 SAME"), (43, "日本 é one"), (44, "unseen")]
    got = ranked_documents(documents(spark, rows).repartition(5), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(rows, items)


def test_bundles_and_text_ids(spark, monkeypatch):
    monkeypatch.setattr(search, "BUNDLE_ITEMS", 4)
    rows = [(i, f"w{i % 7} w{i % 3} x", "en", "a") for i in range(60)]
    items = [(f"item{i}", f"w{i} x") for i in range(11)]
    got = ranked_documents(documents(spark, rows), spark.createDataFrame(items, "name string, text string"),
                           item_id="name", best=3)
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(rows, items, 3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert ranked_documents(documents(spark, odd_rows()), none).collect() == []
    items = spark.createDataFrame([(1, "one two")], none.schema)
    assert ranked_documents(documents(spark, []), items).collect() == []
