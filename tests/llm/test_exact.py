from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from corpus import documents, odd_rows
from fathom.llm.exact import equal_texts, half_digest


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        place = (-len(text or ""), doc_id is None, doc_id or 0)
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((place, doc_id))
    return sorted(((doc_id, min(members)[1], len(members), place == min(members)[0],
                    hashlib.sha256(plain.encode()).hexdigest())
                   for plain, members in groups.items() for place, doc_id in members), key=str)


def test_longest_then_smallest_id_stays(spark):
    rows = odd_rows() + [(100 + i, "copy of\none text", "en", "hot") for i in range(300)]
    docs = documents(spark, rows)
    assert sorted(map(tuple, equal_texts(docs).collect()), key=str) == expected(rows)


def test_texts_with_one_key_are_told_apart_by_their_bytes(spark):
    rows = odd_rows() + [(i, f"text {i % 40}", "en", "a") for i in range(20, 200)]
    docs = documents(spark, rows)
    one_digit = equal_texts(docs, key=lambda digest: F.substring(half_digest(digest), 1, 1))
    assert sorted(map(tuple, one_digit.collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert equal_texts(documents(spark, [])).collect() == []
