from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from corpus import documents, odd_rows
from pyspark.sql import functions as F

from fathom.llm import lattice
from fathom.llm.lattice import Lattice, text_scores


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def spellings(word, chances):
    """The summed chance of every way to cut a word into pieces."""
    if not word:
        return 1.0
    return sum(chances[word[:n]] * spellings(word[n:], chances) for n in range(1, len(word) + 1) if word[:n] in chances)


def test_lattice_sums_all_spellings():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b" ab", b"bab", b"a", "é".encode(), b"\xc3", b"\xa9"]
    counts = np.arange(len(pieces))
    chances = Counter()
    for piece, n in zip(pieces, counts):
        chances[piece] += (n + 0.5) / (counts.sum() + 0.5 * len(pieces))
    words = [b"a", b"b", b"abab", b"babbab", b"ab" * 6, "éa".encode(), b"a", b"aaa", b"c"]
    got = np.exp(Lattice(pieces, counts).of_words(words))
    assert got == pytest.approx([spellings(b" " + w, chances) for w in words])


def test_lattice_of_a_very_long_word():
    found = Lattice([b" ", b"a"], np.array([0, 0]))
    assert found.of_words([b"a" * 200_000])[0] == pytest.approx(200_001 * math.log(0.5))


@pytest.mark.parametrize("common_words", [0, 10, 1 << 18])
def test_counts_and_base_scores_by_hand(spark, model, monkeypatch, common_words):
    monkeypatch.setattr(lattice, "COMMON_WORDS", common_words)
    rng = random.Random(12)
    rows = odd_rows() + [(i, " \n".join(rng.choice(["Alpha", "beta", "gamma", "ünique", f"w{i}"]) for _ in range(rng.randrange(40))),
                          "en", "a") for i in range(20, 200)]
    docs = documents(spark, rows)
    tokens = {i: (text or "").encode().lower().split() + [None] for i, (_, text, *_) in enumerate(rows)}
    learnt = {i for i, (doc_id, *_) in enumerate(rows) if doc_id is not None and doc_id % 3}
    counts = Counter(t for i in learnt for t in tokens[i])
    total = counts.total()
    want = [(rows[i][0], i in learnt, len(own), sum(t in counts for t in own), total,
             round(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), 6)) for i, own in tokens.items()]
    got = text_scores(docs, F.col("doc_id") % 3 != 0, model).collect()
    assert sorted(((r.doc_id, r.learnt, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got), key=str) \
        == sorted(want, key=str)
    assert all(r.score < 0 for r in got)


def test_nothing_to_learn_from(spark, model):
    assert text_scores(documents(spark, []), F.lit(True), model).collect() == []
    got = text_scores(documents(spark, odd_rows()), F.lit(None).cast("boolean"), model).collect()
    assert len(got) == len(odd_rows()) and all(-1000 < r.score < 0 and r.n_known == 0 for r in got)


def test_held_out_texts_of_the_same_kind_are_likelier(spark, model):
    rng = random.Random(13)
    parts = ["ka", "lo", "mi", "ter", "an"]
    def word():
        return "".join(rng.choices(parts, k=rng.randrange(1, 5)))

    rows = [(i, " ".join(word() for _ in range(60)), "en", "a") for i in range(300)]
    rows += [(i, "".join(rng.sample(rows[i - 600][1], len(rows[i - 600][1]))), "en", "a") for i in range(600, 650)]
    got = {r.doc_id: r.score / r.n_tokens for r in text_scores(documents(spark, rows), F.expr("doc_id BETWEEN 50 AND 299"), model).collect()}
    assert all(got[i] > got[600 + i] for i in range(50))
