from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
from corpus import documents, odd_rows

from fathom.llm import periodic
from fathom.llm.periodic import periodic_runs, repeated_runs, run_report


def plain_runs(words):
    """All runs by comparing every word with the one a period later."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        for i in range(n - period + 1):
            if i == n - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_words(rng):
    words = []
    for _ in range(rng.randrange(1, 7)):
        unit = [f"w{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 20, 37]))]
        words += (unit * rng.randrange(1, 30))[:rng.randrange(1, 160)]
        if rng.random() < 0.4 and words:
            words[rng.randrange(len(words))] = "changed"
    return words


def test_runs_as_by_comparing_all_words():
    rng = random.Random(3)
    for _ in range(1500):
        words = periodic_words(rng)
        numbers = {w: n for n, w in enumerate(dict.fromkeys(words), 1)}
        got = periodic_runs(np.array([numbers[w] for w in words], np.int64))
        assert list(map(tuple, got.tolist())) == plain_runs(words)


def test_blocks_of_places_change_nothing(monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(periodic, "PLACES", 100)
    for _ in range(100):
        words = [rng.randrange(1, 3) for _ in range(30)] * rng.randrange(1, 9)
        assert list(map(tuple, periodic_runs(np.array(words, np.int64)).tolist())) == plain_runs(words)


def test_report_on_whole_documents(spark):
    rng = random.Random(5)
    rows = odd_rows() + [(i, rng.choice([" ", "\t", "\n "]).join(periodic_words(rng)), "en", "a") for i in range(20, 320)]
    rows += [(400, "A a " * 12, "en", "a"), (401, "x y x " * 30, "en", "a"), (402, "long " * 200_000, "en", "a")]
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        want.append((doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                     hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                     hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in dropped)).hexdigest()))
    assert sorted(map(tuple, run_report(documents(spark, rows)).collect()), key=str) == sorted(want, key=str)
    assert run_report(documents(spark, [])).collect() == []


def test_collapsed_text_keeps_one_period(spark):
    row = repeated_runs(documents(spark, [(1, "start " + "one two three " * 9 + "end", "en", "a")])).first()
    assert [tuple(r) for r in row.runs] == [(1, 27, 3)] and row.collapsed == "start one two three end"
