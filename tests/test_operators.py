"""Operators checked against brute-force versions, laws and round trips."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from fathom.operators.joins import broadcast_if_small, estimated_size
from fathom.operators.ranking import global_rank
from fathom.sources import files
from fathom.sources import tables as T


def _brute_rank(values):
    non_null = [v for v in values if v is not None]
    return [1 + sum(1 for w in non_null if w > v) if v is not None else 1 + len(non_null)
            for v in values]


@pytest.mark.parametrize("per_range", [1_000_000, 7])
def test_global_rank_matches_brute_force(spark, per_range):
    rng = random.Random(5)
    values = [rng.choice([None] + list(range(40))) for _ in range(300)] + [3.5] * 20
    df = spark.createDataFrame([(i, v if v is None else float(v)) for i, v in enumerate(values)],
                               "id long, v double")
    got = {r.id: r.rank for r in global_rank(df, "v", values_per_range=per_range).collect()}
    expected = _brute_rank([None if v is None else float(v) for v in values])
    assert [got[i] for i in range(len(values))] == expected


def test_approximate_top_words_within_error(spark):
    from fathom.plans.keywords import top_keywords_approx
    rng = random.Random(11)
    spell = lambda number: "".join(chr(97 + int(d)) for d in str(number))
    # More distinct words than there are counters.
    words = [spell(int(rng.paretovariate(1.2))) for _ in range(20_000)] + [spell(10 ** 6 + i) for i in range(20_000)]
    rng.shuffle(words)
    lines = spark.createDataFrame([("c", i, w) for i, w in enumerate(words)],
                                  "course_id string, line_no int, value string").repartition(6)
    error = 0.01
    got = {r.word: r.n for r in top_keywords_approx(
        lines, spark.createDataFrame([], "word string"), 10, error).collect()}
    truth = Counter(words)
    n = len(words)
    c10 = sorted(truth.values(), reverse=True)[9]
    assert len(got) == 10
    for w, est in got.items():
        assert abs(est - truth[w]) <= error * n
        assert truth[w] >= c10 - error * n
    for w, c in truth.items():
        if c > c10 + error * n:
            assert w in got


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    assert estimated_size(small) is not None
    assert "ResolvedHint" in broadcast_if_small(small)._jdf.queryExecution().analyzed().toString() or \
        "broadcast" in broadcast_if_small(small)._jdf.queryExecution().analyzed().toString().lower()
    big = broadcast_if_small(small, limit=0)
    assert "broadcast" not in big._jdf.queryExecution().analyzed().toString().lower()


def test_positional_scan(spark, scratch):
    path = os.path.join(scratch, "titles.csv")
    with open(path, "w") as fh:
        fh.write("7,Cats, Dogs\n8,Birds \n")
    got = files.positional_scan(spark, path, T.COURSE_TITLES).collect()
    assert [(r.course_id, r.title) for r in got] == [(7, "Cats"), (8, "Birds ")]
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("x,Cats\n")
    with pytest.raises(Exception):
        files.positional_scan(spark, bad, T.COURSE_TITLES).collect()
    assert files.positional_scan(spark, bad, T.COURSE_TITLES, strict=False).first().course_id is None


@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_changelog_current_table_independent_of_compaction(spark, scratch, compact_every):
    from fathom.sources import changelog
    schema = T.FEEDBACK
    t = dt.datetime(2016, 1, 1)
    batches = [
        [("a", "facebook", 1, 5, t, t + dt.timedelta(minutes=3)), ("b", "linkedin", 2, 1, t, t)],
        [("a", "facebook", 1, 4, t, t + dt.timedelta(minutes=1))],   # older: must not replace
        [("a", "facebook", 1, 7, t, t + dt.timedelta(days=1)), ("c", "googleplus", 1, None, t, t)],
    ]
    path = os.path.join(scratch, "current")
    for i, rows in enumerate(batches):
        changelog.commit_changes(spark, path, spark.createDataFrame(rows, schema), i, schema,
                                 ["id_link", "platform", "slot"], "received_at", compact_every)
    # Replaying the last batch changes nothing.
    changelog.commit_changes(spark, path, spark.createDataFrame(batches[-1], schema), 2, schema,
                             ["id_link", "platform", "slot"], "received_at", compact_every)
    got = {(r.id_link, r.slot): r.popularity for r in
           changelog.read_current(spark, path, schema, ["id_link", "platform", "slot"], "received_at").collect()}
    assert got == {("a", 1): 7, ("b", 2): 1, ("c", 1): None}
    changelog.compact(spark, path, schema, ["id_link", "platform", "slot"], "received_at")
    again = {(r.id_link, r.slot): r.popularity for r in
             changelog.read_current(spark, path, schema, ["id_link", "platform", "slot"], "received_at").collect()}
    assert again == got


@pytest.mark.parametrize("compact_every", [0, 1])
def test_changelog_keeps_the_first_of_equal_times(spark, scratch, compact_every):
    from fathom.sources import changelog
    schema = spark.createDataFrame([], "k string, v long, ts timestamp_ntz").schema
    t = dt.datetime(2020, 1, 1)
    for i, v in enumerate([5, 9, 1]):
        changelog.commit_changes(spark, scratch, spark.createDataFrame([("a", v, t)], schema), i, schema,
                                 ["k"], "ts", compact_every)
    assert [r.v for r in changelog.read_current(spark, scratch, schema, ["k"], "ts").collect()] == [5]


def test_line_tokens_with_another_separator(spark):
    from fathom.plans.logs import log_line_tokens
    lines = spark.createDataFrame([(1, "disk full_retry_a_now")], "line_id long, value string")
    got = [(r.pos, r.token) for r in log_line_tokens(lines, separator="_").collect()]
    assert got == [(0, "disk full"), (1, "retry"), (3, "now")]


def test_sizing_scales_with_input():
    from fathom.session import sizing_conf
    assert sizing_conf(10 * 1024 ** 3)["spark.sql.shuffle.partitions"] == "200"
    assert sizing_conf(10 * 1024 ** 4)["spark.sql.shuffle.partitions"] == "40960"
    huge = sizing_conf(100 * 1024 ** 4)
    assert huge["spark.sql.shuffle.partitions"] == "409600"
    assert huge["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)
