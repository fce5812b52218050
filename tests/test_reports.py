"""Related news, news history, topic words, error spikes and table profiles
against SQL, and hand-worked cases on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re

import pytest

from compare import diff, duck, folder
from fathom.plans import history, keywords, logs, news, profiles
from fathom.sources import tables as T

START = dt.datetime(2016, 3, 1)


def news_of(spark, rows):
    """News rows of (id_link, title, minutes after the start)."""
    return spark.createDataFrame([(i, t, "h", "s", "economy", None, "0", "0", 1, 1, 1, START + dt.timedelta(minutes=m))
                                  for i, t, m in rows], T.NEWS)


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (history.news_history_from, history.NEWS_HISTORY_SQL),
    (keywords.course_topic_words_from, keywords.COURSE_TOPIC_WORDS_SQL),
    (logs.log_error_spikes_from, logs.LOG_ERROR_SPIKES_SQL),
    (profiles.input_profile_from, profiles.INPUT_PROFILE_SQL)])
def test_matches_sql(spark, where, query, sql):
    assert diff(query(spark, folder(where)), sql, duck(folder(where))) is None


def test_history_takes_late_collections_in_any_order(spark, scratch):
    rows = [("a", "one", 0), ("a", "one", 10), ("a", "two", 20), ("a", "one", 3000), ("b", None, 0), ("b", None, 1), ("b", "x", 2)]
    late = [("a", "between", 5), ("b", None, 3)]
    shuffled = rows + late
    random.Random(3).shuffle(shuffled)
    for k, batches in enumerate(([rows, late, rows], [shuffled[:4], shuffled[4:], shuffled[:2]])):
        for n, batch in enumerate(batches):
            history.merge_collections(spark, f"{scratch}/{k}", news_of(spark, batch), n)
        got = history.read_history(spark, f"{scratch}/{k}")
        minutes = {m: START + dt.timedelta(minutes=m) for m in (0, 2, 3, 5, 10, 20, 3000)}
        assert sorted((r.id_link, r.version, r.title, r.valid_from, r.valid_to) for r in got.collect()) == [
            ("a", 1, "one", minutes[0], minutes[5]), ("a", 2, "between", minutes[5], minutes[10]),
            ("a", 3, "one", minutes[10], minutes[20]), ("a", 4, "two", minutes[20], minutes[3000]),
            ("a", 5, "one", minutes[3000], None),
            ("b", 1, None, minutes[0], minutes[2]), ("b", 2, "x", minutes[2], minutes[3]), ("b", 3, None, minutes[3], None)]
    assert history.read_history(spark, f"{scratch}/none") is None


def test_newest_versions_are_the_latest_rows(spark):
    rows = T.read_table(spark, folder("odd"), "news")
    newest = history.news_history(rows).where("valid_to IS NULL").drop("version", "valid_from", "valid_to")
    latest = news.news_latest(rows).drop("fetched_at")
    assert newest.exceptAll(latest).count() == latest.exceptAll(newest).count() == 0


def test_topic_words_by_hand(spark):
    lines = [(1, 1, "loops loops and loops"), (1, 2, "code"), (2, 1, "code paint"), (2, 2, "and brush"), (3, 1, "and"), (3, 2, "...")]
    got = keywords.course_topic_words(spark.createDataFrame(lines, T.SUBTITLES), spark.createDataFrame([("and",)], T.STOP_WORDS))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, "loops", 3, 2.079442), (2, 1, "brush", 1, 0.693147), (2, 2, "paint", 1, 0.693147)]


def test_spikes_only_above_the_bound_and_after_four_weeks(spark):
    def day(n, errors, level="ERROR"):
        return [(level, f"{dt.date(2019, 1, 1) + dt.timedelta(days=n)} 10:00:00")] * errors

    # Days 0 to 27 have 0 and 2 errors in turn: the mean is 1 and so is the spread.
    rows = sum([day(n, 2, " fatal ") for n in range(1, 28, 2)], day(0, 5, "INFO"))
    records = spark.createDataFrame(rows + day(28, 4) + day(60, 1) + [("ERROR", "junk")], T.LOG_RECORDS)
    got = {str(r.day): tuple(r)[1:] for r in logs.log_error_spikes(records).collect()}
    assert got["2019-01-28"] == (2, None, None, False)
    assert got["2019-01-29"] == (4, 1.0, 1.0, False)
    assert got["2019-03-02"] == (1, 0.0, 0.0, True)
    more = {str(r.day): r.is_spike for r in logs.log_error_spikes(records.union(spark.createDataFrame(day(28, 1), T.LOG_RECORDS))).collect()}
    assert more["2019-01-29"]


def test_profile_of_odd_and_empty_tables(spark):
    long = "x" * 100
    rows = spark.createDataFrame([(1, long), (1, long), (2, " \t\n"), (None, ""), (None, None), (3, " " * 200), (4, "\u00a0"),
                                  (5, "null"), (5, None)], T.COURSE_TITLES)
    nothing = spark.createDataFrame([], T.STOP_WORDS)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profiles.input_profile({"a": rows, "b": nothing}).collect()}
    assert got == {("a", "course_id"): (9, 1, 2, 5, None, None), ("a", "title"): (9, 1, 2, 6, 3, 200),
                   ("b", "word"): (0, 0, 0, 0, 0, None)}


def test_profile_tells_texts_from_hashes_with_short_keys(spark):
    long = "é" * 80
    rows = spark.createDataFrame([(1, long), (2, hashlib.sha256(long.encode()).hexdigest()), (3, "y" * 31), (4, "y" * 32), (4, "y" * 32)],
                                 T.COURSE_TITLES)
    got = {r.column_name: tuple(r)[2:] for r in profiles.input_profile({"a": rows}).collect()}
    assert got == {"course_id": (5, 1, 0, 4, None, None), "title": (5, 1, 0, 4, 0, 80)}
    cells = profiles.cell_values(0, rows)
    assert dict(cells.dtypes) == {"cell": "int", "key": "binary", "blank": "boolean", "length": "int"}
    assert cells.selectExpr("max(octet_length(key))").first()[0] == 32
