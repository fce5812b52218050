"""Sessions, retention, recommendations, forecasts, charts and correlations
against plain Python, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import diff, duck, folder
from fathom.operators.ranking import mean_ranks
from fathom.plans import exams, learners, recommendations, trends
from fathom.sources import tables as T

START = dt.datetime(2019, 3, 1, 23, 0)


def views_of(spark, rows):
    return spark.createDataFrame([(u, c, t, START) for u, c, t in rows], T.VIEWS)


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", [
    (learners.learner_sessions_from, learners.LEARNER_SESSIONS_SQL),
    (learners.learner_retention_from, learners.LEARNER_RETENTION_SQL),
    (trends.news_daily_trending_from, trends.NEWS_DAILY_TRENDING_SQL)])
def test_matches_sql(spark, where, query, sql):
    assert diff(query(spark, folder(where)), sql, duck(folder(where))) is None


def test_session_edges(spark):
    def at(minutes, seconds=0):
        return START + dt.timedelta(minutes=minutes, seconds=seconds)

    rows = [(1, 5, at(0)), (1, 6, at(30)), (1, 5, at(60)), (1, 5, at(60)), (1, 7, at(90, 1)), (1, 7, None), (2, 5, None)]
    busy = [(3, i % 50, at(20 * i)) for i in range(5000)]  # one session over many days
    got = learners.learner_sessions(views_of(spark, rows + busy)).collect()
    assert sorted(map(tuple, got)) == [(1, at(0), at(60), 3, 2), (1, at(90, 1), at(90, 1), 1, 1),
                                       (3, at(0), at(20 * 4999), 5000, 50)]


@pytest.mark.parametrize("gap", [30, 2000])
def test_sessions_as_by_plain_python(spark, gap):
    rng = random.Random(25)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, 5, 6, 7]), START + dt.timedelta(minutes=rng.randrange(9 * 1440))) for _ in range(900)]
    want = []
    for user in {u for u, _, _ in rows}:
        sessions = []
        for at, chapter in sorted({(t, c) for u, c, t in rows if u == user}, key=lambda x: x[0]):
            if not sessions or at - sessions[-1][-1][0] > dt.timedelta(minutes=gap):
                sessions.append([])
            sessions[-1].append((at, chapter))
        want += [(user, s[0][0], s[-1][0], len(s), len({c for _, c in s} - {None})) for s in sessions]
    got = learners.learner_sessions(views_of(spark, rows + rows[:200]), gap).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_all_views_are_shuffled_once_for_sessions(spark):
    sessions = learners.learner_sessions(learners.read_table(spark, folder("sf0.001"), "views"))
    sessions.collect()
    plan = re.sub(r"#\d+L?", "", sessions._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
    shuffles = re.findall(r"(ReusedExchange .*)?Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert sorted((keys, bool(reused)) for reused, keys in shuffles) == [("user_id", False), ("user_id, day", False), ("user_id, day", True)]


def test_retention_laws(spark):
    views = learners.read_table(spark, folder("sf0.01"), "views")
    got = learners.learner_retention(views)
    first = got.where("month_no = 0").agg(F.sum("learners"), F.min("retention"), F.max("retention")).first()
    assert tuple(first) == (views.where("viewed_at IS NOT NULL").select("user_id").distinct().count(), 1.0, 1.0)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, learners.learner_retention(views.union(views)).collect()))


def test_recommendations_as_by_plain_python(spark):
    rng = random.Random(21)
    chapters = [(10 * c + i, c) for c in range(30) for i in range(3)] + [(10, 1)]
    rows = [(u, 10 * rng.randrange(30) + rng.randrange(4), None) for u in range(80) for _ in range(rng.randrange(9))]
    rows += [(500, 10 * c, None) for c in range(29)] + [(600, 999, None)]
    course = dict(chapters)
    started = defaultdict(set)
    for user, chapter, _ in rows:
        if chapter in course:
            started[user].add(course[chapter])
    size = Counter(c for own in started.values() for c in own)
    both = Counter((a, b) for own in started.values() for a in own for b in own if a != b)
    want = {}
    for user, own in started.items():
        scores = {c: round(sum(both[c, s] / math.sqrt(size[c] * size[s]) for s in own), 6) for c in size if c not in own}
        for position, c in enumerate(sorted((c for c in scores if scores[c] > 0), key=lambda c: (-scores[c], c))[:5], 1):
            want[user, position] = (c, scores[c])
    views, table = views_of(spark, rows + rows[:50]), spark.createDataFrame(chapters, T.CHAPTERS)
    for matrix_courses in (2048, 5):
        got = recommendations.course_recommendations(views, table, matrix_courses).collect()
        assert {(r.user_id, r.position): (r.course_id, round(r.score, 6)) for r in got} == want


def test_busy_learners_are_paired_in_portions(spark, monkeypatch):
    started = spark.createDataFrame([(u, c) for u in range(3) for c in range(u, 40)], "user_id long, course_id long")
    whole = sorted(map(tuple, recommendations.course_likeness(started).collect()))
    monkeypatch.setattr(recommendations, "PAIRED_COURSES", 7)
    assert sorted(map(tuple, recommendations.course_likeness(started).collect())) == whole and len(whole) == 40 * 39


def test_forecast_tells_completed_courses_apart_and_ignores_later_views(spark):
    views, chapters = (learners.read_table(spark, folder("sf0.01"), t) for t in ("views", "chapters"))
    rows = recommendations.early_progress(views, chapters).where("share <= 0.9")
    forecast = recommendations.course_completion_forecast(views, chapters)
    found = {(r.user_id, r.course_id): r.completion_probability for r in forecast.collect()}
    held = [(found[r.user_id, r.course_id], r.completed) for r in rows.where("held_out").collect()]
    assert len(found) == rows.count() and all(0 <= p <= 1 for p in found.values())
    done, other = [p for p, c in held if c], [p for p, c in held if not c]
    if len(done) >= 20 and len(other) >= 20:
        draws = sum((a > b) + (a == b) / 2 for a in done for b in other)
        assert draws / len(done) / len(other) >= 0.65
    # Held-out learners go on to view every chapter of their courses, long after the first week.
    pairs = rows.where("held_out").select("user_id", "course_id")
    later = pairs.join(chapters.distinct(), "course_id").select(
        "user_id", "chapter_id", F.lit(dt.datetime(2031, 1, 1)).alias("viewed_at"), F.lit(START).alias("received_at"))
    again = recommendations.course_completion_forecast(views.union(later), chapters).collect()
    assert {k: round(v, 9) for k, v in found.items()} == {(r.user_id, r.course_id): round(r.completion_probability, 9) for r in again}


def plain_ranks(values):
    order = sorted(values)
    return [order.index(v) + (order.count(v) + 1) / 2 for v in values]


def spearman(one, two):
    if len(set(one)) < 2 or len(set(two)) < 2:
        return None
    a, b = plain_ranks(one), plain_ranks(two)
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    return sum((x - ma) * (y - mb) for x, y in zip(a, b)) / math.sqrt(
        sum((x - ma) ** 2 for x in a) * sum((y - mb) ** 2 for y in b))


def test_sentiment_correlation_with_ties(spark):
    rng = random.Random(22)
    rows, latest = [], {}
    for i in range(300):
        row = (str(i % 250), "A title long enough", "h", "s", rng.choice(["economy", "obama"]), "2015-01-01 00:00:00",
               rng.choice(["0.1", "-0.2", "0.35", "x"]), f"{rng.randrange(5) / 10}", rng.randrange(-1, 6), 7, rng.choice([None, 1, 2]),
               START + dt.timedelta(hours=i))
        rows += [row] * rng.choice([1, 2])
        latest[row[0]] = row
    got = trends.news_sentiment_popularity(spark.createDataFrame(rows, T.NEWS)).collect()
    want = {}
    for topic in ("economy", "obama"):
        for at, platform in ((8, "facebook"), (9, "google_plus"), (10, "linkedin")):
            own = [r for r in latest.values() if r[4] == topic and r[6] != "x" and r[at] is not None and r[at] >= 0]
            want[topic, platform] = (len(own), *[spearman([float(r[c]) for r in own], [r[at] for r in own]) for c in (6, 7)])
    assert {(r.topic, r.platform) for r in got} == set(want)
    for r in got:
        assert (r["items"], r.title_correlation, r.headline_correlation) == pytest.approx(want[r.topic, r.platform])


def test_mean_ranks_over_ranges(spark):
    rng = random.Random(23)
    rows = [("a" if rng.random() < 0.9 else "b", rng.randrange(60)) for _ in range(2000)]
    got = {(r.g, r.v): r["rank"] for r in mean_ranks(spark.createDataFrame(rows, "g string, v long"), ["g"], "v").collect()}
    for group in "ab":
        values = [v for g, v in rows if g == group]
        assert {v: got[group, v] for v in values} == dict(zip(values, plain_ranks(values)))


@pytest.mark.parametrize("condition", [exams.EXAM_CONDITION, "year IS NULL OR score < 50", "NOT (subject = 'Math' AND year > 2005)"])
def test_a_condition_its_opposite_and_the_unknown_make_the_input(spark, condition):
    table = exams.read_table(spark, folder("odd"), "exam_scores")
    parts = [exams.exam_rows_where(table, c) for c in (condition, f"NOT ({condition})", f"({condition}) IS NULL")]
    union = parts[0].union(parts[1]).union(parts[2])
    assert Counter(map(tuple, union.collect())) == Counter(map(tuple, table.select(*union.columns).collect()))
    assert parts[0].columns == ["student_id", "subject", "year", "score"]


def test_scores_of_a_tile_are_added_up_in_parts(monkeypatch):
    rng = random.Random(24)
    own = sorted({(rng.randrange(30), rng.randrange(12)) for _ in range(90)})
    alike = {(a, b): rng.randrange(1, 9) / 8 for a in range(12) for b in range(0, 12, 2) if a != b}
    tables = [pa.table([list(x) for x in zip(*rows)], names=names) for rows, names in (
        (own, ["user_id", "course_id"]), ([(*k, v) for k, v in alike.items()], ["course_id", "other_id", "likeness"]))]
    want = set()
    for user in {u for u, _ in own}:
        mine = {c for u, c in own if u == user}
        scores = {b: sum(alike.get((a, b), 0) for a in mine) for b in range(0, 12, 2) if b not in mine}
        want |= {(user, c, scores[c]) for c in sorted((c for c in scores if scores[c]), key=lambda c: (-scores[c], c))[:5]}
    for at_once in (1, 20, 1 << 20):
        monkeypatch.setattr(recommendations, "SCORES_AT_ONCE", at_once)
        got = recommendations.best_of_tile(*tables).to_pydict()
        assert sorted(zip(got["user_id"], got["course_id"], got["score"])) == sorted(want)
