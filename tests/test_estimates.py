"""Approximate and learned queries, checked against brute-force counts on the
small tables and against held-out items."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import folder
from fathom.plans import courses, exams, keywords, models
from fathom.sources.tables import read_table


@pytest.fixture(scope="module")
def base():
    return folder("sf0.01")


@pytest.mark.parametrize("where", ["sf0.01", "sf0.1", "odd"])
def test_distinct_viewers_within_five_percent(spark, where):
    views, chapters = read_table(spark, folder(where), "views"), read_table(spark, folder(where), "chapters")
    approx = {r.course_id: r.viewers for r in courses.course_distinct_viewers_approx(views, chapters).collect()}
    exact = (views.join(chapters.select("chapter_id", "course_id").distinct(), "chapter_id")
             .groupBy("course_id").agg(F.count_distinct("user_id").alias("n")).collect())
    assert set(approx) == {r.course_id for r in exact}
    for r in exact:
        assert abs(approx[r.course_id] - r.n) <= 0.05 * r.n


@pytest.mark.parametrize("where", ["sf0.01", "sf0.001", "odd"])
def test_quantiles_within_rank_tolerance(spark, where):
    scores = read_table(spark, folder(where), "exam_scores")
    got = {r.subject: (r.q50, r.q90) for r in exams.exam_score_quantiles_approx(scores).collect()}
    values = {}
    for r in scores.select("subject", exams.score_value("score").alias("v")).where("v IS NOT NULL").collect():
        values.setdefault(r.subject, []).append(r.v)
    assert set(got) == set(values)
    for subject, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = math.ceil(0.01 * n)
        for q, est in zip((0.5, 0.9), got[subject]):
            exact = next(s for s in vs if sum(1 for x in vs if x <= s) >= q * n)
            rank = lambda s: sum(1 for x in vs if x <= s)
            assert est in vs
            assert abs(rank(est) - rank(exact)) <= tol


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_top_keywords_approx_bounds(spark, where):
    subs, stop = read_table(spark, folder(where), "subtitles"), read_table(spark, folder(where), "stop_words")
    exact = Counter({r.word: r.n for r in keywords.keyword_counts(subs, stop).collect()})
    n = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    c10 = counts[9] if len(counts) >= 10 else 0
    got = {r.word: r.n for r in keywords.top_keywords_approx(subs, stop).collect()}
    slack = 0.001 * n
    assert len(got) <= 10
    for w, est in got.items():
        assert abs(est - exact[w]) <= slack and exact[w] >= c10 - slack
    for w, c in exact.items():
        if c > c10 + slack:
            assert w in got


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("measure", ["stddev", "average"])
def test_pivot_cells_match_direct_aggregates(spark, where, measure):
    scores = read_table(spark, folder(where), "exam_scores")
    pivot = exams.exam_subject_year_pivot(scores, measure=measure)
    typed = exams.exam_scores_typed(scores)
    second = F.stddev_samp("score") if measure == "stddev" else F.avg("score")
    direct = {(r.subject, str(r.year)): (r.a, r.b) for r in typed.groupBy("subject", "year").agg(
        F.round(F.avg("score"), 2).alias("a"), F.round(second, 2).alias("b")).collect()}
    cells = {}
    for r in pivot.collect():
        d = r.asDict()
        for (subject, year), (a, b) in direct.items():
            if subject == d["subject"] and f"{year}_average" in d:
                cells[(subject, year)] = (d[f"{year}_average"], d[f"{year}_{measure}"])
    assert cells == direct
    assert len(pivot.columns) == 1 + 2 * len({y for _, y in direct})


def test_title_sentiment_beats_mean_on_held_out(spark, base):
    news = read_table(spark, base, "news")
    pred = models.title_sentiment_model(news)
    items = models.sentiment_items(news)
    assert pred.count() == items.count()
    mean = items.where(~F.col("held_out") & F.col("label").isNotNull()).agg(F.avg("label")).first()[0]
    held = items.where(F.col("held_out") & F.col("label").isNotNull()).join(pred, "id_link")
    r = held.agg(F.avg((F.col("predicted") - F.col("label")) ** 2).alias("mse"),
                 F.avg((F.lit(mean) - F.col("label")) ** 2).alias("base")).first()
    assert r.mse <= 0.85 * r.base
    assert pred.where((F.col("predicted") < -1) | (F.col("predicted") > 1)).count() == 0


def test_topic_classifier_accuracy_on_held_out(spark, base):
    news = read_table(spark, base, "news")
    pred = models.news_topic_classifier(news)
    items = models.topic_items(news)
    assert pred.count() == items.count()
    held = items.where(F.col("held_out") & F.col("topic_label").isNotNull()).join(pred, "id_link")
    acc = held.agg(F.avg((F.col("predicted_topic") == F.col("topic_label")).cast("double"))).first()[0]
    assert acc >= 0.7
    assert {r.predicted_topic for r in pred.select("predicted_topic").distinct().collect()} <= \
        {"economy", "microsoft", "palestine", "other"}


def test_popularity_forecast_beats_early_count(spark, base):
    fc = models.popularity_forecast(read_table(spark, base, "feedback"), read_table(spark, base, "news"))
    held = fc.where(F.col("held_out") & F.col("measured_later"))
    r = held.agg(
        F.avg(F.abs(F.log1p("predicted_final") - F.log1p("final_popularity"))).alias("model"),
        F.avg(F.abs(F.log1p("early_popularity") - F.log1p("final_popularity"))).alias("naive")).first()
    assert r.model < r.naive
