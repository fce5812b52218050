"""Small hand-built cases with results worked out by hand, and one edge case
per tricky rule (casts, splitting, trimming, text comparison, rounding)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fathom.functions.text import split_keep_leading
from fathom.plans import courses, exams, keywords, logs, news, reviews, visits
from fathom.sources import tables as T


def _views(spark, pairs):
    t0 = dt.datetime(2019, 1, 1)
    rows = [(u, c, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i))
            for i, (u, c) in enumerate(pairs)]
    return spark.createDataFrame(rows, T.VIEWS)


@pytest.fixture
def course_case(spark):
    views = _views(spark, [(21, 501), (22, 601), (21, 502), (21, 601), (22, 501), (21, 503), (22, 701),
                           (22, 702), (22, 501), (21, 504), (22, 703), (22, 602)])
    chapters = spark.createDataFrame(
        [(501, 7), (502, 7), (503, 7), (504, 7), (601, 8), (602, 8),
         (701, 9), (702, 9), (703, 9), (704, 9), (705, 9)], T.CHAPTERS)
    titles = spark.createDataFrame([(7, "Bread for beginners"), (8, "Bees, hives and honey "),
                                    (9, "Sailing knots")], T.COURSE_TITLES)
    return views, chapters, titles


def test_course_progress_by_hand(course_case):
    views, chapters, _ = course_case
    got = {(r.user_id, r.course_id): (r.seen, r.total, r.points)
           for r in courses.course_progress(views, chapters).collect()}
    assert got == {(21, 7): (4, 4, 10), (21, 8): (1, 2, 2), (22, 7): (1, 4, 0), (22, 8): (2, 2, 10),
                   (22, 9): (3, 5, 4)}


def test_course_scores_by_hand(course_case):
    views, chapters, titles = course_case
    got = {r.course_id: (r.title, r.score) for r in courses.course_scores(views, chapters, titles).collect()}
    assert got == {7: ("Bread for beginners", 10), 8: ("Bees, hives and honey ", 12),
                   9: ("Sailing knots", 4)}


def test_course_leaderboard_order(course_case):
    views, chapters, _ = course_case
    got = [(r.position, r.course_id) for r in courses.course_leaderboard(views, chapters).orderBy("position").collect()]
    assert got == [(1, 8), (2, 7), (3, 9)]


def test_repeating_views_changes_nothing(course_case):
    views, chapters, titles = course_case
    once = sorted(courses.course_scores(views, chapters, titles).collect())
    twice = sorted(courses.course_scores(views.unionAll(views), chapters, titles).collect())
    assert once == twice


def test_score_band_edges(spark):
    df = spark.createDataFrame([(0.25,), (0.5,), (0.9,), (0.2500001,), (1.0,)], "share double")
    got = [r.p for r in df.select(courses.score_bands("share").alias("p")).collect()]
    assert got == [0, 2, 4, 2, 10]


@pytest.fixture
def visit_case(spark):
    # Two learners share an id, one never visits and one is not registered.
    views = _views(spark, [(31, 1)] * 3 + [(32, 1)] * 5 + [(35, 1)] * 2)
    learners = spark.createDataFrame(
        [(31, "Ines", None), (32, "Tomasz", None), (32, "Tom", None), (40, "Yuki", None)], T.LEARNERS)
    return views, learners


def test_visit_joins_by_hand(visit_case):
    views, learners = visit_case
    inner = sorted((r.name, r.visit_count) for r in visits.visits_inner(views, learners).collect())
    assert inner == [("Ines", 3), ("Tom", 5), ("Tomasz", 5)]
    left = visits.visits_left(views, learners).collect()
    assert len(left) == 4 and [r.visit_count for r in left if r.name is None] == [2]
    right = sorted((r.name, r.visit_count) for r in visits.learner_visits(views, learners).collect())
    assert right == [("Ines", 3), ("Tom", 5), ("Tomasz", 5), ("Yuki", 0)]


@pytest.fixture
def log_records(spark):
    return spark.createDataFrame(
        [("ERROR", "2017-03-02 11:00:00"), ("INFO", "2018-02-14 06:30:00"), ("DEBUG", "2018-02-01 12:00:00"),
         ("INFO", "2017-11-05 00:00:00"), ("ERROR", "2019-03-30 23:59:59")], T.LOG_RECORDS)


def test_log_month_counts_by_hand(log_records):
    got = [tuple(r) for r in logs.log_month_counts(log_records).collect()]
    assert got == [("DEBUG", "February", "2", 1), ("ERROR", "March", "3", 2),
                   ("INFO", "November", "11", 1), ("INFO", "February", "2", 1)]


def test_log_pivot_rows_sum_to_readable_records(log_records):
    rows = logs.log_level_month_pivot(log_records).collect()
    assert len(rows) == 3
    assert sum(sum(r[1:]) for r in rows) == 5
    errors = [r for r in rows if r.level == "ERROR"][0]
    assert errors.March == 2 and errors.January == 0


def test_month_order_text_versus_calendar(spark):
    recs = spark.createDataFrame([("A", "2015-02-01 00:00:00"), ("A", "2015-10-01 00:00:00"),
                                  ("A", "junk")], T.LOG_RECORDS)
    text = [r.month for r in logs.log_month_counts(recs).collect()]
    cal = [r.month for r in logs.log_month_counts_calendar(recs).collect()]
    assert text == [None, "October", "February"]
    assert cal == [None, "February", "October"]


@pytest.fixture
def log_lines(spark):
    lines = ["INFO : Friday 12 May 0915", "INFO : Friday 12 May 0920 disk: 80%",
             "DEBUG:Monday 3 June 2201", "ERROR: Sunday 9 June 0003"]
    return spark.createDataFrame(list(enumerate(lines)), T.LOG_LINES)


def test_log_levels_keep_trailing_space(log_lines):
    got = {r.level: r.n for r in logs.log_level_counts(log_lines).collect()}
    assert got == {"INFO ": 2, "DEBUG": 1, "ERROR": 1}


def test_log_tokens(log_lines):
    tokens = [r.token for r in logs.log_line_tokens(log_lines).collect()]
    assert len(tokens) == 19 and "DEBUG:Monday" in tokens


def test_log_split_fields_keeps_spaces(spark):
    lines = spark.createDataFrame([(1, "WARN: Thursday 8 August 1730"), (2, "no colon"),
                                   (3, "INFO:"), (4, "a:b:c")], T.LOG_LINES)
    got = {r.line_id: (r.level, r.date_text) for r in logs.log_split_fields(lines).collect()}
    assert got == {1: ("WARN", " Thursday 8 August 1730"), 3: ("INFO", ""), 4: ("a", "b")}


def _news_row(id_link, title, topic, published="2015-03-01 10:00:00", st="0.1", sh="0.1",
              fb=1, gp=1, li=1, fetched=dt.datetime(2016, 1, 1)):
    return (id_link, title, "headline", "src", topic, published, st, sh, fb, gp, li, fetched)


def test_lenient_casts_never_fail(spark):
    df = spark.createDataFrame([
        _news_row("1", "A long enough title", "economy", published="junk", st="x", sh="NaN"),
        _news_row("2", "A long enough title", "economy", published="2015-02-30 10:00:00", st="1,5", sh=""),
        _news_row("3", "A long enough title", "economy", published="2015-02-28 10:00:00", st=" -0.5 ",
                  sh="1e-1")], T.NEWS)
    got = {r.id_link: (r.published_at, r.sentiment_title, r.sentiment_headline)
           for r in news.news_cast(df).collect()}
    assert got["1"] == (None, None, None)
    assert got["2"] == (None, None, None)
    assert got["3"] == (dt.datetime(2015, 2, 28, 10), -0.5, 0.1)


def test_impossible_clock_times_are_null(spark):
    from fathom.functions.parse import strict_datetime
    texts = ["2015-01-01 10:00:60", "2015-12-31 23:59:60", "2015-01-01 24:00:00",
             "2015-01-01 10:60:00", "2015-01-01 10:00:00\n", "2016-02-29 23:59:59", "2015-02-29 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(strict_datetime("t").alias("v")).collect()]
    assert got == [None, None, None, None, None, dt.datetime(2016, 2, 29, 23, 59, 59), None]


def test_reject_logs_are_not_complements(spark):
    df = spark.createDataFrame([
        _news_row("12", "x" * 12, "economy"), _news_row("13", "x" * 13, "economy"),
        _news_row("null-title", None, "economy"), _news_row("both", "short", "Economy"),
        _news_row("spaced", "x" * 20, " economy ")], T.NEWS)
    assert [r.id_link for r in news.news_clean(df).collect()] == ["13"]
    assert sorted(r.id_link for r in news.news_reject_title(df).collect()) == ["12", "both"]
    assert sorted(r.id_link for r in news.news_reject_topic(df).collect()) == ["both", "spaced"]
    assert tuple(news.news_audit(df).first()) == (5, 1)


def test_sentiment_rounding(spark):
    df = spark.createDataFrame([_news_row("1", "x" * 20, "economy", st="-0.2"),
                                _news_row("2", "x" * 20, "economy", st="-0.4")], T.NEWS)
    assert news.news_title_sentiment(df).first().title_sentiment_score == 0.0
    assert news.news_title_sentiment(df, scale=4).first().title_sentiment_score == pytest.approx(-0.3)


def test_top_popular_ties_and_negative_counts(spark):
    rows = [_news_row(str(i), "x" * 20, "palestine" if i % 2 else "economy", fb=9, gp=9, li=9)
            for i in range(12)]
    rows.append(_news_row("neg", "x" * 20, "obama", fb=-1, gp=-1, li=-1))
    df = spark.createDataFrame(rows, T.NEWS)
    top = news.news_top_popular(df).collect()
    assert len(top) == 10 and all(r.rank == 1 for r in top)
    assert sorted(r.topic for r in top) == ["economy"] * 6 + ["palestine"] * 4
    ranks = {r.id_link: r.rank for r in news.news_popularity_rank(df).collect()}
    # Twelve rows score 9; the row of three -1 counts averages to |-1| = 1.
    assert ranks["neg"] == 13
    assert news.news_popularity_rank(df).where(
        F.col("id_link") == "neg").first().avg_final_popularity_value == 1.0


def test_split_like_classic_string_split(spark):
    df = spark.createDataFrame([("a,b,,",), (",a",), (",",), ("",)], "v string")
    got = [r.p for r in df.select(split_keep_leading("v", ",").alias("p")).collect()]
    assert got == [["a", "b"], ["", "a"], [], [""]]


def _review_lines(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), T.REVIEW_LINES)


def test_segment_trim_keeps_unicode_spaces(spark):
    lines = _review_lines(spark, "\t a \t<br /><br /> b <br /><br /> <br /><br />")
    got = [r.segment for r in reviews.review_segments(lines).orderBy("pos").collect()]
    assert got == ["a", " b ", ""]


def test_digit_checks(spark):
    lines = _review_lines(spark, "10 out of 10<br /><br />fine")
    assert reviews.review_digit_free(lines).first().n == 2
    assert reviews.review_digit_free_raw(lines).first().n == 1


def test_term_counts(spark):
    lines = _review_lines(spark, "a movie<br /><br />movie!<br /><br />Movie moviegoer movies")
    assert reviews.review_term_count(lines).first().n == 1
    assert reviews.review_term_count_words(lines).first().n == 2


def test_length_extremes_without_letters(spark):
    row = reviews.review_length_range(_review_lines(spark, "123")).first()
    assert (row.max_length, row.min_length) == (None, None)


def test_mask_symbols(spark):
    lines = _review_lines(spark, "Wow!! 10/10, a-b café")
    assert reviews.review_mask_symbols(lines).first().masked == "_ow_ _ a-b café"


def test_exam_text_extremes(spark):
    df = spark.createDataFrame([(1, "Math", "2000", "9"), (2, "Math", "2000", "25"),
                                (3, "Math", "2000", "100")], T.EXAM_SCORES)
    text = exams.exam_score_range(df).first()
    num = exams.exam_score_range_numeric(df).first()
    assert (text.max, text.min) == (9, "100")
    assert (num.max, num.min) == (100, 9)


def test_exam_stats_and_parsing(spark):
    df = spark.createDataFrame([(1, "Art", "2005", "10"), (2, "Art", "2005", " 020.7 "),
                                (3, "Art", "2005", "abs"), (4, "Art", "2005 ", "50"),
                                (5, "Art", "n/a", "")], T.EXAM_SCORES)
    stats = {(r.subject, r.year): r for r in exams.exam_subject_year_stats(df).collect()}
    assert (stats[("Art", "2005")].scored, stats[("Art", "2005")].average,
            stats[("Art", "2005")].stddev) == (2, 15.0, 7.07)
    assert stats[("Art", "2005 ")].stddev is None
    assert stats[("Art", "n/a")].average is None
    quarantined = sorted(r.student_id for r in exams.exam_scores_quarantine(df).collect())
    assert quarantined == [3, 5]
    assert exams.exam_scores_quarantine(df).count() + exams.exam_scores_typed(df).count() == df.count()


def test_keyword_normalization(spark):
    subs = spark.createDataFrame([(1, 1, "Don't café"), (1, 2, "   "), (2, 1, "the\tcat  the")],
                                 T.SUBTITLES)
    words = sorted(r.word for r in keywords.subtitle_words(subs).collect())
    assert words == ["caf", "dont", "the", "the\tcat"]
    stop = spark.createDataFrame([("the",), ("The",), ("of ",)], T.STOP_WORDS)
    hits = {r.word: r.n for r in keywords.stopword_hits(subs, stop).collect()}
    assert hits == {"the": 1}


def test_repartitioning_changes_no_result(spark):
    from compare import folder
    from fathom.sources.tables import read_table
    base = folder("odd")
    views, chapters = read_table(spark, base, "views"), read_table(spark, base, "chapters")
    titles = read_table(spark, base, "course_titles")
    lines = read_table(spark, base, "review_lines")
    for shuffled_views, shuffled_lines in ((views.repartition(13), lines.repartition(5)),
                                           (views.repartition(3, "chapter_id"), lines.repartition(2))):
        assert sorted(courses.course_scores(shuffled_views, chapters, titles).collect()) == \
            sorted(courses.course_scores(views, chapters, titles).collect())
        assert sorted(courses.course_daily_views(shuffled_views, chapters).collect()) == \
            sorted(courses.course_daily_views(views, chapters).collect())
        assert reviews.review_report(shuffled_lines).collect() == reviews.review_report(lines).collect()


def test_csv_doubled_quotes_stay_in_one_field(spark, scratch):
    import os
    from fathom.sources.files import csv_scan
    path = os.path.join(scratch, "news.csv")
    with open(path, "w") as fh:
        # A made-up title with doubled quotes and a comma inside quotes.
        fh.write('id_link,title,topic\n1,"He said ""no"", twice",economy\n')
    row = csv_scan(spark, path).first()
    assert (row.id_link, row.title, row.topic) == ("1", 'He said "no", twice', "economy")


def test_social_feedback_resends_appear_once(spark):
    t = dt.datetime(2015, 5, 1)
    fb = spark.createDataFrame([("7", "facebook", 3, 10, t, t), ("7", "facebook", 3, 10, t, t),
                                ("7", "linkedin", 3, 10, t, t)], T.FEEDBACK)
    items = spark.createDataFrame([_news_row("7", "x" * 5, "economy", published="2015-04-30 08:00:00")],
                                  T.NEWS)
    rows = news.news_social_feedback(fb, items).collect()
    assert len(rows) == 1 and rows[0].platform == "facebook" and rows[0].title == "xxxxx"


def test_numbers_beyond_int_stay_numeric(spark):
    big = "99999999999"
    df = spark.createDataFrame([(1, "Modern Art", big, "50"), (2, "Modern Art", "2006", big)], T.EXAM_SCORES)
    assert [r.student_id for r in exams.exam_subject_since_year(df).collect()] == [1]
    assert exams.exam_scores_quarantine(df).count() == 0
    assert sorted((r.student_id, r.year, r.score) for r in exams.exam_scores_typed(df).collect()) == [
        (1, None, 50), (2, 2006, None)]


def test_pivots_have_unique_columns(spark, scratch):
    df = spark.createDataFrame([(1, "Art", "2005", "10"), (2, "Art", "2005", "15"), (3, "Art", "2006", "7")],
                               T.EXAM_SCORES)
    for measure, second in (("average", 12.5), ("stddev", 3.54)):
        exams.exam_subject_year_pivot(df, measure).write.parquet(f"{scratch}/{measure}")
        row = spark.read.parquet(f"{scratch}/{measure}").first()
        assert len(set(row.asDict())) == len(row) == 5 and (row[1], row[2], row[3]) == (12.5, second, 7.0)


def test_keywords_by_hand(spark):
    subs = spark.createDataFrame([(1, 1, "The oven, the dough"), (1, 2, "Dough rests"), (2, 1, "the oven")], T.SUBTITLES)
    stop = spark.createDataFrame([("the",)], T.STOP_WORDS)
    top = [(r.word, r.n) for r in keywords.top_keywords(subs, stop).collect()]
    assert sorted(top) == [("dough", 2), ("oven", 2), ("rests", 1)]


def test_length_listing_is_in_order(spark):
    lines = _review_lines(spark, "bbbb<br /><br />a", "ccccccc<br /><br />dd")
    assert [r.length for r in reviews.review_by_length(lines).collect()] == [7, 4, 2, 1]
