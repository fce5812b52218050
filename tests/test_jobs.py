"""Command-line jobs end to end on the smallest tables."""

from __future__ import annotations

import csv
import glob
import os

from compare import folder
from fathom.jobs.__main__ import main


def _csv_rows(path):
    (part,) = glob.glob(os.path.join(path, "part-*"))
    with open(part, newline="") as fh:
        return list(csv.reader(fh))


def test_news_clean_job(spark, scratch):
    src = os.path.join(folder("sf0.001"), "news.parquet")
    out = os.path.join(scratch, "news")
    assert main(["news-clean", "--input", src, "--output", out]) == 0
    raw = spark.read.parquet(src)
    clean = spark.read.parquet(os.path.join(out, "clean"))
    assert clean.count() <= raw.count()
    assert clean.where("length(title) <= 12").count() == 0
    title_log = _csv_rows(os.path.join(out, "reject_title"))
    assert title_log[0] == ["id_link"]
    assert len(title_log) - 1 == raw.where("length(title) <= 12").count()
    audit = _csv_rows(os.path.join(out, "audit"))
    assert audit[1] == [str(raw.count()), str(clean.count())]


def test_course_scores_job(spark, scratch):
    base = folder("sf0.001")
    out = os.path.join(scratch, "scores")
    main(["course-scores", "--views", os.path.join(base, "views.parquet"),
          "--chapters", os.path.join(base, "chapters.parquet"),
          "--titles", os.path.join(base, "course_titles.parquet"), "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_review_report_job_from_text(spark, scratch):
    src = os.path.join(scratch, "reviews.txt")
    # Review text made up for the test.
    with open(src, "w") as fh:
        fh.write("Great movie!<br /><br />movie<br /><br />10/10\n\nBad.<br /><br />\n")
    out = os.path.join(scratch, "reviews")
    main(["review-report", "--input", src, "--format", "text", "--output", out])
    report = _csv_rows(os.path.join(out, "report"))
    assert report[0] == ["segments", "digit_free", "term_hits", "max_length", "min_length"]
    assert report[1] == ["5", "5", "1", "10", "3"]
    cleansed = sorted(r.value for r in spark.read.text(os.path.join(out, "cleansed")).collect())
    assert cleansed == ["", "", "Bad", "Greatmovie", "movie"]


def test_quarantine_jobs_split_the_input(spark, scratch):
    base = folder("odd")
    out = os.path.join(scratch, "views-q")
    main(["quarantine", "--kind", "views", "--input", os.path.join(base, "views.parquet"),
          "--chapters", os.path.join(base, "chapters.parquet"), "--output", out])
    total = spark.read.parquet(os.path.join(base, "views.parquet")).count()
    parts = [spark.read.parquet(os.path.join(out, p)).count() for p in ("quarantine", "accepted")]
    assert sum(parts) == total and parts[0] > 0
    out = os.path.join(scratch, "exams-q")
    main(["quarantine", "--kind", "exams", "--input", os.path.join(base, "exam_scores.parquet"),
          "--output", out])
    total = spark.read.parquet(os.path.join(base, "exam_scores.parquet")).count()
    parts = [spark.read.parquet(os.path.join(out, p)).count() for p in ("quarantine", "accepted")]
    assert sum(parts) == total and parts[0] > 0


def test_merge_job_is_idempotent_and_order_free(spark, scratch):
    from fathom.jobs.__main__ import read_current_table
    from fathom.plans.feedback import feedback_current
    src = os.path.join(folder("odd"), "feedback.parquet")
    rows = spark.read.parquet(src)
    halves = os.path.join(scratch, "halves")
    rows.where("slot % 2 = 0").write.parquet(os.path.join(halves, "even"))
    rows.where("slot % 2 = 1").write.parquet(os.path.join(halves, "odd"))
    table = os.path.join(scratch, "current")
    for part in ("odd", "even", "odd"):
        main(["merge", "--kind", "feedback", "--table", table, "--batch",
              os.path.join(halves, part), "--compact-every", "2"])
    got = sorted(map(tuple, read_current_table(spark, table, "feedback").collect()))
    assert got == sorted(map(tuple, feedback_current(rows).collect()))


def test_stream_job_catches_up(spark, scratch):
    src = os.path.join(scratch, "logs")
    os.makedirs(src)
    with open(os.path.join(src, "a.log"), "w") as fh:
        fh.write("WARN: one\nERROR : two\nWARN: three\n")
    out, cp = os.path.join(scratch, "counts"), os.path.join(scratch, "cp")
    main(["stream", "--kind", "log-level-counts", "--source", src, "--output", out,
          "--checkpoint", cp, "--available-now"])
    from fathom.streaming.logs import read_log_level_counts
    got = {r.level: r.n for r in read_log_level_counts(spark, out).collect()}
    assert got == {"WARN": 2, "ERROR ": 1}


def test_social_feedback_job_writes_one_csv(spark, scratch):
    base = folder("sf0.01")
    out = os.path.join(scratch, "feedback.csv")
    main(["social-feedback", "--feedback", os.path.join(base, "feedback.parquet"),
          "--news", os.path.join(base, "news.parquet"), "--output", out])
    rows = _csv_rows(out)
    assert rows[0][:3] == ["id_link", "platform", "slot"] and len(rows[0]) == 17
    from fathom.plans.news import news_social_feedback_from
    assert len(rows) - 1 == news_social_feedback_from(spark, base).count()


def test_merge_news_collections(spark, scratch):
    from fathom.jobs.__main__ import read_current_table
    from fathom.plans.news import news_latest
    rows = spark.read.parquet(os.path.join(folder("odd"), "news.parquet"))
    early, late = os.path.join(scratch, "early"), os.path.join(scratch, "late")
    cut = rows.selectExpr("percentile_approx(fetched_at, 0.5) AS t").first()["t"]
    rows.where(rows.fetched_at <= cut).write.parquet(early)
    rows.where(rows.fetched_at > cut).write.parquet(late)
    table = os.path.join(scratch, "news-current")
    for part in (late, early, late):
        main(["merge", "--kind", "news", "--table", table, "--batch", part])
    got = sorted(map(tuple, read_current_table(spark, table, "news").collect()), key=repr)
    assert got == sorted(map(tuple, news_latest(rows).collect()), key=repr)


def test_course_scores_job_from_positional_files(spark, scratch):
    from pyspark.sql import functions as F
    from fathom.plans.courses import course_scores_from
    base = folder("sf0.001")
    src = os.path.join(scratch, "csv")
    views = spark.read.parquet(os.path.join(base, "views.parquet"))
    # Several view files with a trailing time field, as a log folder holds them.
    (views.select(F.concat_ws(",", "user_id", "chapter_id", F.col("viewed_at").cast("string")).alias("v"))
     .repartition(3).write.text(os.path.join(src, "views")))
    chapters = spark.read.parquet(os.path.join(base, "chapters.parquet"))
    chapters.select(F.concat_ws(",", "chapter_id", "course_id")).write.text(os.path.join(src, "chapters"))
    titles = spark.read.parquet(os.path.join(base, "course_titles.parquet"))
    titles.select(F.concat_ws(",", "course_id", "title")).write.text(os.path.join(src, "titles"))
    out = os.path.join(scratch, "scores")
    main(["course-scores", "--format", "positional", "--views", os.path.join(src, "views", "part-*"),
          "--chapters", os.path.join(src, "chapters"), "--titles", os.path.join(src, "titles"),
          "--output", out])
    got = {r.course_id: (r.title, r.score) for r in spark.read.parquet(out).collect()}
    want = {r.course_id: (r.title.split(",")[0], r.score) for r in course_scores_from(spark, base).collect()}
    assert got == want
