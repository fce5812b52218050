"""Command-line jobs: ``python -m fathom.jobs <command> [options]``.

Each command reads its inputs (Parquet by default; CSV or text where noted),
runs one library job and writes its outputs.  Input and output locations are
parameters; outputs must not exist yet unless ``--mode overwrite`` is given.

Commands:

* ``news-clean``     clean table, both reject logs (one CSV each) and the audit
* ``course-scores``  course scores from every views file of a folder
* ``review-report``  cleansed review segments as text, and the count report
* ``quarantine``     unknown-chapter views, or unreadable exam rows plus the
                     typed readable rows
* ``social-feedback`` feedback extract as one CSV with a header
* ``merge``          upsert a batch into a current table (news items or feedback)
* ``stream``         run one streaming job over a folder that receives files,
                     until stopped (or, with ``--available-now``, until caught up)
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.plans import courses, exams, feedback, history, news, reviews
from fathom.session import build_session
from fathom.sources import changelog, sinks
from fathom.sources import tables as T
from fathom.sources.files import positional_scan, text_scan


def _read(spark: SparkSession, path: str, schema, fmt: str, multiline: bool = False) -> DataFrame:
    if fmt == "csv":
        # Quoted fields holding line breaks need multi-line parsing, which
        # reads each file in one task; it is opt-in for that reason.
        return sinks.read_csv(spark, path, schema, multiLine=multiline)
    return spark.read.schema(schema).parquet(path)


def news_clean_job(spark: SparkSession, args) -> dict:
    raw = _read(spark, args.input, T.NEWS, args.format, args.multiline)
    out = args.output.rstrip("/")
    sinks.write_table(news.news_clean(raw), f"{out}/clean", args.mode)
    sinks.write_csv(news.news_reject_title(raw), f"{out}/reject_title", mode=args.mode)
    sinks.write_csv(news.news_reject_topic(raw), f"{out}/reject_topic", mode=args.mode)
    audit = news.news_audit(raw)
    row = audit.first()
    sinks.write_csv(spark.createDataFrame([row], audit.schema), f"{out}/audit", mode=args.mode)
    return {"total": row["total"], "clean": row["clean"]}


def course_scores_job(spark: SparkSession, args) -> dict:
    if args.format == "positional":
        # Views may be many files (a folder or a glob); fields after the
        # declared ones are ignored, and a title is cut at its first comma.
        views = positional_scan(spark, args.views, T.VIEW_PAIRS)
        chapters = positional_scan(spark, args.chapters, T.CHAPTERS)
        titles = positional_scan(spark, args.titles, T.COURSE_TITLES)
    else:
        views = spark.read.schema(T.VIEWS).parquet(args.views)
        chapters = spark.read.schema(T.CHAPTERS).parquet(args.chapters)
        titles = spark.read.schema(T.COURSE_TITLES).parquet(args.titles)
    sinks.write_table(courses.course_scores(views, chapters, titles), args.output, args.mode)
    return {"output": args.output}


def review_report_job(spark: SparkSession, args) -> dict:
    if args.format == "text":
        lines = text_scan(spark, args.input).select(
            F.monotonically_increasing_id().alias("line_id"), "value")
    else:
        lines = spark.read.schema(T.REVIEW_LINES).parquet(args.input)
    out = args.output.rstrip("/")
    sinks.write_text(reviews.review_cleanse(lines), "cleansed", f"{out}/cleansed", args.mode)
    report = reviews.review_report(lines, args.term)
    row = report.first()
    sinks.write_csv(spark.createDataFrame([row], report.schema), f"{out}/report", mode=args.mode)
    return row.asDict()


def quarantine_job(spark: SparkSession, args) -> dict:
    out = args.output.rstrip("/")
    if args.kind == "views":
        views = spark.read.schema(T.VIEWS).parquet(args.input)
        chapters = spark.read.schema(T.CHAPTERS).parquet(args.chapters)
        sinks.write_table(courses.views_unknown_chapters(views, chapters), f"{out}/quarantine", args.mode)
        sinks.write_table(courses.views_known_chapters(views, chapters), f"{out}/accepted", args.mode)
    else:
        scores = spark.read.schema(T.EXAM_SCORES).parquet(args.input)
        sinks.write_table(exams.exam_scores_quarantine(scores), f"{out}/quarantine", args.mode)
        sinks.write_table(exams.exam_scores_typed(scores), f"{out}/accepted", args.mode)
    return {"output": out}


def social_feedback_job(spark: SparkSession, args) -> dict:
    fb = spark.read.schema(T.FEEDBACK).parquet(args.feedback)
    items = spark.read.schema(T.NEWS).parquet(args.news)
    result = news.news_social_feedback(fb, items, args.topic, args.year)
    sinks.write_csv(result, args.output, single_file=True, mode=args.mode)
    return {"output": args.output}


#: Key and ordering column of each mergeable current table.
MERGE_TABLES = {
    "news": (T.NEWS, ("id_link",), "fetched_at"),
    "feedback": (T.FEEDBACK, ("id_link", "platform", "slot"), "received_at"),
    "news-history": (T.NEWS, history.COLLECTION_KEY, "fetched_at"),
}


def merge_job(spark: SparkSession, args) -> dict:
    """Upsert a batch into a current table kept as a change log.

    The batch's latest row per key is appended as the next change partition
    (cost: the batch), folded into a snapshot every ``--compact-every``
    merges; reading the table merges snapshot and later changes.
    """
    schema, keys, order_col = MERGE_TABLES[args.kind]
    batch = spark.read.schema(schema).parquet(args.batch)
    done = sinks.batch_partitions(spark, f"{args.table.rstrip('/')}/changes")
    batch_id = (done[-1] + 1) if done else 0
    changelog.commit_changes(spark, args.table, batch, batch_id, schema, keys, order_col,
                             args.compact_every)
    return {"batch": batch_id}


def read_current_table(spark: SparkSession, table: str, kind: str) -> DataFrame | None:
    """The current rows of a table written by ``merge``; of a news history, its
    collections (``fathom.plans.history.read_history`` gives the versions)."""
    schema, keys, order_col = MERGE_TABLES[kind]
    return changelog.read_current(spark, table, schema, keys, order_col)


def stream_job(spark: SparkSession, args) -> dict:
    from fathom.streaming import courses as sc
    from fathom.streaming import feedback as sf
    from fathom.streaming import logs as sl
    from fathom.streaming import news as sn

    common = dict(available_now=args.available_now, processing_time=args.trigger,
                  max_files_per_trigger=args.max_files_per_trigger)
    if args.kind in ("course-scores", "course-daily-views"):
        chapters = spark.read.schema(T.CHAPTERS).parquet(args.chapters)
        if args.kind == "course-scores":
            titles = spark.read.schema(T.COURSE_TITLES).parquet(args.titles)
            query = sc.start_course_scores(spark, args.source, chapters, titles, args.output,
                                           args.checkpoint, **common)
        else:
            query = sc.start_course_daily_views(spark, args.source, chapters, args.output,
                                                args.checkpoint, **common)
    elif args.kind == "feedback-current":
        query = sf.start_feedback_current(spark, args.source, args.output, args.checkpoint, **common)
    elif args.kind == "log-level-counts":
        query = sl.start_log_level_counts(spark, args.source, args.output, args.checkpoint,
                                          fmt=args.format, **common)
    else:
        query = sn.start_news_clean(spark, args.source, args.output, args.checkpoint, **common)
    query.awaitTermination()
    return {"kind": args.kind, "output": args.output}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m fathom.jobs")
    p.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    sub = p.add_subparsers(dest="command", required=True)

    def add(name, fn, **kw):
        s = sub.add_parser(name, **kw)
        s.set_defaults(fn=fn)
        s.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
        return s

    s = add("news-clean", news_clean_job, help="clean table, both reject logs and the audit counts")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    s.add_argument("--multiline", action="store_true",
                   help="CSV fields may hold line breaks inside quotes")

    s = add("course-scores", course_scores_job, help="points per titled course from every views file")
    for a in ("--views", "--chapters", "--titles", "--output"):
        s.add_argument(a, required=True)
    s.add_argument("--format", default="parquet", choices=["parquet", "positional"],
                   help="positional: headerless comma-separated lines")

    s = add("review-report", review_report_job, help="cleansed review segments and the count report")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--format", default="parquet", choices=["parquet", "text"])
    s.add_argument("--term", default=reviews.TERM)

    s = add("quarantine", quarantine_job, help="split views or exam rows into quarantined and accepted")
    s.add_argument("--kind", required=True, choices=["views", "exams"])
    s.add_argument("--input", required=True)
    s.add_argument("--chapters")
    s.add_argument("--output", required=True)

    s = add("social-feedback", social_feedback_job, help="feedback of one topic and year as one CSV")
    for a in ("--feedback", "--news", "--output"):
        s.add_argument(a, required=True)
    s.add_argument("--topic", default=news.FEEDBACK_TOPIC)
    s.add_argument("--year", type=int, default=news.FEEDBACK_YEAR)

    s = add("merge", merge_job, help="upsert a batch into a current table")
    s.add_argument("--kind", required=True, choices=sorted(MERGE_TABLES))
    s.add_argument("--table", required=True)
    s.add_argument("--batch", required=True)
    s.add_argument("--compact-every", type=int, default=20)

    s = add("stream", stream_job, help="run a streaming job over a folder of arriving files")
    s.add_argument("--kind", required=True, choices=[
        "course-scores", "course-daily-views", "feedback-current", "log-level-counts", "news-clean"])
    s.add_argument("--source", required=True, help="folder that receives input files")
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    s.add_argument("--chapters")
    s.add_argument("--titles")
    s.add_argument("--format", default="text", choices=["text", "parquet"],
                   help="log files: raw text or a Parquet value column")
    s.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '1 minute'")
    s.add_argument("--max-files-per-trigger", type=int, default=None)
    s.add_argument("--available-now", action="store_true",
                   help="process what is there, then stop")
    return p


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and args.kind in ("course-scores", "course-daily-views"):
        if not args.chapters or (args.kind == "course-scores" and not args.titles):
            parser.error(f"stream --kind {args.kind} needs --chapters"
                         + (" and --titles" if args.kind == "course-scores" else ""))
    if args.command == "quarantine" and args.kind == "views" and not args.chapters:
        parser.error("quarantine --kind views needs --chapters")
    spark = build_session(args.master, f"fathom-{args.command}")
    result = args.fn(spark, args)
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
