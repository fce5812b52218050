"""Declared schemas of the input tables and a reader for a folder of them.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with the declared schema (instead of inferring it) keeps column types
stable across files and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Raw news items as collected; dates and sentiments arrive as text.
NEWS = _schema(
    ("id_link", _S), ("title", _S), ("headline", _S), ("source", _S),
    ("topic", _S), ("publish_date", _S), ("sentiment_title", _S),
    ("sentiment_headline", _S), ("facebook", _L), ("google_plus", _L),
    ("linkedin", _L), ("fetched_at", _TS))

#: Social popularity per item, platform and 20-minute slot.
FEEDBACK = _schema(
    ("id_link", _S), ("platform", _S), ("slot", _I), ("popularity", _L),
    ("observed_at", _TS), ("received_at", _TS))

#: Chapter views by learners, in arrival order.
VIEWS = _schema(
    ("user_id", _L), ("chapter_id", _L), ("viewed_at", _TS), ("received_at", _TS))

#: The leading fields of a headerless view line (user, chapter, then time).
VIEW_PAIRS = _schema(("user_id", _L), ("chapter_id", _L))

#: Chapter to course map.
CHAPTERS = _schema(("chapter_id", _L), ("course_id", _L))

#: Course names.
COURSE_TITLES = _schema(("course_id", _L), ("title", _S))

#: Registered users.
LEARNERS = _schema(("user_id", _L), ("name", _S), ("signed_up_at", _TS))

#: Lines of the review text file.
REVIEW_LINES = _schema(("line_id", _L), ("value", _S))

#: Course subtitle lines.
SUBTITLES = _schema(("course_id", _L), ("line_no", _I), ("value", _S))

#: Stop list, one word per row.
STOP_WORDS = _schema(("word", _S))

#: Raw application log lines.
LOG_LINES = _schema(("line_id", _L), ("value", _S))

#: Structured log rows with the time as text.
LOG_RECORDS = _schema(("level", _S), ("logged_at", _S))

#: Exam results as loaded from text.
EXAM_SCORES = _schema(
    ("student_id", _L), ("subject", _S), ("year", _S), ("score", _S))

SCHEMAS: dict[str, T.StructType] = {
    "news": NEWS,
    "feedback": FEEDBACK,
    "views": VIEWS,
    "chapters": CHAPTERS,
    "course_titles": COURSE_TITLES,
    "learners": LEARNERS,
    "review_lines": REVIEW_LINES,
    "subtitles": SUBTITLES,
    "stop_words": STOP_WORDS,
    "log_lines": LOG_LINES,
    "log_records": LOG_RECORDS,
    "exam_scores": EXAM_SCORES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
