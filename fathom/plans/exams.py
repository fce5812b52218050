"""Exam reports over scores that were loaded as text.

A score is numeric when, trimmed, it is digits with an optional sign and
fraction; its value drops the fraction.  Subjects and years group exactly as
delivered (NULL is a group; case and padding matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.parse import is_numeric_score, is_readable_year, score_value, whole_year, year_value
from fathom.sources.tables import read_table

#: Parameters of the subject-since-year extract.
SUBJECT = "Modern Art"
FROM_YEAR = 2007

EXAM_COLUMNS = ("student_id", "subject", "year", "score")
#: Rows listed when no other condition is given.
EXAM_CONDITION = """(subject = 'Modern Art' AND year >= 2006)
    OR (score BETWEEN 90 AND 100 AND NOT subject IN ('Math', 'English'))"""


def exam_score_range(exams: DataFrame) -> DataFrame:
    """Highest and lowest score per subject, compared as text.

    The greatest text is then read as a number; the smallest stays text.
    Over '9', '25' and '100' that gives 9 and '100'.
    """
    agg = exams.groupBy("subject").agg(F.max("score").alias("_max"), F.min("score").alias("min"))
    return agg.select("subject", score_value("_max").alias("max"), "min")


def exam_score_range_numeric(exams: DataFrame) -> DataFrame:
    """Highest and lowest numeric score per subject, as integers."""
    v = score_value("score")
    return exams.groupBy("subject").agg(F.max(v).alias("max"), F.min(v).alias("min"))


def exam_subject_year_stats(exams: DataFrame) -> DataFrame:
    """Per (subject, year) as delivered: scored count, average and sample
    standard deviation of numeric scores, rounded to 2 places."""
    v = score_value("score")
    return exams.groupBy("subject", "year").agg(
        F.count(v).alias("scored"),
        F.round(F.avg(v), 2).alias("average"),
        F.round(F.stddev_samp(v), 2).alias("stddev"))


def exam_subject_year_pivot(exams: DataFrame, measure: str = "stddev",
                            years: list[str] | None = None) -> DataFrame:
    """Subject by year table: ``<year>_average`` and a second measure per year.

    Years are the readable years, discovered from the data unless listed
    (discovery runs one small distinct-year job, bounded by the number of
    years).  ``measure`` is ``stddev`` (sample standard deviation, in
    ``<year>_stddev``) or ``average`` (the mean once more, in ``<year>_mean``).
    """
    v = score_value("score")
    typed = exams.where(year_value("year").isNotNull()).select(
        "subject", year_value("year").cast("string").alias("year"), v.alias("value"))
    second = (F.round(F.stddev_samp("value"), 2) if measure == "stddev"
              else F.round(F.avg("value"), 2)).alias("stddev" if measure == "stddev" else "mean")
    grouped = typed.groupBy("subject")
    pivoted = grouped.pivot("year", years) if years is not None else grouped.pivot("year")
    return pivoted.agg(F.round(F.avg("value"), 2).alias("average"), second)


def exam_subject_rows(exams: DataFrame, subject: str = SUBJECT) -> DataFrame:
    """Rows of one subject, matched exactly."""
    return exams.where(F.col("subject") == F.lit(subject)).select(*EXAM_COLUMNS)


def exam_subject_since_year(exams: DataFrame, subject: str = SUBJECT,
                            from_year: int = FROM_YEAR) -> DataFrame:
    """Rows of one subject (exact match) from a given year on."""
    return (exams.where((F.col("subject") == F.lit(subject)) & (whole_year("year") >= F.lit(from_year)))
            .select(*EXAM_COLUMNS))


def score_square_roots(exams: DataFrame) -> DataFrame:
    """Each numeric score with its square root (NaN for a negative score)."""
    v = score_value("score")
    return exams.where(v.isNotNull()).select(v.alias("score"), F.sqrt(v.cast("double")).alias("root"))


def score_totals(exams: DataFrame) -> DataFrame:
    v = score_value("score")
    return exams.agg(F.count(v).alias("scored"), F.sum(v).cast("long").alias("total"))


def exam_score_quantiles_approx(exams: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of numeric scores per subject.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks; its rank error is at most count / ``accuracy``.
    """
    v = score_value("score")
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    return (exams.where(v.isNotNull()).groupBy("subject").agg(q.alias("_q"))
            .select("subject", F.col("_q")[0].cast("double").alias("q50"),
                    F.col("_q")[1].cast("double").alias("q90")))


def readable(exams: DataFrame):
    """Predicate of rows whose score is numeric and whose year is readable."""
    return is_numeric_score("score") & is_readable_year("year")


def exam_scores_quarantine(exams: DataFrame) -> DataFrame:
    """Rows whose score is not numeric or whose year is unreadable, unchanged."""
    return exams.where(~readable(exams)).select(*EXAM_COLUMNS)


def exam_scores_typed(exams: DataFrame) -> DataFrame:
    """The readable rows with an integer year and score."""
    return exams.where(readable(exams)).select(
        "student_id", "subject", year_value("year").alias("year"), score_value("score").alias("score"))


def exam_rows_where(exams: DataFrame, condition: str = EXAM_CONDITION) -> DataFrame:
    """Rows for which ``condition``, written as in an SQL WHERE clause, is true.

    In it ``subject`` is the text as delivered; ``score`` and ``year`` are whole
    numbers, NULL where they can't be read.  All columns stay as they were.
    """
    typed = exams.select(F.struct(*EXAM_COLUMNS).alias("delivered"), "student_id", "subject",
                         year_value("year").alias("year"), score_value("score").alias("score"))
    return typed.where(condition).select("delivered.*")


def _exams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exam_scores")


def exam_score_range_from(spark: SparkSession, folder: str) -> DataFrame:
    return exam_score_range(_exams(spark, folder))


def exam_score_range_numeric_from(spark: SparkSession, folder: str) -> DataFrame:
    return exam_score_range_numeric(_exams(spark, folder))


def exam_subject_year_stats_from(spark: SparkSession, folder: str) -> DataFrame:
    return exam_subject_year_stats(_exams(spark, folder))


def exam_subject_year_pivot_from(spark: SparkSession, folder: str) -> DataFrame:
    return exam_subject_year_pivot(_exams(spark, folder))


def exam_subject_year_pivot_average_from(spark: SparkSession, folder: str) -> DataFrame:
    """The pivot whose second measure repeats the average."""
    return exam_subject_year_pivot(_exams(spark, folder), measure="average")


def exam_subject_rows_from(spark: SparkSession, folder: str) -> DataFrame:
    return exam_subject_rows(_exams(spark, folder))


def exam_subject_since_year_from(spark: SparkSession, folder: str) -> DataFrame:
    return exam_subject_since_year(_exams(spark, folder))


def score_square_roots_from(spark: SparkSession, folder: str) -> DataFrame:
    return score_square_roots(_exams(spark, folder))


def score_totals_from(spark: SparkSession, folder: str) -> DataFrame:
    return score_totals(_exams(spark, folder))


def exam_score_quantiles_approx_from(spark: SparkSession, folder: str) -> DataFrame:
    return exam_score_quantiles_approx(_exams(spark, folder))


def exam_scores_quarantine_from(spark: SparkSession, folder: str) -> DataFrame:
    return exam_scores_quarantine(_exams(spark, folder))


def exam_scores_typed_from(spark: SparkSession, folder: str) -> DataFrame:
    return exam_scores_typed(_exams(spark, folder))


def exam_rows_where_from(spark: SparkSession, folder: str) -> DataFrame:
    return exam_rows_where(_exams(spark, folder))


# Reference SQL (DuckDB) stating what the queries above return.

_WS = r"[ \t\n\x0B\f\r]"
_SCORE_RE = rf"{_WS}*([+-]?[0-9]+)(\.[0-9]+)?{_WS}*"
_YEAR_RE = rf"{_WS}*([+-]?[0-9]+){_WS}*"


def _sql_value(col: str, pattern: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{pattern}') "
            f"THEN TRY_CAST(regexp_extract({col}, '{pattern}', 1) AS INTEGER) END)")


_TYPED_SQL = f"""
WITH typed AS (
  SELECT student_id, subject, year, score,
         {_sql_value('score', _SCORE_RE)} AS v, {_sql_value('year', _YEAR_RE)} AS y,
         coalesce(regexp_full_match(score, '{_SCORE_RE}') AND regexp_full_match(year, '{_YEAR_RE}'), false) AS readable
  FROM exam_scores)
"""

EXAM_SCORE_RANGE_SQL = f"""
SELECT subject, {_sql_value('mx', _SCORE_RE)} AS max, mn AS min
FROM (SELECT subject, max(score) AS mx, min(score) AS mn FROM exam_scores GROUP BY subject)
"""

EXAM_SCORE_RANGE_NUMERIC_SQL = _TYPED_SQL + """
SELECT subject, max(v) AS max, min(v) AS min FROM typed GROUP BY subject
"""

EXAM_SUBJECT_YEAR_STATS_SQL = _TYPED_SQL + """
SELECT subject, year, count(v) AS scored,
       round(avg(v)::DECIMAL(28, 10), 2)::DOUBLE AS average,
       round(stddev_samp(v)::DECIMAL(28, 10), 2)::DOUBLE AS stddev
FROM typed GROUP BY subject, year
"""

EXAM_SUBJECT_ROWS_SQL = """
SELECT student_id, subject, year, score FROM exam_scores WHERE subject = 'Modern Art'
"""

EXAM_SUBJECT_SINCE_YEAR_SQL = _TYPED_SQL + """
SELECT student_id, subject, year, score FROM typed WHERE subject = 'Modern Art' AND y >= 2007
"""

SCORE_SQUARE_ROOTS_SQL = _TYPED_SQL + """
SELECT v AS score, sqrt(v::DOUBLE) AS root FROM typed WHERE v IS NOT NULL
"""

SCORE_TOTALS_SQL = _TYPED_SQL + """
SELECT count(v) AS scored, CAST(sum(v) AS BIGINT) AS total FROM typed
"""

EXAM_SCORES_QUARANTINE_SQL = _TYPED_SQL + """
SELECT student_id, subject, year, score FROM typed WHERE NOT readable
"""

EXAM_SCORES_TYPED_SQL = _TYPED_SQL + """
SELECT student_id, subject, y AS year, v AS score FROM typed WHERE readable
"""
