"""Keyword statistics of course subtitles.

Words: keep ASCII letters and white space, lower-case, cut at single spaces,
drop pieces without a letter.  Stop words are matched exactly as delivered
(untrimmed, case-sensitive) through a broadcast anti-join, so a frequent word
is never shuffled to one task before it is filtered; counting runs with
map-side partial aggregation, which absorbs very frequent words.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.text import explode_keywords, keyword_text, trim_control
from fathom.operators.joins import broadcast_if_small, join_small
from fathom.operators.relational import materialize
from fathom.sources.tables import read_table

TOP_K = 10
#: Allowed count error of the approximate top words, as a share of all words.
APPROX_ERROR = 0.001


def subtitle_words(subtitles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return explode_keywords(subtitles, "value", keep)


def subtitle_normalized(subtitles: DataFrame) -> DataFrame:
    """Each subtitle line reduced to ASCII letters and white space, lower-cased."""
    return subtitles.select("course_id", "line_no", keyword_text("value").alias("text"))


def subtitle_nonblank(subtitles: DataFrame) -> DataFrame:
    """Normalized lines that are not blank once trimmed."""
    return subtitle_normalized(subtitles).where(trim_control("text") != "")


def without_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    stop = broadcast_if_small(stop_words.select("word").distinct())
    return words.join(stop, "word", "left_anti")


def keyword_counts(subtitles: DataFrame, stop_words: DataFrame) -> DataFrame:
    words = without_stop_words(subtitle_words(subtitles), stop_words)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_keywords(subtitles: DataFrame, stop_words: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent words outside the stop list (ties by word)."""
    return (keyword_counts(subtitles, stop_words)
            .orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
            .select("n", "word"))


def keyword_counts_by_course(subtitles: DataFrame, stop_words: DataFrame) -> DataFrame:
    words = without_stop_words(subtitle_words(subtitles, ("course_id",)), stop_words)
    return words.groupBy("course_id", "word").agg(F.count(F.lit(1)).alias("n"))


def course_topic_words(subtitles: DataFrame, stop_words: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` words that set each course apart from the others.

    A word scores its count in the course times ``ln(courses / courses with the
    word)``, so a word of every course is never listed.  Equal scores are ordered
    by word.  Courses without words outside the stop list have no rows.
    """
    counts = materialize(keyword_counts_by_course(subtitles, stop_words))
    courses = counts.select(F.count_distinct("course_id").alias("c")).scalar()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("courses"))
    scored = join_small(counts, spread, "word").withColumn(
        "score", F.round(F.col("n") * F.log(courses / F.col("courses")), 6)).where("score > 0")
    best = Window.partitionBy("course_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "course_id", "position", "word", "n", "score")


def derive_stopwords(subtitles: DataFrame) -> DataFrame:
    """Words that occur in the subtitles of every course.

    The number of courses counts every course with subtitle lines, also those
    whose lines yield no words; it enters the plan as a scalar subquery.
    """
    courses = subtitles.select(F.count_distinct("course_id").alias("c")).scalar()
    per_word = (subtitle_words(subtitles, ("course_id",)).distinct()
                .groupBy("word").agg(F.count(F.lit(1)).alias("courses")))
    return per_word.where(F.col("courses") == courses).select("word")


def stopword_hits(subtitles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """How often each distinct stop-list entry occurs among the words."""
    stop = broadcast_if_small(stop_words.select("word").distinct())
    hits = subtitle_words(subtitles).join(stop, "word", "left_semi")
    return hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_keywords_approx(subtitles: DataFrame, stop_words: DataFrame, k: int = TOP_K,
                        error: float = APPROX_ERROR) -> DataFrame:
    """Approximate top ``k`` words; counts within ``error`` of all words.

    Each task keeps a bounded number of counters, and only those are shuffled.
    With 3.5 / ``error`` of them a count is that close; twice as many also
    keep the order of two words that close.
    """
    words = without_stop_words(subtitle_words(subtitles), stop_words)
    top = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(max(k, math.ceil(7 / error))))
    return words.agg(top.alias("top")).select(F.inline("top")).toDF("word", "n")


def subtitle_normalized_from(spark: SparkSession, folder: str) -> DataFrame:
    return subtitle_normalized(read_table(spark, folder, "subtitles"))


def subtitle_nonblank_from(spark: SparkSession, folder: str) -> DataFrame:
    return subtitle_nonblank(read_table(spark, folder, "subtitles"))


def top_keywords_from(spark: SparkSession, folder: str) -> DataFrame:
    return top_keywords(read_table(spark, folder, "subtitles"), read_table(spark, folder, "stop_words"))


def keyword_counts_by_course_from(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_counts_by_course(read_table(spark, folder, "subtitles"),
                                    read_table(spark, folder, "stop_words"))


def course_topic_words_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_topic_words(read_table(spark, folder, "subtitles"), read_table(spark, folder, "stop_words"))


def derive_stopwords_from(spark: SparkSession, folder: str) -> DataFrame:
    return derive_stopwords(read_table(spark, folder, "subtitles"))


def stopword_hits_from(spark: SparkSession, folder: str) -> DataFrame:
    return stopword_hits(read_table(spark, folder, "subtitles"), read_table(spark, folder, "stop_words"))


def top_keywords_approx_from(spark: SparkSession, folder: str) -> DataFrame:
    return top_keywords_approx(read_table(spark, folder, "subtitles"),
                               read_table(spark, folder, "stop_words"))


# Reference SQL (DuckDB) stating what the queries above return.

_WORDS_SQL = r"""
WITH words AS (
  SELECT course_id, w AS word FROM (
    SELECT course_id,
           unnest(string_split(lower(regexp_replace(value, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')), ' ')) AS w
    FROM subtitles)
  WHERE regexp_matches(w, '[a-z]')),
kept AS (SELECT * FROM words WHERE word NOT IN (SELECT word FROM stop_words))
"""

SUBTITLE_NORMALIZED_SQL = r"""
SELECT course_id, line_no, lower(regexp_replace(value, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')) AS text
FROM subtitles
"""

SUBTITLE_NONBLANK_SQL = "SELECT * FROM (" + SUBTITLE_NORMALIZED_SQL + r""")
WHERE regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
"""

TOP_KEYWORDS_SQL = _WORDS_SQL + """
SELECT count(*) AS n, word FROM kept GROUP BY word ORDER BY n DESC, word LIMIT 10
"""

KEYWORD_COUNTS_BY_COURSE_SQL = _WORDS_SQL + """
SELECT course_id, word, count(*) AS n FROM kept GROUP BY course_id, word
"""

COURSE_TOPIC_WORDS_SQL = _WORDS_SQL + """,
counts AS (SELECT course_id, word, count(*) AS n FROM kept GROUP BY course_id, word),
scored AS (SELECT course_id, word, n,
    round(n * ln((SELECT count(DISTINCT course_id) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score FROM counts)
SELECT course_id, (row_number() OVER (PARTITION BY course_id ORDER BY score DESC, word))::INTEGER AS position, word, n, score
FROM scored WHERE score > 0 QUALIFY position <= 10
"""

DERIVE_STOPWORDS_SQL = _WORDS_SQL + """
SELECT word FROM (SELECT DISTINCT course_id, word FROM words) GROUP BY word
HAVING count(*) = (SELECT count(DISTINCT course_id) FROM subtitles)
"""

STOPWORD_HITS_SQL = _WORDS_SQL + """
SELECT s.word, count(*) AS n
FROM (SELECT DISTINCT word FROM stop_words) s JOIN words w ON w.word = s.word
GROUP BY s.word
"""
