"""Review text: split lines into segments, cleanse them and report counts.

A line holds segments separated by ``<br /><br />``.  Splitting follows the
classic string-split rule (trailing empty pieces dropped, an empty line one
empty piece), and each piece is trimmed of U+0000..U+0020.  All counts of the
report come from one pass with conditional aggregates; no step sorts the
corpus or brings it to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.text import explode_segments, letters_only, mask_symbols
from fathom.sources.tables import read_table

#: Default search term of the term counts.
TERM = "movie"

# Cleansed text made only of characters from 'A' (U+0041) to 'z' (U+007A).
_LETTER_RANGE_ONLY = r"^[A-z]*$"


def review_segments(lines: DataFrame) -> DataFrame:
    """One row per trimmed segment: line_id, pos, segment."""
    return explode_segments(lines, "line_id", "value")


def review_cleanse(lines: DataFrame) -> DataFrame:
    """Each segment reduced to its ASCII letters: line_id, pos, cleansed."""
    return review_segments(lines).select("line_id", "pos", letters_only("segment").alias("cleansed"))


def review_count(lines: DataFrame) -> DataFrame:
    return review_segments(lines).agg(F.count(F.lit(1)).alias("n"))


def review_digit_free(lines: DataFrame) -> DataFrame:
    """Cleansed segments made only of characters in 'A'..'z' (every one, since
    cleansing keeps letters only)."""
    return review_cleanse(lines).agg(F.count_if(F.col("cleansed").rlike(_LETTER_RANGE_ONLY)).alias("n"))


def review_digit_free_raw(lines: DataFrame) -> DataFrame:
    """Trimmed segments without an ASCII digit."""
    return review_segments(lines).agg(F.count_if(~F.col("segment").rlike("[0-9]")).alias("n"))


def review_term_count(lines: DataFrame, term: str = TERM) -> DataFrame:
    """Segments whose cleansed letters spell exactly ``term``."""
    return review_cleanse(lines).agg(F.count_if(F.col("cleansed") == F.lit(term)).alias("n"))


def _word_pattern(term: str) -> str:
    return r"(?<![a-zA-Z])\Q" + term + r"\E(?![a-zA-Z])"


def review_term_count_words(lines: DataFrame, term: str = TERM) -> DataFrame:
    """Occurrences of ``term`` as a whole word (maximal run of ASCII letters)."""
    hits = F.regexp_count(F.col("segment"), F.lit(_word_pattern(term)))
    return review_segments(lines).agg(F.coalesce(F.sum(hits), F.lit(0)).cast("long").alias("n"))


def review_by_length(lines: DataFrame) -> DataFrame:
    """Non-empty cleansed segments with their lengths, longest first.

    Line and position break ties: the order is deterministic, and the range
    partitioner of the sort can split a length shared by many segments across
    tasks instead of sending them all to one.
    """
    cleansed = review_cleanse(lines).where(F.col("cleansed") != "")
    return (cleansed.select("line_id", "pos", F.length("cleansed").cast("long").alias("length"),
                            "cleansed")
            .orderBy(F.col("length").desc(), "line_id", "pos"))


def review_longest_segment(lines: DataFrame) -> DataFrame:
    """The single longest non-empty cleansed segment (earliest line and
    position on ties), as one row."""
    cleansed = review_cleanse(lines).where(F.col("cleansed") != "")
    with_len = cleansed.select("line_id", "pos", F.length("cleansed").cast("long").alias("length"),
                               "cleansed")
    return with_len.orderBy(F.col("length").desc(), "line_id", "pos").limit(1)


def review_length_range(lines: DataFrame) -> DataFrame:
    """Longest and shortest non-empty cleansed length (NULL when none)."""
    length = F.when(F.col("cleansed") != "", F.length("cleansed").cast("long"))
    return review_cleanse(lines).agg(F.max(length).alias("max_length"),
                                     F.min(length).alias("min_length"))


def review_mask_symbols(lines: DataFrame) -> DataFrame:
    """Segments with each run of masked symbols replaced by ``_``."""
    return review_segments(lines).select("line_id", "pos", mask_symbols("segment").alias("masked"))


def review_report(lines: DataFrame, term: str = TERM) -> DataFrame:
    """Segment, digit-free and term counts with length extremes, in one pass."""
    seg = review_cleanse(lines)
    c = F.col("cleansed")
    length = F.when(c != "", F.length(c).cast("long"))
    return seg.agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(c.rlike(_LETTER_RANGE_ONLY)).alias("digit_free"),
        F.count_if(c == F.lit(term)).alias("term_hits"),
        F.max(length).alias("max_length"),
        F.min(length).alias("min_length"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_lines")


def review_segments_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_segments(_lines(spark, folder))


def review_cleanse_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_cleanse(_lines(spark, folder))


def review_count_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_count(_lines(spark, folder))


def review_digit_free_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_digit_free(_lines(spark, folder))


def review_digit_free_raw_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_digit_free_raw(_lines(spark, folder))


def review_term_count_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_term_count(_lines(spark, folder))


def review_term_count_words_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_term_count_words(_lines(spark, folder))


def review_by_length_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_by_length(_lines(spark, folder))


def review_longest_segment_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_longest_segment(_lines(spark, folder))


def review_length_range_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_length_range(_lines(spark, folder))


def review_mask_symbols_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_mask_symbols(_lines(spark, folder))


def review_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return review_report(_lines(spark, folder))


# Reference SQL (DuckDB) stating what the queries above return.

_SEGMENTS_SQL = r"""
WITH s AS (SELECT line_id, value, string_split(value, '<br /><br />') AS arr FROM review_lines),
k AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              ELSE arr[1:coalesce(list_max(list_transform(generate_series(1, len(arr)),
                                                          lambda i: CASE WHEN arr[i] <> '' THEN i END)), 0)]
         END AS pieces
  FROM s),
segs AS (
  SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos,
         regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS segment
  FROM (SELECT line_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos FROM k)),
cl AS (SELECT line_id, pos, segment, regexp_replace(segment, '[^a-zA-Z]', '', 'g') AS cleansed FROM segs)
"""

REVIEW_SEGMENTS_SQL = _SEGMENTS_SQL + "SELECT line_id, pos, segment FROM segs"

REVIEW_CLEANSE_SQL = _SEGMENTS_SQL + "SELECT line_id, pos, cleansed FROM cl"

REVIEW_COUNT_SQL = _SEGMENTS_SQL + "SELECT count(*) AS n FROM segs"

REVIEW_DIGIT_FREE_SQL = _SEGMENTS_SQL + """
SELECT count(*) FILTER (WHERE regexp_full_match(cleansed, '[A-z]*')) AS n FROM cl
"""

REVIEW_DIGIT_FREE_RAW_SQL = _SEGMENTS_SQL + """
SELECT count(*) FILTER (WHERE NOT regexp_matches(segment, '[0-9]')) AS n FROM segs
"""

REVIEW_TERM_COUNT_SQL = _SEGMENTS_SQL + """
SELECT count(*) FILTER (WHERE cleansed = 'movie') AS n FROM cl
"""

REVIEW_TERM_COUNT_WORDS_SQL = _SEGMENTS_SQL + """
SELECT CAST(coalesce(sum(len(list_filter(regexp_extract_all(segment, '[a-zA-Z]+'),
                                         lambda w: w = 'movie'))), 0) AS BIGINT) AS n
FROM segs
"""

REVIEW_BY_LENGTH_SQL = _SEGMENTS_SQL + """
SELECT line_id, pos, CAST(length(cleansed) AS BIGINT) AS length, cleansed FROM cl
WHERE cleansed <> '' ORDER BY length DESC
"""

REVIEW_LONGEST_SEGMENT_SQL = _SEGMENTS_SQL + """
SELECT line_id, pos, CAST(length(cleansed) AS BIGINT) AS length, cleansed FROM cl
WHERE cleansed <> '' ORDER BY length DESC, line_id, pos LIMIT 1
"""

REVIEW_LENGTH_RANGE_SQL = _SEGMENTS_SQL + """
SELECT CAST(max(length(cleansed)) FILTER (WHERE cleansed <> '') AS BIGINT) AS max_length,
       CAST(min(length(cleansed)) FILTER (WHERE cleansed <> '') AS BIGINT) AS min_length
FROM cl
"""

REVIEW_MASK_SYMBOLS_SQL = _SEGMENTS_SQL + """
SELECT line_id, pos, regexp_replace(segment, '[$&+,:;=?@#|''<>*()%!.-^]+', '_', 'g') AS masked FROM segs
"""

REVIEW_REPORT_SQL = _SEGMENTS_SQL + """
SELECT count(*) AS segments,
       count(*) FILTER (WHERE regexp_full_match(cleansed, '[A-z]*')) AS digit_free,
       count(*) FILTER (WHERE cleansed = 'movie') AS term_hits,
       CAST(max(length(cleansed)) FILTER (WHERE cleansed <> '') AS BIGINT) AS max_length,
       CAST(min(length(cleansed)) FILTER (WHERE cleansed <> '') AS BIGINT) AS min_length
FROM cl
"""
