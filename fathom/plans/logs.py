"""Log reports: level counts from raw lines, and level by month summaries of
structured records.

Levels are used as delivered – untrimmed and case-sensitive – so ``'WARN'``,
``'WARN '`` and ``'warn'`` are three levels.  A record's time is read only
when written exactly ``yyyy-MM-dd HH:mm:ss``; other text gives a NULL month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.dates import MONTHS, month_name, month_number_text
from fathom.functions.parse import strict_datetime
from fathom.sources.tables import read_table

#: Levels that count as errors, ignoring case and surrounding spaces.
ERROR_LEVELS = ("ERROR", "FATAL")
#: Days before a day that show what is usual, and the spreads above it that are a spike.
USUAL_DAYS, SPIKE_SPREADS = 28, 3


def line_level(value: str = "value"):
    """Text before the first ':' (the whole line when it has none)."""
    return F.substring_index(F.col(value), ":", 1)


def log_level_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(line_level().alias("level")).agg(F.count(F.lit(1)).alias("n"))


def log_split_fields(lines: DataFrame) -> DataFrame:
    """Level (before the first ':') and date text (up to the second ':')."""
    v = F.col("value")
    return (lines.where(F.instr(v, ":") > 0)
            .select("line_id", F.split_part(v, F.lit(":"), F.lit(1)).alias("level"),
                    F.split_part(v, F.lit(":"), F.lit(2)).alias("date_text")))


def log_line_tokens(lines: DataFrame, min_chars: int = 2, separator: str = " ") -> DataFrame:
    """Tokens of at least ``min_chars`` characters between ``separator`` texts,
    with their 0-based position among all pieces of the line."""
    pieces = F.split(F.col("value"), "\\Q" + separator + "\\E", -1)
    return (lines.select("line_id", F.posexplode(pieces).alias("pos", "token"))
            .where(F.length("token") >= min_chars)
            .select("line_id", F.col("pos").cast("int").alias("pos"), "token"))


def with_month(records: DataFrame) -> DataFrame:
    """Records with ``month`` (English name) and ``month_num`` (text)."""
    t = strict_datetime("logged_at")
    return records.select("level", month_name(t).alias("month"), month_number_text(t).alias("month_num"))


def _month_counts(records: DataFrame) -> DataFrame:
    return (with_month(records).groupBy("level", "month", "month_num")
            .agg(F.count(F.lit(1)).alias("n")))


def log_month_counts(records: DataFrame) -> DataFrame:
    """Counts per level and month, ordered by level then month number as text."""
    return _month_counts(records).orderBy(F.col("level").asc_nulls_first(),
                                          F.col("month_num").asc_nulls_first())


def log_month_counts_calendar(records: DataFrame) -> DataFrame:
    """Counts per level and month, ordered by level then calendar month."""
    return _month_counts(records).orderBy(F.col("level").asc_nulls_first(),
                                          F.col("month_num").cast("int").asc_nulls_first())


def log_level_month_pairs(records: DataFrame) -> DataFrame:
    return with_month(records).distinct()


def log_error_spikes(records: DataFrame, usual_days: int = USUAL_DAYS, spreads: int = SPIKE_SPREADS) -> DataFrame:
    """Days with errors, against the mean and standard deviation of the days before.

    Days without records count as days without errors.  Until the log has run for
    ``usual_days``, nothing is usual and no day is a spike.  Spikes are told with
    whole numbers, so a day exactly at the bound is none.  Only one row per day
    enters the windows.
    """
    is_error = F.upper(F.trim("level")).isin(*ERROR_LEVELS)
    days = records.groupBy(F.to_date(strict_datetime("logged_at")).alias("day")).agg(
        F.count_if(is_error).alias("errors")).where("day IS NOT NULL")
    before = Window.orderBy(F.unix_date("day")).rangeBetween(-usual_days, -1)
    n, zero = F.col("errors").cast("decimal(18,0)"), F.lit(0).cast("decimal(38,0)")
    known = F.datediff("day", F.min("day").over(Window.partitionBy())) >= usual_days
    rows = days.select("day", "errors", known.alias("known"), F.coalesce(F.sum(n).over(before), zero).alias("total"),
                       F.coalesce(F.sum(n * n).over(before), zero).alias("squares")).where("errors > 0")
    above = usual_days * n - F.col("total")
    variance = usual_days * F.col("squares") - F.col("total") * F.col("total")
    return rows.select(
        "day", "errors", F.when(F.col("known"), F.col("total").cast("double") / usual_days).alias("usual"),
        F.when(F.col("known"), F.sqrt(variance.cast("double")) / usual_days).alias("spread"),
        (F.col("known") & (above > 0) & (above * above > spreads * spreads * variance)).alias("is_spike"))


def log_level_month_pivot(records: DataFrame) -> DataFrame:
    """Level by month counts with twelve month columns, empty cells 0.

    Written as twelve conditional counts in one aggregate: the same result as
    ``pivot`` with listed values, with one shuffle instead of two.
    """
    num = F.col("month_num")
    cells = [F.count_if(num == F.lit(str(i + 1))).alias(m) for i, m in enumerate(MONTHS)]
    return with_month(records).groupBy("level").agg(*cells)


def log_level_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    return log_level_counts(read_table(spark, folder, "log_lines"))


def log_split_fields_from(spark: SparkSession, folder: str) -> DataFrame:
    return log_split_fields(read_table(spark, folder, "log_lines"))


def log_line_tokens_from(spark: SparkSession, folder: str) -> DataFrame:
    return log_line_tokens(read_table(spark, folder, "log_lines"))


def log_month_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    return log_month_counts(read_table(spark, folder, "log_records"))


def log_month_counts_calendar_from(spark: SparkSession, folder: str) -> DataFrame:
    return log_month_counts_calendar(read_table(spark, folder, "log_records"))


def log_error_spikes_from(spark: SparkSession, folder: str) -> DataFrame:
    return log_error_spikes(read_table(spark, folder, "log_records"))


def log_level_month_pairs_from(spark: SparkSession, folder: str) -> DataFrame:
    return log_level_month_pairs(read_table(spark, folder, "log_records"))


def log_level_month_pivot_from(spark: SparkSession, folder: str) -> DataFrame:
    return log_level_month_pivot(read_table(spark, folder, "log_records"))


# Reference SQL (DuckDB) stating what the queries above return.

_TIMES_SQL = r"""
WITH t AS (
  SELECT level, CASE WHEN regexp_full_match(logged_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d')
                     THEN try_strptime(logged_at, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM log_records),
"""

_MONTHS_SQL = _TIMES_SQL + """
m AS (SELECT level, strftime(ts, '%B') AS month, CAST(month(ts) AS VARCHAR) AS month_num FROM t)
"""

LOG_ERROR_SPIKES_SQL = _TIMES_SQL + """
days AS (SELECT ts::DATE AS day, count(*) FILTER (upper(trim(level)) IN ('ERROR', 'FATAL')) AS errors
  FROM t WHERE ts IS NOT NULL GROUP BY 1),
calendar AS (SELECT unnest(generate_series((SELECT min(day) FROM days), (SELECT max(day) FROM days), INTERVAL 1 DAY))::DATE AS day),
measured AS (SELECT day, coalesce(errors, 0) AS errors, avg(coalesce(errors, 0)) OVER w AS usual,
    stddev_pop(coalesce(errors, 0)) OVER w AS spread, day - min(day) OVER () >= 28 AS known
  FROM calendar LEFT JOIN days USING (day) WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, errors, CASE WHEN known THEN usual END AS usual, CASE WHEN known THEN spread END AS spread,
  known AND errors > usual + 3 * spread AS is_spike
FROM measured WHERE errors > 0
"""

LOG_LEVEL_COUNTS_SQL = """
SELECT split_part(value, ':', 1) AS level, count(*) AS n FROM log_lines GROUP BY 1
"""

LOG_SPLIT_FIELDS_SQL = """
SELECT line_id, split_part(value, ':', 1) AS level, split_part(value, ':', 2) AS date_text
FROM log_lines WHERE contains(value, ':')
"""

LOG_LINE_TOKENS_SQL = """
SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
  SELECT line_id, unnest(string_split(value, ' ')) AS token,
         generate_subscripts(string_split(value, ' '), 1) AS pos
  FROM log_lines)
WHERE length(token) >= 2
"""

LOG_MONTH_COUNTS_SQL = _MONTHS_SQL + """
SELECT level, month, month_num, count(*) AS n FROM m GROUP BY level, month, month_num
ORDER BY level NULLS FIRST, month_num NULLS FIRST
"""

LOG_MONTH_COUNTS_CALENDAR_SQL = _MONTHS_SQL + """
SELECT level, month, month_num, count(*) AS n FROM m GROUP BY level, month, month_num
ORDER BY level NULLS FIRST, CAST(month_num AS INTEGER) NULLS FIRST
"""

LOG_LEVEL_MONTH_PAIRS_SQL = _MONTHS_SQL + """
SELECT DISTINCT level, month, month_num FROM m
"""

LOG_LEVEL_MONTH_PIVOT_SQL = _MONTHS_SQL + "SELECT level, " + ", ".join(
    f"count(*) FILTER (WHERE month_num = '{i + 1}') AS \"{name}\"" for i, name in enumerate(MONTHS)
) + " FROM m GROUP BY level"
