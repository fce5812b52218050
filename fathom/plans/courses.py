"""Course engagement: how much of each course every learner watched.

The core is :func:`course_progress`.  Its plan, chosen for a view log far
larger than the chapter map and with hot keys (one welcome chapter, a few very
busy learners):

1. distinct (user, chapter) pairs – a hash aggregate with map-side partial
   aggregation, so resends and re-watches of a hot pair collapse before the
   shuffle;
2. a broadcast join with the chapter map (size-checked; the map does not grow
   with the view log), so no view row is shuffled by chapter;
3. an aggregate per (user, course), again with partial aggregation;
4. a broadcast join with course sizes and a banded score.

Course-level reports aggregate the progress rows once more; that shuffle
carries one partial row per course per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators.joins import broadcast_if_small, join_small
from fathom.sources.tables import read_table

#: Points for the share of a course watched: the first threshold the share
#: strictly exceeds gives its points; anything else earns the default.
SCORE_BANDS: tuple[tuple[float, int], ...] = ((0.9, 10), (0.5, 4), (0.25, 2))
DEFAULT_POINTS = 0
#: Points of a completed course (share above the top threshold).
COMPLETE_POINTS = SCORE_BANDS[0][1]


def score_bands(share, bands: Sequence[tuple[float, int]] = SCORE_BANDS,
                default: int = DEFAULT_POINTS):
    """Map a share to points by the first strict threshold it exceeds."""
    share = F.col(share) if isinstance(share, str) else share
    expr = None
    for threshold, points in bands:
        cond = share > F.lit(threshold)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("int")


def chapter_map(chapters: DataFrame) -> DataFrame:
    """(chapter_id, course_id, copies): how many map rows list each chapter."""
    return chapters.groupBy("chapter_id", "course_id").agg(F.count(F.lit(1)).alias("copies"))


def course_chapter_counts(chapters: DataFrame) -> DataFrame:
    """Chapters per course; a chapter listed twice counts twice."""
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("chapters"))


def chapter_user_pairs(views: DataFrame) -> DataFrame:
    """Every view as (chapter_id, user_id): the pair keyed by chapter, as the
    join with the chapter map needs it."""
    return views.select(F.col("chapter_id").alias("chapter_id"), F.col("user_id").alias("user_id"))


def course_views_distinct(views: DataFrame) -> DataFrame:
    """Distinct (user, chapter) pairs; viewing and arrival times play no part."""
    return views.select("user_id", "chapter_id").distinct()


def course_progress(views: DataFrame, chapters: DataFrame,
                    bands: Sequence[tuple[float, int]] = SCORE_BANDS,
                    default: int = DEFAULT_POINTS) -> DataFrame:
    """Per (user, course): chapters seen, course size, share watched and points."""
    pairs = course_views_distinct(views)
    mapped = join_small(pairs, chapter_map(chapters), "chapter_id")
    seen = mapped.groupBy("user_id", "course_id").agg(F.sum("copies").alias("seen"))
    sizes = course_chapter_counts(chapters).withColumnRenamed("chapters", "total")
    share = F.try_divide(F.col("seen").cast("double"), F.col("total").cast("double"))
    return (join_small(seen, sizes, "course_id")
            .select("user_id", "course_id", "seen", "total", share.alias("share"))
            .withColumn("points", score_bands("share", bands, default)))


def course_totals(progress: DataFrame) -> DataFrame:
    """Total points per course over all its learners."""
    return progress.groupBy("course_id").agg(F.sum("points").cast("long").alias("score"))


def course_scores(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Total points per viewed course that has a title; the title is kept as is."""
    totals = course_totals(course_progress(views, chapters))
    return (join_small(totals, titles.select("course_id", "title"), "course_id")
            .select("course_id", "title", "score"))


def course_leaderboard(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Viewed courses by descending score (course id breaks ties), titled or not.

    The window spans one row per course; the number of courses is bounded by
    the chapter map, not by the view log, so ordering them in one task is cheap.
    """
    totals = course_totals(course_progress(views, chapters))
    order = Window.orderBy(F.col("score").desc(), F.col("course_id").asc())
    return totals.select(F.row_number().over(order).cast("long").alias("position"),
                         "course_id", "score")


def course_completion_rate(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course: learners who started it, who completed it, and the share."""
    progress = course_progress(views, chapters)
    agg = progress.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("started"),
        F.count_if(F.col("points") == COMPLETE_POINTS).alias("completed"))
    rate = F.try_divide(F.col("completed").cast("double"), F.col("started").cast("double"))
    return agg.select("course_id", "started", "completed", rate.alias("completion_rate"))


def learner_points(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per learner: courses started, courses completed and total points."""
    progress = course_progress(views, chapters)
    return progress.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("courses"),
        F.count_if(F.col("points") == COMPLETE_POINTS).alias("completed"),
        F.sum("points").cast("long").alias("points"))


def course_scores_by_day(views: DataFrame, chapters: DataFrame,
                         bands: Sequence[tuple[float, int]] = SCORE_BANDS,
                         default: int = DEFAULT_POINTS) -> DataFrame:
    """Each course's total points as known at the end of each arrival day.

    A (learner, chapter) pair counts from the day its first view arrived
    (``received_at``, which is always set).  Per (learner, course) the chapters
    seen grow day by day, and the points change only on the days a share
    threshold is crossed; those changes are summed per course and day and
    accumulated over days.  One row per course and day on which its score
    changed (or the course got its first learner).  The last row of a course
    equals its total in :func:`course_totals`.

    The per-learner windows are partitioned by (learner, course) and hold at
    most the course's chapters; the running sum per course spans one row per
    day.
    """
    first_seen = (views.groupBy("user_id", "chapter_id")
                  .agg(F.to_date(F.min("received_at")).alias("day")))
    # Partitioning by (learner, course) serves both the daily aggregate and
    # the per-learner window; a key holds at most its course's chapters here,
    # since pairs are already distinct, so no partition can grow hot.
    mapped = (join_small(first_seen, chapter_map(chapters), "chapter_id")
              .repartition("user_id", "course_id"))
    daily = mapped.groupBy("user_id", "course_id", "day").agg(F.sum("copies").alias("new_seen"))
    sizes = course_chapter_counts(chapters).withColumnRenamed("chapters", "total")
    per_learner = Window.partitionBy("user_id", "course_id").orderBy("day")
    seen = (join_small(daily, sizes, "course_id")
            .withColumn("seen", F.sum("new_seen").over(
                per_learner.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    share = F.try_divide(F.col("seen").cast("double"), F.col("total").cast("double"))
    points = seen.withColumn("points", score_bands(share, bands, default))
    changes = (points.withColumn("before", F.lag("points").over(per_learner))
               .withColumn("change", F.col("points") - F.coalesce(F.col("before"), F.lit(0))))
    per_day = (changes.where((F.col("change") != 0) | F.col("before").isNull())
               .groupBy("course_id", "day").agg(F.sum("change").cast("long").alias("change")))
    running = Window.partitionBy("course_id").orderBy("day").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    return per_day.select("course_id", "day", F.sum("change").over(running).cast("long").alias("score"))


def _course_of_chapter(chapters: DataFrame) -> DataFrame:
    """One (chapter_id, course_id) row per chapter, copies collapsed."""
    return chapters.select("chapter_id", "course_id").distinct()


def course_daily_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course and calendar day: distinct views and distinct viewers.

    A view is a distinct (user, chapter, viewed_at) triple.  Three aggregates
    with partial aggregation each (triples, then per user and day, then per
    day) replace two distinct counts, which Spark would otherwise expand
    into doubled rows.
    """
    timed = views.where(F.col("viewed_at").isNotNull()).select("user_id", "chapter_id", "viewed_at")
    mapped = join_small(timed, _course_of_chapter(chapters), "chapter_id")
    triples = mapped.select("course_id", "user_id", "chapter_id", "viewed_at").distinct()
    per_user = (triples.withColumn("day", F.to_date("viewed_at"))
                .groupBy("course_id", "day", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("course_id", "day").agg(
        F.sum("n").cast("long").alias("views"), F.count(F.lit(1)).alias("viewers"))


def chapter_dropoff(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct viewers of every mapped chapter, with its place in the course."""
    chs = _course_of_chapter(chapters)
    in_course = Window.partitionBy("course_id").orderBy("chapter_id")
    placed = chs.withColumn("chapter_pos", F.row_number().over(in_course).cast("int"))
    known = views.select("user_id", "chapter_id").join(
        broadcast_if_small(chs.select("chapter_id")), "chapter_id", "left_semi")
    viewers = known.distinct().groupBy("chapter_id").agg(F.count(F.lit(1)).alias("viewers"))
    return (placed.join(viewers, "chapter_id", "left")
            .select("course_id", "chapter_id", "chapter_pos",
                    F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers")))


def views_unknown_chapters(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """View rows naming a chapter missing from the chapter map, unchanged."""
    known = chapters.select("chapter_id").distinct()
    return (views.join(broadcast_if_small(known), "chapter_id", "left_anti")
            .select("user_id", "chapter_id", "viewed_at", "received_at"))


def views_known_chapters(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """The complement of :func:`views_unknown_chapters`."""
    known = chapters.select("chapter_id").distinct()
    return (views.join(broadcast_if_small(known), "chapter_id", "left_semi")
            .select("user_id", "chapter_id", "viewed_at", "received_at"))


#: Each course's sketch has 2^14 registers: about 0.8% standard error.
SKETCH_BITS = 14


def course_distinct_viewers_approx(views: DataFrame, chapters: DataFrame,
                                   sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Distinct learners per course, estimated by one HyperLogLog sketch each.

    One pass over the views with bounded memory per course.  Sketches are built
    per task and merged, so a busy course makes no large group.
    """
    mapped = join_small(views.select("user_id", "chapter_id"), _course_of_chapter(chapters), "chapter_id")
    return mapped.groupBy("course_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).cast("double").alias("viewers"))


# Folder-level entry points: read the input tables of ``folder`` and run.

def course_chapter_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_chapter_counts(read_table(spark, folder, "chapters"))


def course_views_distinct_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_views_distinct(read_table(spark, folder, "views"))


def chapter_user_pairs_from(spark: SparkSession, folder: str) -> DataFrame:
    return chapter_user_pairs(read_table(spark, folder, "views"))


def course_totals_from(spark: SparkSession, folder: str) -> DataFrame:
    """Total points per viewed course, titled or not."""
    return course_totals(course_progress_from(spark, folder))


def course_progress_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_progress(read_table(spark, folder, "views"), read_table(spark, folder, "chapters"))


def course_scores_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_scores(read_table(spark, folder, "views"), read_table(spark, folder, "chapters"),
                         read_table(spark, folder, "course_titles"))


def course_leaderboard_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_leaderboard(read_table(spark, folder, "views"), read_table(spark, folder, "chapters"))


def course_completion_rate_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_completion_rate(read_table(spark, folder, "views"), read_table(spark, folder, "chapters"))


def learner_points_from(spark: SparkSession, folder: str) -> DataFrame:
    return learner_points(read_table(spark, folder, "views"), read_table(spark, folder, "chapters"))


def course_scores_by_day_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_scores_by_day(read_table(spark, folder, "views"), read_table(spark, folder, "chapters"))


def course_daily_views_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_daily_views(read_table(spark, folder, "views"), read_table(spark, folder, "chapters"))


def chapter_dropoff_from(spark: SparkSession, folder: str) -> DataFrame:
    return chapter_dropoff(read_table(spark, folder, "views"), read_table(spark, folder, "chapters"))


def views_unknown_chapters_from(spark: SparkSession, folder: str) -> DataFrame:
    return views_unknown_chapters(read_table(spark, folder, "views"), read_table(spark, folder, "chapters"))


def views_known_chapters_from(spark: SparkSession, folder: str) -> DataFrame:
    return views_known_chapters(read_table(spark, folder, "views"), read_table(spark, folder, "chapters"))


def course_distinct_viewers_approx_from(spark: SparkSession, folder: str) -> DataFrame:
    return course_distinct_viewers_approx(read_table(spark, folder, "views"),
                                          read_table(spark, folder, "chapters"))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# queries above return; tests compare each query with its statement.

_PROGRESS_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, chapter_id FROM views),
seen AS (
  SELECT p.user_id, c.course_id, count(*) AS seen
  FROM pairs p JOIN chapters c ON p.chapter_id = c.chapter_id
  GROUP BY p.user_id, c.course_id),
sizes AS (SELECT course_id, count(*) AS total FROM chapters GROUP BY course_id),
progress AS (
  SELECT s.user_id, s.course_id, s.seen, z.total, s.seen::DOUBLE / z.total AS share,
         CAST(CASE WHEN s.seen::DOUBLE / z.total > 0.9 THEN 10
                   WHEN s.seen::DOUBLE / z.total > 0.5 THEN 4
                   WHEN s.seen::DOUBLE / z.total > 0.25 THEN 2
                   ELSE 0 END AS INTEGER) AS points
  FROM seen s JOIN sizes z ON s.course_id = z.course_id)
"""

COURSE_CHAPTER_COUNTS_SQL = """
SELECT course_id, count(*) AS chapters FROM chapters GROUP BY course_id
"""

COURSE_VIEWS_DISTINCT_SQL = """
SELECT DISTINCT user_id, chapter_id FROM views
"""

CHAPTER_USER_PAIRS_SQL = """
SELECT chapter_id, user_id FROM views
"""

COURSE_TOTALS_SQL = _PROGRESS_SQL + """
SELECT course_id, CAST(sum(points) AS BIGINT) AS score FROM progress GROUP BY course_id
"""

COURSE_PROGRESS_SQL = _PROGRESS_SQL + """
SELECT user_id, course_id, seen, total, share, points FROM progress
"""

COURSE_SCORES_SQL = _PROGRESS_SQL + """
SELECT p.course_id, t.title, CAST(sum(p.points) AS BIGINT) AS score
FROM progress p JOIN course_titles t ON p.course_id = t.course_id
GROUP BY p.course_id, t.title
"""

COURSE_LEADERBOARD_SQL = _PROGRESS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, course_id) AS BIGINT) AS position,
       course_id, score
FROM (SELECT course_id, CAST(sum(points) AS BIGINT) AS score FROM progress GROUP BY course_id)
"""

COURSE_COMPLETION_RATE_SQL = _PROGRESS_SQL + """
SELECT course_id, count(*) AS started,
       count(*) FILTER (WHERE points = 10) AS completed,
       (count(*) FILTER (WHERE points = 10))::DOUBLE / count(*) AS completion_rate
FROM progress GROUP BY course_id
"""

LEARNER_POINTS_SQL = _PROGRESS_SQL + """
SELECT user_id, count(*) AS courses, count(*) FILTER (WHERE points = 10) AS completed,
       CAST(sum(points) AS BIGINT) AS points
FROM progress GROUP BY user_id
"""

COURSE_SCORES_BY_DAY_SQL = """
WITH first_seen AS (
  SELECT user_id, chapter_id, CAST(min(received_at) AS DATE) AS day FROM views GROUP BY 1, 2),
daily AS (
  SELECT f.user_id, c.course_id, f.day, count(*) AS new_seen
  FROM first_seen f JOIN chapters c ON f.chapter_id = c.chapter_id GROUP BY 1, 2, 3),
sizes AS (SELECT course_id, count(*) AS total FROM chapters GROUP BY course_id),
pts AS (
  SELECT d.user_id, d.course_id, d.day,
         CASE WHEN s.seen::DOUBLE / z.total > 0.9 THEN 10 WHEN s.seen::DOUBLE / z.total > 0.5 THEN 4
              WHEN s.seen::DOUBLE / z.total > 0.25 THEN 2 ELSE 0 END AS points
  FROM daily d
  JOIN (SELECT user_id, course_id, day, sum(new_seen) OVER (PARTITION BY user_id, course_id ORDER BY day) AS seen
        FROM daily) s ON d.user_id = s.user_id AND d.course_id = s.course_id AND d.day = s.day
  JOIN sizes z ON d.course_id = z.course_id),
changes AS (
  SELECT course_id, day, points - coalesce(lag(points) OVER (PARTITION BY user_id, course_id ORDER BY day), 0) AS change,
         lag(points) OVER (PARTITION BY user_id, course_id ORDER BY day) IS NULL AS first_day
  FROM pts),
per_day AS (
  SELECT course_id, day, sum(change) AS change FROM changes WHERE change <> 0 OR first_day GROUP BY 1, 2)
SELECT course_id, day, CAST(sum(change) OVER (PARTITION BY course_id ORDER BY day) AS BIGINT) AS score
FROM per_day
"""

COURSE_DAILY_VIEWS_SQL = """
WITH m AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
t AS (
  SELECT DISTINCT m.course_id, v.user_id, v.chapter_id, v.viewed_at
  FROM views v JOIN m ON v.chapter_id = m.chapter_id
  WHERE v.viewed_at IS NOT NULL)
SELECT course_id, CAST(viewed_at AS DATE) AS day, count(*) AS views,
       count(DISTINCT user_id) AS viewers
FROM t GROUP BY course_id, CAST(viewed_at AS DATE)
"""

CHAPTER_DROPOFF_SQL = """
WITH chs AS (SELECT DISTINCT chapter_id, course_id FROM chapters),
v AS (SELECT chapter_id, count(DISTINCT user_id) AS viewers FROM views GROUP BY chapter_id)
SELECT c.course_id, c.chapter_id,
       CAST(row_number() OVER (PARTITION BY c.course_id ORDER BY c.chapter_id) AS INTEGER) AS chapter_pos,
       COALESCE(v.viewers, 0) AS viewers
FROM chs c LEFT JOIN v ON c.chapter_id = v.chapter_id
"""

VIEWS_UNKNOWN_CHAPTERS_SQL = """
SELECT user_id, chapter_id, viewed_at, received_at FROM views v
WHERE NOT EXISTS (SELECT 1 FROM chapters c WHERE c.chapter_id = v.chapter_id)
"""

VIEWS_KNOWN_CHAPTERS_SQL = """
SELECT user_id, chapter_id, viewed_at, received_at FROM views v
WHERE EXISTS (SELECT 1 FROM chapters c WHERE c.chapter_id = v.chapter_id)
"""
