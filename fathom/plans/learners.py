"""Learners over time: learning sessions and monthly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.sources.tables import read_table

#: Minutes without a view after which a new session starts.
SESSION_GAP_MINUTES = 30


def learner_sessions(views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions per learner, split where more than the gap passes without a view.

    Days are split on their own first, so that a learner with very many views is
    spread over tasks.  Most sessions are complete then.  Only a learner's days with
    views so close to midnight that another day may go on with them move again: their
    parts, a bounded number for each day, are put together across midnight.
    Repeated views count once; views without a time are left out.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTE")
    day = Window.partitionBy("user_id", "day").orderBy("viewed_at", "chapter_id")
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = views.select("user_id", "chapter_id", "viewed_at", F.to_date("viewed_at").alias("day")).where("viewed_at IS NOT NULL AND day IS NOT NULL")
    marked = seen.select(
        "*", F.coalesce(F.col("viewed_at") > F.lag("viewed_at").over(day) + gap, F.lit(True)).cast("int").alias("starts"),
        (F.lag("viewed_at").over(day).eqNullSafe(F.col("viewed_at"))
         & F.lag("chapter_id").over(day).eqNullSafe(F.col("chapter_id"))).alias("repeated"),
        ((F.to_date(F.min("viewed_at").over(whole_day) - gap) < F.col("day"))
         | (F.to_date(F.max("viewed_at").over(whole_day) + gap) > F.col("day"))).alias("near_midnight"))

    def parts(rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.sum("starts").over(day)).groupBy("user_id", "day", "part").agg(
            F.min("viewed_at").alias("started_at"), F.max("viewed_at").alias("ended_at"),
            F.count_if(~F.col("repeated")).alias("views"), F.collect_set("chapter_id").alias("chapters")).drop("day", "part")

    learner = Window.partitionBy("user_id").orderBy("started_at")
    starts = F.coalesce(F.col("started_at") > F.lag("ended_at").over(learner) + gap, F.lit(True)).cast("int")
    across = (parts(marked.where("near_midnight")).withColumn("starts", starts).withColumn("session", F.sum("starts").over(learner))
              .groupBy("user_id", "session").agg(
                  F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("views").alias("views"),
                  F.array_distinct(F.flatten(F.collect_list("chapters"))).alias("chapters"))
              .drop("session"))
    return parts(marked.where("NOT near_midnight")).unionByName(across).withColumn("chapters", F.size("chapters").cast("long"))


def learner_retention(views: DataFrame) -> DataFrame:
    """For learners who began in a month: how many watch in each later month.

    Views shrink to one row per learner and month before anything else.
    """
    months = views.where("viewed_at IS NOT NULL").select(
        "user_id", F.trunc("viewed_at", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    active = months.withColumn("cohort_month", cohort).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    learners = F.first("active").over(Window.partitionBy("cohort_month").orderBy("month"))
    return active.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_no"),
        learners.alias("learners"), "active", (F.col("active") / learners).alias("retention"))


def learner_sessions_from(spark: SparkSession, folder: str) -> DataFrame:
    return learner_sessions(read_table(spark, folder, "views"))


def learner_retention_from(spark: SparkSession, folder: str) -> DataFrame:
    return learner_retention(read_table(spark, folder, "views"))


# Reference SQL (DuckDB) stating what the queries above return.

LEARNER_SESSIONS_SQL = """
WITH seen AS (SELECT DISTINCT user_id, chapter_id, viewed_at FROM views WHERE viewed_at IS NOT NULL),
marked AS (SELECT *, CASE WHEN viewed_at <= lag(viewed_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM seen WINDOW w AS (PARTITION BY user_id ORDER BY viewed_at)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY viewed_at) AS session FROM marked)
SELECT user_id, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS views,
  count(DISTINCT chapter_id) AS chapters
FROM numbered GROUP BY user_id, session"""

LEARNER_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT user_id, date_trunc('month', viewed_at)::DATE AS month FROM views WHERE viewed_at IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS learners FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS month_no, any_value(learners) AS learners,
  count(*) AS active, count(*) / any_value(learners) AS retention
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month"""
