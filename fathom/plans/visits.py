"""Visit counts joined to learner names (inner, left and right forms).

A user's visit count is the number of view rows with that user id.  The
count is aggregated first (partial aggregation absorbs busy users), so the
join afterwards shuffles one row per user, never the raw view log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.sources.tables import read_table


def visit_counts(views: DataFrame) -> DataFrame:
    """(user_id, visit_count) over every view row, resends included."""
    return views.groupBy("user_id").agg(F.count(F.lit(1)).alias("visit_count"))


def learner_visits(views: DataFrame, learners: DataFrame) -> DataFrame:
    """Every learner row with its visit count, 0 when it has none."""
    return (learners.select("user_id", "name")
            .join(visit_counts(views), "user_id", "left")
            .select("user_id", "name",
                    F.coalesce("visit_count", F.lit(0)).cast("long").alias("visit_count")))


def visits_inner(views: DataFrame, learners: DataFrame) -> DataFrame:
    """Visit counts of users that have a learner row, one row per learner row."""
    return (visit_counts(views).join(learners.select("user_id", "name"), "user_id", "inner")
            .select("user_id", "visit_count", "name"))


def visits_left(views: DataFrame, learners: DataFrame) -> DataFrame:
    """Visit counts of every viewing user, with a NULL name when unknown."""
    return (visit_counts(views).join(learners.select("user_id", "name"), "user_id", "left")
            .select("user_id", "visit_count", "name"))


def learner_visits_from(spark: SparkSession, folder: str) -> DataFrame:
    return learner_visits(read_table(spark, folder, "views"), read_table(spark, folder, "learners"))


def visits_inner_from(spark: SparkSession, folder: str) -> DataFrame:
    return visits_inner(read_table(spark, folder, "views"), read_table(spark, folder, "learners"))


def visits_left_from(spark: SparkSession, folder: str) -> DataFrame:
    return visits_left(read_table(spark, folder, "views"), read_table(spark, folder, "learners"))


# Reference SQL (DuckDB) stating what the queries above return.

_COUNTS_SQL = """
WITH c AS (SELECT user_id, count(*) AS visit_count FROM views GROUP BY user_id)
"""

LEARNER_VISITS_SQL = _COUNTS_SQL + """
SELECT l.user_id, l.name, COALESCE(c.visit_count, 0) AS visit_count
FROM learners l LEFT JOIN c ON l.user_id = c.user_id
"""

VISITS_INNER_SQL = _COUNTS_SQL + """
SELECT c.user_id, c.visit_count, l.name FROM c JOIN learners l ON c.user_id = l.user_id
"""

VISITS_LEFT_SQL = _COUNTS_SQL + """
SELECT c.user_id, c.visit_count, l.name FROM c LEFT JOIN learners l ON c.user_id = l.user_id
"""
