"""Social feedback: the current observation per item, platform and slot.

Observations arrive late, re-sent or corrected.  The current table keeps, per
(id_link, platform, slot), the row with the latest ``received_at``; it does
not depend on input order and merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.latest import latest_per_key, merge_latest
from fathom.operators.relational import union_distinct
from fathom.sources.tables import read_table

FEEDBACK_KEY = ("id_link", "platform", "slot")
FEEDBACK_COLUMNS = ("id_link", "platform", "slot", "popularity", "observed_at", "received_at")


def feedback_current(feedback: DataFrame) -> DataFrame:
    """Latest row per (id_link, platform, slot) by ``received_at``."""
    return latest_per_key(feedback.select(*FEEDBACK_COLUMNS), FEEDBACK_KEY, "received_at")


def merge_feedback(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of observations into a current table."""
    return merge_latest(current.select(*FEEDBACK_COLUMNS), batch.select(*FEEDBACK_COLUMNS),
                        FEEDBACK_KEY, "received_at")


def feedback_final_popularity(current: DataFrame) -> DataFrame:
    """Per (id_link, platform): the last slot observed and its current value."""
    last = current.groupBy("id_link", "platform").agg(
        F.max(F.struct("slot", "popularity")).alias("_last"))
    return last.select("id_link", "platform", F.col("_last.slot").alias("last_slot"),
                       F.col("_last.popularity").alias("popularity"))


def feedback_two_platforms(feedback: DataFrame, first: str = "facebook",
                           second: str = "googleplus") -> DataFrame:
    """Rows of two platforms as one table without duplicate rows (SQL UNION)."""
    rows = feedback.select(*FEEDBACK_COLUMNS)
    return union_distinct(rows.where(F.col("platform") == first), rows.where(F.col("platform") == second))


def feedback_slot_curve(current: DataFrame) -> DataFrame:
    """Per platform and slot: measured items, mean and highest current count.

    The growth curve of popularity over the first two days of an item; it
    shows how much of the final count early slots already hold.  Counts of -1
    (not measured) and NULL are left out.
    """
    measured = current.where(F.col("popularity") >= 0)
    return measured.groupBy("platform", "slot").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("popularity").alias("mean_popularity"),
        F.max("popularity").alias("max_popularity"))


def topic_platform_popularity(feedback: DataFrame, news: DataFrame) -> DataFrame:
    """Final popularity per topic and platform.

    Each item's final value per platform (the current value at its last slot,
    counted only when measured, that is >= 0) is joined to the item's topic
    from its latest collection, trimmed and lower-cased; items unknown to the
    news table or without a topic are left out.  Both sides are reduced to one
    row per item (and platform) before the join, so a hot item shuffles one row.
    """
    final = feedback_final_popularity(feedback_current(feedback)).where(F.col("popularity") >= 0)
    topics = (latest_per_key(news.select("id_link", "fetched_at", "topic"), ["id_link"], "fetched_at")
              .select("id_link", F.lower(F.trim("topic")).alias("topic"))
              .where(F.col("topic").isNotNull()))
    joined = final.join(topics, "id_link")
    return joined.groupBy("topic", "platform").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("popularity").alias("mean_popularity"),
        F.max("popularity").alias("max_popularity"))


def feedback_current_from(spark: SparkSession, folder: str) -> DataFrame:
    return feedback_current(read_table(spark, folder, "feedback"))


def feedback_final_popularity_from(spark: SparkSession, folder: str) -> DataFrame:
    return feedback_final_popularity(feedback_current(read_table(spark, folder, "feedback")))


def topic_platform_popularity_from(spark: SparkSession, folder: str) -> DataFrame:
    return topic_platform_popularity(read_table(spark, folder, "feedback"), read_table(spark, folder, "news"))


def feedback_two_platforms_from(spark: SparkSession, folder: str) -> DataFrame:
    return feedback_two_platforms(read_table(spark, folder, "feedback"))


def feedback_slot_curve_from(spark: SparkSession, folder: str) -> DataFrame:
    return feedback_slot_curve(feedback_current(read_table(spark, folder, "feedback")))


# Reference SQL (DuckDB) stating what the queries above return.

FEEDBACK_CURRENT_SQL = """
SELECT id_link, platform, slot, popularity, observed_at, received_at FROM feedback
QUALIFY row_number() OVER (PARTITION BY id_link, platform, slot ORDER BY received_at DESC) = 1
"""

FEEDBACK_FINAL_POPULARITY_SQL = """
WITH cur AS (""" + FEEDBACK_CURRENT_SQL + """)
SELECT id_link, platform, slot AS last_slot, popularity FROM cur
QUALIFY row_number() OVER (PARTITION BY id_link, platform ORDER BY slot DESC) = 1
"""

FEEDBACK_SLOT_CURVE_SQL = """
WITH cur AS (""" + FEEDBACK_CURRENT_SQL + """)
SELECT platform, slot, count(*) AS items, avg(popularity) AS mean_popularity,
       max(popularity) AS max_popularity
FROM cur WHERE popularity >= 0 GROUP BY platform, slot
"""

FEEDBACK_TWO_PLATFORMS_SQL = """
SELECT id_link, platform, slot, popularity, observed_at, received_at FROM feedback WHERE platform = 'facebook'
UNION
SELECT id_link, platform, slot, popularity, observed_at, received_at FROM feedback WHERE platform = 'googleplus'
"""

TOPIC_PLATFORM_POPULARITY_SQL = """
WITH cur AS (""" + FEEDBACK_CURRENT_SQL + """),
final AS (
  SELECT id_link, platform, popularity FROM cur
  QUALIFY row_number() OVER (PARTITION BY id_link, platform ORDER BY slot DESC) = 1),
topics AS (
  SELECT id_link, lower(trim(topic)) AS topic FROM news
  QUALIFY row_number() OVER (PARTITION BY id_link ORDER BY fetched_at DESC) = 1)
SELECT t.topic, f.platform, count(*) AS items, avg(f.popularity) AS mean_popularity,
       max(f.popularity) AS max_popularity
FROM final f JOIN topics t ON f.id_link = t.id_link
WHERE f.popularity >= 0 AND t.topic IS NOT NULL
GROUP BY t.topic, f.platform
"""
