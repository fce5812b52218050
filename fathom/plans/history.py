"""History of news items: every version with the time span in which it held.

The stored table keeps all different collections, not only the versions, since
a collection that arrives late can split a version in two.  Versions are worked
out on reading, so the order of the batches plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.session import scratch_path
from fathom.sources import changelog
from fathom.sources.tables import NEWS, read_table

#: What tells one collection from another.
COLLECTION_KEY = ("id_link", "fetched_at")


def _changes(rows: DataFrame, values: list[str], group: list[str]) -> DataFrame:
    """Rows that differ from the one before them in their group."""
    before = F.lag(F.struct(*values)).over(Window.partitionBy(*group).orderBy("fetched_at"))
    return rows.withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct(*values))).drop("before")


def news_history(news: DataFrame) -> DataFrame:
    """One row per item and version, numbered in order of collection.

    A version starts where any column but ``fetched_at`` changes, and holds until
    the next one starts; the newest has no end.  Unchanged collections are first
    dropped within each day, so an item collected very often is spread over tasks.
    """
    values = [c for c in news.columns if c not in COLLECTION_KEY]
    daily = _changes(news.withColumn("day", F.to_date("fetched_at")), values, ["id_link", "day"])
    versions = Window.partitionBy("id_link").orderBy("fetched_at")
    return _changes(daily, values, ["id_link"]).select(
        "id_link", F.row_number().over(versions).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(versions).alias("valid_to"), *values)


def merge_collections(spark: SparkSession, table: str, news: DataFrame, batch_id: int) -> None:
    """Add a batch of collections to the stored history; a batch costs its own size,
    and merging the same rows again changes nothing."""
    changelog.commit_changes(spark, table, news, batch_id, NEWS, COLLECTION_KEY, "fetched_at")


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    """The versions in a stored history, or None where nothing was merged yet."""
    collections = changelog.read_current(spark, table, NEWS, COLLECTION_KEY, "fetched_at")
    return None if collections is None else news_history(collections)


def news_history_from(spark: SparkSession, folder: str) -> DataFrame:
    """The ``news`` table merged into a new stored history, read back as versions."""
    table = scratch_path(spark, "news-history")
    merge_collections(spark, table, read_table(spark, folder, "news"), 0)
    return read_history(spark, table)


# Reference SQL (DuckDB) stating what the history returns.

NEWS_HISTORY_SQL = """
WITH collections AS (SELECT DISTINCT * FROM news),
marked AS (SELECT *, lag(fetched_at) OVER w IS NULL OR
    lag(row(title, headline, source, topic, publish_date, sentiment_title, sentiment_headline, facebook, google_plus, linkedin)) OVER w
    IS DISTINCT FROM
    row(title, headline, source, topic, publish_date, sentiment_title, sentiment_headline, facebook, google_plus, linkedin) AS starts
  FROM collections WINDOW w AS (PARTITION BY id_link ORDER BY fetched_at))
SELECT id_link, (row_number() OVER w)::INTEGER AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
  title, headline, source, topic, publish_date, sentiment_title, sentiment_headline, facebook, google_plus, linkedin
FROM marked WHERE starts WINDOW w AS (PARTITION BY id_link ORDER BY fetched_at)"""
