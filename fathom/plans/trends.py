"""What gets popular: daily charts, and how sentiment goes with popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators.joins import join_small
from fathom.operators.latest import latest_per_key
from fathom.operators.ranking import mean_ranks
from fathom.plans.feedback import feedback_current
from fathom.plans.news import news_clean, news_latest
from fathom.sources.tables import read_table

#: News columns with final popularity, which also name the platforms.
PLATFORMS = ("facebook", "google_plus", "linkedin")
#: Items in a day's chart.
CHART_ITEMS = 10


def news_daily_trending(feedback: DataFrame, news: DataFrame, items: int = CHART_ITEMS) -> DataFrame:
    """The items that gained most popularity on each day, over all platforms.

    A current observation gains what it has over the nearest lower slot that was
    measured; without one, its whole popularity.  Only gains above 0 are listed.
    """
    slots = Window.partitionBy("id_link", "platform").orderBy("slot")
    gains = (feedback_current(feedback).where("popularity >= 0")
             .withColumn("gain", F.col("popularity") - F.coalesce(F.lag("popularity").over(slots), F.lit(0)))
             .groupBy(F.to_date("observed_at").alias("day"), "id_link").agg(F.sum("gain").alias("gain")).where("gain > 0"))
    chart = gains.withColumn("position", F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("gain"), "id_link"))).where(F.col("position") <= items)
    latest = latest_per_key(news.select("id_link", "title", "topic", "fetched_at"), ["id_link"], "fetched_at")
    return chart.join(latest, "id_link", "left").select("day", "position", "id_link", "title", "topic", "gain")


def news_sentiment_popularity(news: DataFrame) -> DataFrame:
    """Spearman's rank correlation of sentiment with final popularity, per topic
    and platform, over the latest clean rows in which all three are known.

    Equal values share the mean of their ranks.  A correlation is NULL when one
    side has a single value.
    """
    clean = news_clean(news_latest(news)).select(
        "topic", "sentiment_title", "sentiment_headline", F.explode(F.array(*[
            F.struct(F.lit(c).alias("platform"), F.col(c).alias("popularity")) for c in PLATFORMS])).alias("x"))
    rows = clean.select("topic", "x.*", "sentiment_title", "sentiment_headline").where(
        "popularity >= 0 AND sentiment_title IS NOT NULL AND sentiment_headline IS NOT NULL")
    group = ["topic", "platform"]
    for value in ("popularity", "sentiment_title", "sentiment_headline"):
        rows = join_small(rows, mean_ranks(rows, group, value, f"{value}_rank"), [*group, value])

    def correlation(c: str):
        varied = (F.min(c) < F.max(c)) & (F.min("popularity") < F.max("popularity"))
        found = F.try_divide(F.covar_pop(f"{c}_rank", "popularity_rank"),
                             F.stddev_pop(f"{c}_rank") * F.stddev_pop("popularity_rank"))
        return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))

    return rows.groupBy(*group).agg(F.count(F.lit(1)).alias("items"), correlation("sentiment_title").alias("title_correlation"),
                                    correlation("sentiment_headline").alias("headline_correlation"))


def news_daily_trending_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_daily_trending(read_table(spark, folder, "feedback"), read_table(spark, folder, "news"))


def news_sentiment_popularity_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_sentiment_popularity(read_table(spark, folder, "news"))


# Reference SQL (DuckDB) stating what the chart returns.

NEWS_DAILY_TRENDING_SQL = """
WITH current AS (SELECT * FROM feedback QUALIFY row_number() OVER (
    PARTITION BY id_link, platform, slot ORDER BY received_at DESC) = 1),
gains AS (SELECT id_link, observed_at::DATE AS day,
    popularity - coalesce(lag(popularity) OVER (PARTITION BY id_link, platform ORDER BY slot), 0) AS gain
  FROM current WHERE popularity >= 0),
totals AS (SELECT day, id_link, sum(g.gain)::BIGINT AS gain FROM gains g GROUP BY day, id_link HAVING sum(g.gain) > 0),
latest AS (SELECT id_link, title, topic FROM news QUALIFY row_number() OVER (PARTITION BY id_link ORDER BY fetched_at DESC) = 1)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY gain DESC, id_link))::INTEGER AS position, id_link, title, topic, gain
FROM totals LEFT JOIN latest USING (id_link) QUALIFY position <= 10"""
