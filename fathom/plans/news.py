"""News jobs: typing, rule-based cleaning with reject logs, sentiment and
popularity reports, the social feedback extract and the latest-row merge.

Cleaning rules are a mapping of rule name to predicate.  A row is clean when
every rule is TRUE; a rule's reject log lists the rows where that rule alone
is FALSE, tested against the raw table.  So a row can be in both logs, and a
row whose rule is NULL (a NULL title or topic) is neither clean nor logged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.dates import year_text
from fathom.functions.parse import lenient_double, strict_datetime
from fathom.operators.joins import join_small
from fathom.operators.latest import latest_per_key
from fathom.operators.ranking import global_rank
from fathom.operators.relational import run_sql
from fathom.sources.tables import read_table

#: Topics a clean news item may carry (exact, case-sensitive).
TOPICS = ("obama", "economy", "microsoft", "palestine")
#: Titles must be longer than this many characters.
MIN_TITLE_CHARS = 12

#: Columns of the typed news table.
TYPED_COLUMNS = ("id_link", "title", "headline", "source", "topic", "published_at",
                 "sentiment_title", "sentiment_headline", "facebook", "google_plus",
                 "linkedin", "fetched_at")


def title_rule(min_chars: int = MIN_TITLE_CHARS) -> Column:
    """Rule 1: the title has more than ``min_chars`` characters (code points)."""
    return F.length("title") > F.lit(min_chars)


def topic_rule(topics: Sequence[str] = TOPICS) -> Column:
    """Rule 2: the topic is exactly one of ``topics``."""
    return F.col("topic").isin(list(topics))


def default_rules() -> dict[str, Column]:
    return {"title": title_rule(), "topic": topic_rule()}


def all_rules(rules: Mapping[str, Column]) -> Column:
    """TRUE only when every rule is TRUE (NULL counts as not passing)."""
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & F.coalesce(rule, F.lit(False))
    return cond


def news_cast(news: DataFrame) -> DataFrame:
    """Type raw rows: strict date-times and lenient sentiments, NULL when bad."""
    return news.select(
        "id_link", "title", "headline", "source", "topic",
        strict_datetime("publish_date").alias("published_at"),
        lenient_double("sentiment_title").alias("sentiment_title"),
        lenient_double("sentiment_headline").alias("sentiment_headline"),
        "facebook", "google_plus", "linkedin", "fetched_at")


def news_clean(news: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Typed rows passing every rule; repeats and re-collections are kept."""
    rules = rules or default_rules()
    return news_cast(news.where(all_rules(rules)))


def reject_log(news: DataFrame, rule: Column, id_col: str = "id_link") -> DataFrame:
    """Ids of rows where ``rule`` is FALSE (NULL is not a rejection)."""
    return news.where(~rule).select(id_col)


def news_reject_title(news: DataFrame, min_chars: int = MIN_TITLE_CHARS) -> DataFrame:
    return reject_log(news, title_rule(min_chars))


def news_reject_topic(news: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    return reject_log(news, topic_rule(topics))


def news_long_titles(news: DataFrame, min_chars: int = MIN_TITLE_CHARS) -> DataFrame:
    """Rows passing the title rule alone: id_link and title."""
    return news.where(title_rule(min_chars)).select("id_link", "title")


def news_listed_topics(news: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Rows passing the topic rule alone: id_link and topic."""
    return news.where(topic_rule(topics)).select("id_link", "topic")


def listed_topic_counts(spark: SparkSession, news: DataFrame,
                        topics: Sequence[str] = TOPICS) -> DataFrame:
    """Rows per listed topic, 0 for a listed topic without rows.

    The topic list is a small inline table (one row per topic) joined to the
    news rows; the news side is aggregated first, so the join sees one row
    per topic from each side.
    """
    listed = spark.createDataFrame([(t,) for t in topics], "topic string")
    counts = news.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
    return (listed.join(counts, "topic", "left")
            .select("topic", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def news_audit_by_sql(spark: SparkSession, news: DataFrame, min_chars: int = MIN_TITLE_CHARS,
                      topics: Sequence[str] = TOPICS) -> DataFrame:
    """The audit counts written as SQL over the news rows."""
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in topics)
    return run_sql(spark, f"""
        SELECT count(*) AS total,
               count_if(length(title) > {int(min_chars)} AND topic IN ({listed})) AS clean
        FROM {{news}}""", news=news)


def news_audit(news: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Row counts before and after cleaning, in one pass over the input."""
    rules = rules or default_rules()
    return news.agg(F.count(F.lit(1)).alias("total"), F.count_if(all_rules(rules)).alias("clean"))


def _by_topic_year(clean: DataFrame):
    return clean.groupBy("topic", year_text("published_at").alias("year"))


def _rounded_mean(c: str, scale: int) -> Column:
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    return F.round(F.avg(c), scale) + F.lit(0.0)


def news_headline_sentiment(news: DataFrame, scale: int = 0) -> DataFrame:
    """Mean headline sentiment per topic and publication year, rounded."""
    return _by_topic_year(news_clean(news)).agg(
        _rounded_mean("sentiment_headline", scale).alias("headline_sentiment_score"))


def news_title_sentiment(news: DataFrame, scale: int = 0) -> DataFrame:
    """Mean title sentiment per topic and publication year, rounded."""
    return _by_topic_year(news_clean(news)).agg(
        _rounded_mean("sentiment_title", scale).alias("title_sentiment_score"))


def news_sentiment_by_topic_year(news: DataFrame) -> DataFrame:
    """Row counts and unrounded sentiment means per topic and year."""
    return _by_topic_year(news_clean(news)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("sentiment_title").alias("mean_title"),
        F.avg("sentiment_headline").alias("mean_headline"))


def news_topic_year_counts(news: DataFrame) -> DataFrame:
    """Clean rows and distinct items per topic and year."""
    return _by_topic_year(news_clean(news)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id_link").alias("items"))


def mean_popularity() -> Column:
    """|(facebook + linkedin + google_plus) / 3| rounded half away from zero."""
    total = (F.col("facebook").cast("double") + F.col("linkedin").cast("double")
             + F.col("google_plus").cast("double"))
    return F.round(F.abs(total / F.lit(3.0)), 0) + F.lit(0.0)


def news_popularity_rank(news: DataFrame) -> DataFrame:
    """Every clean row ranked by mean popularity across the whole table."""
    clean = news_clean(news).select("id_link", "topic",
                                    mean_popularity().alias("avg_final_popularity_value"))
    ranked = global_rank(clean, "avg_final_popularity_value")
    return ranked.select("rank", "id_link", "topic", "avg_final_popularity_value")


def news_top_popular(news: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular clean rows with their global rank.

    Every row with a strictly higher popularity sorts before a row in the
    top ``k``, so ranking the ``k`` rows among themselves gives their global
    rank; no pass over the whole table is needed beyond the top-k sort.
    """
    pop = F.col("avg_final_popularity_value")
    top = (news_clean(news).select("topic", mean_popularity().alias("avg_final_popularity_value"))
           .orderBy(pop.desc_nulls_last(), F.col("topic").asc_nulls_last()).limit(k))
    order = Window.orderBy(pop.desc_nulls_last())
    return top.select(F.rank().over(order).cast("int").alias("rank"), "topic",
                      "avg_final_popularity_value")


#: Feedback platforms and filters of the social feedback extract.
FEEDBACK_PLATFORMS = ("facebook", "googleplus")
FEEDBACK_TOPIC = "economy"
FEEDBACK_YEAR = 2015


def news_social_feedback(feedback: DataFrame, news: DataFrame, topic: str = FEEDBACK_TOPIC,
                         year: int = FEEDBACK_YEAR,
                         platforms: Sequence[str] = FEEDBACK_PLATFORMS) -> DataFrame:
    """Feedback of the chosen platforms joined to raw news of one topic and year.

    The platform filter reaches the feedback scan.  The news side is filtered
    to one topic and year before the join and broadcast when its checked size
    allows.  Each side is made distinct before the join, which makes the joined
    rows distinct too, so no headline is shuffled once per feedback row.
    """
    fb = feedback.where(F.col("platform").isin(list(platforms)))
    published = strict_datetime("publish_date")
    items = news.where((F.col("topic") == F.lit(topic)) & (F.year(published) == F.lit(year)))
    items = items.select("id_link", "title", "headline", "source", "topic", "publish_date",
                         "sentiment_title", "sentiment_headline", "facebook", "google_plus",
                         "linkedin", "fetched_at")
    return join_small(fb.distinct(), items.distinct(), "id_link")


def news_latest(news: DataFrame) -> DataFrame:
    """One row per item: the collection with the latest ``fetched_at``."""
    return latest_per_key(news, ["id_link"], "fetched_at")


# Folder-level entry points.

def _news(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news")


def news_cast_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_cast(_news(spark, folder))


def news_clean_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_clean(_news(spark, folder))


def news_long_titles_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_long_titles(_news(spark, folder))


def news_listed_topics_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_listed_topics(_news(spark, folder))


def listed_topic_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    return listed_topic_counts(spark, _news(spark, folder))


def news_audit_by_sql_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_audit_by_sql(spark, _news(spark, folder))


def news_reject_title_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_reject_title(_news(spark, folder))


def news_reject_topic_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_reject_topic(_news(spark, folder))


def news_audit_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_audit(_news(spark, folder))


def news_headline_sentiment_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_headline_sentiment(_news(spark, folder))


def news_title_sentiment_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_title_sentiment(_news(spark, folder))


def news_sentiment_by_topic_year_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_sentiment_by_topic_year(_news(spark, folder))


def news_topic_year_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_topic_year_counts(_news(spark, folder))


def news_popularity_rank_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_popularity_rank(_news(spark, folder))


def news_top_popular_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_top_popular(_news(spark, folder))


def news_social_feedback_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_social_feedback(read_table(spark, folder, "feedback"), _news(spark, folder))


def news_latest_from(spark: SparkSession, folder: str) -> DataFrame:
    return news_latest(_news(spark, folder))


# Reference SQL (DuckDB) stating what the queries above return.

_DATETIME_SQL = r"""(CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:[0-5]\d')
  THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"""
_DOUBLE_SQL = (r"(CASE WHEN regexp_full_match({c}, '[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
               r"([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*') THEN TRY_CAST(trim({c}) AS DOUBLE) END)")
_CLEAN_RULE_SQL = "length(title) > 12 AND topic IN ('obama', 'economy', 'microsoft', 'palestine')"
_POPULARITY_SQL = ("(round(abs((facebook::DOUBLE + linkedin::DOUBLE + google_plus::DOUBLE) / 3)"
                   "::DECIMAL(28, 10), 0)::DOUBLE + 0.0)")

_CAST_SQL = f"""
WITH typed AS (
  SELECT id_link, title, headline, source, topic,
         {_DATETIME_SQL.format(c='publish_date')} AS published_at,
         {_DOUBLE_SQL.format(c='sentiment_title')} AS sentiment_title,
         {_DOUBLE_SQL.format(c='sentiment_headline')} AS sentiment_headline,
         facebook, google_plus, linkedin, fetched_at
  FROM news),
clean AS (SELECT * FROM typed WHERE {_CLEAN_RULE_SQL})
"""

NEWS_CAST_SQL = _CAST_SQL + "SELECT * FROM typed"

NEWS_CLEAN_SQL = _CAST_SQL + "SELECT * FROM clean"

NEWS_REJECT_TITLE_SQL = "SELECT id_link FROM news WHERE length(title) <= 12"

NEWS_LONG_TITLES_SQL = "SELECT id_link, title FROM news WHERE length(title) > 12"

NEWS_LISTED_TOPICS_SQL = ("SELECT id_link, topic FROM news "
                          "WHERE topic IN ('obama', 'economy', 'microsoft', 'palestine')")

LISTED_TOPIC_COUNTS_SQL = """
SELECT t.topic, CAST(count(n.topic) AS BIGINT) AS rows
FROM (VALUES ('obama'), ('economy'), ('microsoft'), ('palestine')) t(topic)
LEFT JOIN news n ON n.topic = t.topic
GROUP BY t.topic
"""

NEWS_REJECT_TOPIC_SQL = ("SELECT id_link FROM news "
                         "WHERE topic NOT IN ('obama', 'economy', 'microsoft', 'palestine')")

NEWS_AUDIT_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE {_CLEAN_RULE_SQL}) AS clean FROM news
"""

NEWS_HEADLINE_SENTIMENT_SQL = _CAST_SQL + """
SELECT topic, strftime(published_at, '%Y') AS year,
       round(avg(sentiment_headline)::DECIMAL(28, 10), 0)::DOUBLE + 0.0 AS headline_sentiment_score
FROM clean GROUP BY 1, 2
"""

NEWS_TITLE_SENTIMENT_SQL = _CAST_SQL + """
SELECT topic, strftime(published_at, '%Y') AS year,
       round(avg(sentiment_title)::DECIMAL(28, 10), 0)::DOUBLE + 0.0 AS title_sentiment_score
FROM clean GROUP BY 1, 2
"""

NEWS_SENTIMENT_BY_TOPIC_YEAR_SQL = _CAST_SQL + """
SELECT topic, strftime(published_at, '%Y') AS year, count(*) AS rows,
       avg(sentiment_title) AS mean_title, avg(sentiment_headline) AS mean_headline
FROM clean GROUP BY 1, 2
"""

NEWS_TOPIC_YEAR_COUNTS_SQL = _CAST_SQL + """
SELECT topic, strftime(published_at, '%Y') AS year, count(*) AS rows,
       count(DISTINCT id_link) AS items
FROM clean GROUP BY 1, 2
"""

NEWS_TOP_POPULAR_SQL = _CAST_SQL + f"""
SELECT CAST(rank() OVER (ORDER BY pop DESC NULLS LAST) AS INTEGER) AS rank, topic,
       pop AS avg_final_popularity_value
FROM (SELECT topic, {_POPULARITY_SQL} AS pop FROM clean
      ORDER BY pop DESC NULLS LAST, topic ASC NULLS LAST LIMIT 10)
"""

NEWS_POPULARITY_RANK_SQL = _CAST_SQL + f"""
SELECT rank() OVER (ORDER BY pop DESC NULLS LAST) AS rank, id_link, topic,
       pop AS avg_final_popularity_value
FROM (SELECT id_link, topic, {_POPULARITY_SQL} AS pop FROM clean)
"""

NEWS_SOCIAL_FEEDBACK_SQL = f"""
SELECT DISTINCT f.id_link, f.platform, f.slot, f.popularity, f.observed_at, f.received_at,
       n.title, n.headline, n.source, n.topic, n.publish_date, n.sentiment_title,
       n.sentiment_headline, n.facebook, n.google_plus, n.linkedin, n.fetched_at
FROM feedback f JOIN news n ON f.id_link = n.id_link
WHERE f.platform IN ('facebook', 'googleplus') AND n.topic = 'economy'
  AND year({_DATETIME_SQL.format(c='n.publish_date')}) = 2015
"""

NEWS_LATEST_SQL = """
SELECT * FROM news QUALIFY row_number() OVER (PARTITION BY id_link ORDER BY fetched_at DESC) = 1
"""
