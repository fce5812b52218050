"""News cleaning as files arrive.

A row is judged only on its own values, so the job is stateless: each
micro-batch appends its clean rows and its two reject logs, each as the
batch's own partition.  A replayed batch rewrites the same partitions, so
after a stop nothing is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fathom.plans.news import news_clean, news_reject_title, news_reject_topic
from fathom.sources.sinks import append_batch, read_appended
from fathom.sources.tables import NEWS
from fathom.streaming.common import file_stream, start

CLEAN = "clean"
REJECT_TITLE = "reject_title"
REJECT_TOPIC = "reject_topic"


def start_news_clean(spark: SparkSession, news_source: str, output: str, checkpoint: str,
                     available_now: bool = False, max_files_per_trigger: int | None = None,
                     processing_time: str | None = None) -> StreamingQuery:
    news = file_stream(spark, news_source, NEWS, max_files_per_trigger=max_files_per_trigger)
    root = output.rstrip("/")

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(news_clean(batch), f"{root}/{CLEAN}", batch_id)
        append_batch(news_reject_title(batch), f"{root}/{REJECT_TITLE}", batch_id)
        append_batch(news_reject_topic(batch), f"{root}/{REJECT_TOPIC}", batch_id)
        batch.unpersist()

    return start(news, commit, checkpoint, available_now=available_now,
                 processing_time=processing_time)


_CLEAN_SCHEMA = (
    "id_link string, title string, headline string, source string, topic string, "
    "published_at timestamp_ntz, sentiment_title double, sentiment_headline double, "
    "facebook bigint, google_plus bigint, linkedin bigint, fetched_at timestamp_ntz")


def read_news_clean(spark: SparkSession, output: str, part: str = CLEAN) -> DataFrame:
    """Rows appended so far to ``part``: the clean table or a reject log."""
    schema = _CLEAN_SCHEMA if part == CLEAN else "id_link string"
    return read_appended(spark, f"{output.rstrip('/')}/{part}", schema)
