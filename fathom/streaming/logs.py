"""Running log level counts over a stream of log files.

The running count per level lives in the stream's state store.  In update
mode each micro-batch emits only the levels it touched, with their new totals;
those rows go to the count table's change log (cost: the touched levels, not
every level ever seen, which matters because a line without a colon is a level
of its own).  Readers keep, per level, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fathom.plans.logs import line_level
from fathom.sources import changelog
from fathom.streaming.common import file_stream, start

TEXT_LINES = StructType([StructField("value", StringType(), True)])
_COUNTS = StructType([StructField("level", StringType(), True), StructField("n", LongType(), True),
                      StructField("as_of_batch", LongType(), True)])


def start_log_level_counts(spark: SparkSession, log_source: str, output: str, checkpoint: str,
                           fmt: str = "text", available_now: bool = False,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None,
                           compact_every: int = 20) -> StreamingQuery:
    """``fmt`` is ``text`` for raw log files or ``parquet`` for a ``value`` column."""
    lines = file_stream(spark, log_source, TEXT_LINES, fmt=fmt,
                        max_files_per_trigger=max_files_per_trigger)
    counts = lines.groupBy(line_level().alias("level")).agg(F.count(F.lit(1)).alias("n"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        touched = batch.withColumn("as_of_batch", F.lit(batch_id).cast("long"))
        changelog.commit_changes(spark, output, touched, batch_id, _COUNTS, ["level"],
                                 "as_of_batch", compact_every)

    return start(counts, commit, checkpoint, output_mode="update", available_now=available_now,
                 processing_time=processing_time)


def read_log_level_counts(spark: SparkSession, output: str) -> DataFrame | None:
    current = changelog.read_current(spark, output, _COUNTS, ["level"], "as_of_batch")
    return None if current is None else current.select("level", "n")
