"""The current feedback table maintained from a stream of observations.

No watermark: a correction may arrive days late and must still apply.  Each
micro-batch is reduced to its latest row per (id_link, platform, slot) and
appended to the table's change log (cost: the batch, not the table); every
``compact_every`` batches the log is folded into a snapshot.  Readers merge
the snapshot with later changes, keeping the row with the latest
``received_at``, so a later observation replaces an earlier one whatever order
the batches arrive in, and a batch replayed after a stop rewrites only its own
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fathom.plans.feedback import FEEDBACK_KEY
from fathom.sources import changelog
from fathom.sources.tables import FEEDBACK
from fathom.streaming.common import file_stream, start


def start_feedback_current(spark: SparkSession, feedback_source: str, output: str,
                           checkpoint: str, available_now: bool = False,
                           max_files_per_trigger: int | None = None,
                           processing_time: str | None = None,
                           compact_every: int = 20) -> StreamingQuery:
    observations = file_stream(spark, feedback_source, FEEDBACK,
                               max_files_per_trigger=max_files_per_trigger)

    def commit(batch: DataFrame, batch_id: int) -> None:
        changelog.commit_changes(spark, output, batch, batch_id, FEEDBACK, FEEDBACK_KEY,
                                 "received_at", compact_every)

    return start(observations, commit, checkpoint, available_now=available_now,
                 processing_time=processing_time)


def read_feedback_current(spark: SparkSession, output: str) -> DataFrame | None:
    return changelog.read_current(spark, output, FEEDBACK, FEEDBACK_KEY, "received_at")


def compact_feedback_current(spark: SparkSession, output: str) -> int | None:
    """Fold all changes into a snapshot now (for example before a bulk read)."""
    return changelog.compact(spark, output, FEEDBACK, FEEDBACK_KEY, "received_at")
