"""Spark session settings and shared locations.

Every job takes a ``SparkSession`` from its caller.  ``build_session`` is a
convenience for command-line runs and tests: it turns on adaptive execution
(partition coalescing, skew-join splitting, runtime broadcast conversion) and
pins the session time zone so that text timestamps parse the same everywhere.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on.  Adaptive execution re-plans joins and
#: shuffle partition counts from runtime statistics; skew-join handling splits
#: a hot partition on a sort-merge join instead of letting one task run for
#: hours.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Size coalesced shuffle partitions by bytes (the advisory size), not by
    # keeping as many tasks as cores.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # No web server: progress is read from explain() plans and event logs.
    "spark.ui.enabled": "false",
    # Streaming state (distinct view pairs, per-learner counts) lives in
    # RocksDB on executor disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove checkpoint files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


#: Target bytes per task, for scan splits and for shuffle partitions after
#: adaptive coalescing: large enough to amortize task start-up, small enough
#: to sort and aggregate in executor memory without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                min_partitions: int = 200) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes``.

    The initial shuffle partition count is the input size over the target
    (and at least ``min_partitions``); adaptive execution then merges partitions back toward the
    target size, so small shuffles do not pay for many empty tasks.  For 100
    TiB of Parquet that is 409,600 shuffle partitions.
    """
    partitions = max(min_partitions, -(-input_bytes // target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
    }


def build_session(master: str | None = None, app_name: str = "fathom",
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``input_bytes`` (the expected size of the largest input) sizes shuffle
    partitions and scan splits with :func:`sizing_conf`; ``extra`` wins over
    both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if input_bytes:
        conf.update(sizing_conf(input_bytes))
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Bytes of rows that a task hands to Python at once, unless the session says otherwise.
BATCH_BYTES = 4 * 1024 * 1024


def limit_batches(spark: SparkSession) -> None:
    """Let tasks of this session hand rows to Python in batches of :data:`BATCH_BYTES`.

    By default 10,000 rows go together, up to 64 MB.  With whole texts in them, such
    batches take memory in the executor, which keeps it, and again in the Python
    worker.  A limit that the session already has stays.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(BATCH_BYTES))


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:  # a session without that key configured
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage-cutting tables live under it, never in a
    machine-local temporary folder.  Raises when the setting is missing, so a
    job cannot silently fall back to local disk.
    """
    root = _configured_checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or ``default`` when none is set.

    Only for local runs and tests: a cluster names its own shared folder.
    """
    root = _configured_checkpoint_dir(spark)
    if not root:
        os.makedirs(default, exist_ok=True)
        spark.sparkContext.setCheckpointDir(default)
        root = default
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
