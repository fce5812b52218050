"""Keyed tables kept as a snapshot plus a log of per-batch changes.

Incremental jobs upsert rows into a table keyed by some columns, where the
row with the greatest ``order_col`` wins and an equal one never replaces
what an earlier batch brought.  Rewriting the whole table for each
micro-batch would cost the size of the table per batch, so instead:

* each batch appends its own latest rows per key to ``changes/batch_id=<n>``
  (cost: the batch; a replayed batch replaces its partition);
* every ``compact_every`` batches the changes are folded into a new snapshot
  ``snapshots/v=<n>`` holding every change up to batch ``n``;
* a reader takes the latest snapshot and the changes of later batches (a
  partition-pruned read) and keeps the latest row per key.

Folding is the same merge as reading, so the result never depends on when
compaction ran.  Two merges are offered: latest row per key
(:func:`read_current`, for upserts) and sums per key (:func:`read_totals`, for
counts that grow by increments).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fathom.operators.latest import PRIORITY, latest_per_key
from fathom.sources.sinks import (BATCH_COLUMN, SNAPSHOT_PREFIX, append_batch, batch_partitions,
                                  committed_versions, write_snapshot)


def _changes(path: str) -> str:
    return f"{path.rstrip('/')}/changes"


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}/snapshots"


def _merged_rows(spark: SparkSession, path: str, schema: StructType,
                 upto_batch: int | None) -> DataFrame | None:
    """Rows of the latest snapshot plus the changes of later batches.

    ``upto_batch`` (used when folding into snapshot ``upto_batch``) ignores
    changes of later batches and snapshots from that batch on, so a re-run
    fold never reads the folder it writes.  :data:`PRIORITY` is higher for
    earlier batches.
    """
    versions = [v for v in committed_versions(spark, _snapshots(path))
                if upto_batch is None or v < upto_batch]
    base = versions[-1] if versions else -1
    batches = [b for b in batch_partitions(spark, _changes(path))
               if b > base and (upto_batch is None or b <= upto_batch)]
    parts = []
    if versions:
        parts.append(spark.read.schema(schema).parquet(f"{_snapshots(path)}/{SNAPSHOT_PREFIX}{base}")
                     .withColumn(PRIORITY, F.lit(1).cast("long")))
    if batches:
        full = StructType(list(schema.fields)).add(BATCH_COLUMN, "long")
        parts.append(spark.read.schema(full).option("basePath", _changes(path))
                     .parquet(*[f"{_changes(path)}/{BATCH_COLUMN}={b}" for b in batches])
                     .withColumn(PRIORITY, -F.col(BATCH_COLUMN)).drop(BATCH_COLUMN))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_current(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
                 order_col: str, upto_batch: int | None = None) -> DataFrame | None:
    """The current table: latest row per key over the snapshot and later changes."""
    rows = _merged_rows(spark, path, schema, upto_batch)
    return None if rows is None else latest_per_key(rows, keys, order_col, PRIORITY)


def commit_changes(spark: SparkSession, path: str, changes: DataFrame, batch_id: int,
                   schema: StructType, keys: Sequence[str], order_col: str,
                   compact_every: int = 20) -> None:
    """Append one batch's changes; fold them into a snapshot every
    ``compact_every`` batches."""
    latest = latest_per_key(changes.select(*schema.fieldNames()), keys, order_col)
    append_batch(latest, _changes(path), batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        folded = read_current(spark, path, schema, keys, order_col, upto_batch=batch_id)
        if folded is not None:
            write_snapshot(folded, _snapshots(path), batch_id)


def read_totals(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
                values: Sequence[str], upto_batch: int | None = None) -> DataFrame | None:
    """An additive table: per key, the sum of ``values`` over the snapshot and
    the increments of later batches."""
    rows = _merged_rows(spark, path, schema, upto_batch)
    if rows is None:
        return None
    return rows.groupBy(*keys).agg(*[F.sum(v).cast(schema[v].dataType).alias(v) for v in values])


def commit_increments(spark: SparkSession, path: str, increments: DataFrame, batch_id: int,
                      schema: StructType, keys: Sequence[str], values: Sequence[str],
                      compact_every: int = 20) -> None:
    """Append one batch's increments (a replay replaces them); fold them into a
    snapshot of totals every ``compact_every`` batches."""
    append_batch(increments.select(*schema.fieldNames()), _changes(path), batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        folded = read_totals(spark, path, schema, keys, values, upto_batch=batch_id)
        if folded is not None:
            write_snapshot(folded, _snapshots(path), batch_id)


def compact(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
            order_col: str) -> int | None:
    """Fold every change so far into a snapshot; returns its version."""
    batches = batch_partitions(spark, _changes(path))
    if not batches:
        return None
    last = batches[-1]
    if last not in committed_versions(spark, _snapshots(path)):
        folded = read_current(spark, path, schema, keys, order_col, upto_batch=last)
        write_snapshot(folded, _snapshots(path), last)
    return last
