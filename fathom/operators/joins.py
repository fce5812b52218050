"""Joins whose strategy depends on a checked size.

A broadcast join ships one side to every executor and avoids shuffling the
other, which is what we want for dimension tables (chapter map, titles, stop
list) joined to fact tables that hold hot keys.  But a broadcast that grows
with the data eventually runs executors out of memory, so the hint is only
given after the side's size is checked against a bound.  Above the bound the
join falls back to a shuffle join, where adaptive execution can still convert
it to a broadcast at runtime and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side we hint for broadcast (bytes, as estimated by the optimizer).
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_size(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when unknown.

    For file scans the estimate comes from file sizes scaled by the selected
    columns; filters and aggregates never make it larger than the input, so
    it is an upper bound for what a broadcast would ship.
    """
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:  # no JVM plan access (e.g. a remote session)
        return None


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only when its estimated size is within ``limit``."""
    size = estimated_size(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when its size is checked."""
    return big.join(broadcast_if_small(small, limit), on, how)
