"""Global ranking without funnelling the table through one task.

``rank() OVER (ORDER BY x DESC)`` with no partition moves every row to a
single task.  :func:`global_rank` gives the same numbers (ties share a rank
and leave gaps; NULL ranks after every non-NULL value) with distributed work:

1. count rows per distinct value (partial aggregation absorbs hot values);
2. split the distinct values into ranges of roughly equal size, using
   approximate quantiles over the distinct values (only the range bounds go
   to the driver, one number per range);
3. per range, the running count of higher values is a window partitioned by
   range; the count of rows in higher ranges is a window over one row per
   range;
4. join the rank of each distinct value back to the rows.

The per-value counts are written once to the shared checkpoint folder, so the input is scanned once for steps 1-3.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.operators.joins import DEFAULT_BROADCAST_LIMIT, broadcast_if_small
from fathom.operators.relational import materialize

#: Distinct values handled per range in step 3.
VALUES_PER_RANGE = 2_000_000
#: Memory that a value and its rank take in a broadcast table.
BYTES_PER_RANK = 64


def _range_bounds(counts: DataFrame, value: str, n_ranges: int) -> list:
    if n_ranges <= 1:
        return []
    probs = [i / n_ranges for i in range(1, n_ranges)]
    row = counts.agg(F.percentile_approx(value, probs, 10_000).alias("b")).first()
    bounds = sorted(set(b for b in (row["b"] or []) if b is not None))
    return bounds


def global_rank(df: DataFrame, value: str, rank_col: str = "rank",
                values_per_range: int = VALUES_PER_RANGE) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows with a strictly higher ``value``.

    Rows whose value is NULL rank 1 + the number of rows with a non-NULL value.
    """
    counts = materialize(df.where(F.col(value).isNotNull())
                          .groupBy(value).agg(F.count(F.lit(1)).alias("_n")))
    distinct_values = counts.count()
    n_ranges = max(1, math.ceil(distinct_values / values_per_range))
    bounds = _range_bounds(counts, value, n_ranges)
    # Range 0 holds the highest values.
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(F.col(value) < F.lit(b), 1).otherwise(0)
    bucketed = counts.withColumn("_range", bucket.cast("int"))
    per_range = bucketed.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_range_n").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(F.col(value).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = (bucketed.withColumn("_higher", F.coalesce(F.sum("_n").over(within), F.lit(0)))
              # One row per range: its size is known on the driver.
              .join(F.broadcast(offsets), "_range")
              .select(value, (F.lit(1) + F.col("_offset") + F.col("_higher")).cast("long").alias(rank_col)))
    non_null_rows = counts.select(F.coalesce(F.sum("_n"), F.lit(0)).alias("_nn"))
    null_rank = (F.lit(1) + non_null_rows.scalar()).cast("long")
    # The number of ranks is known, and says more than the optimizer's estimate.
    fits = distinct_values * BYTES_PER_RANK <= DEFAULT_BROADCAST_LIMIT
    joined = df.join(F.broadcast(ranked) if fits else broadcast_if_small(ranked), value, "left")
    return joined.withColumn(
        rank_col, F.when(F.col(value).isNull(), null_rank).otherwise(F.col(rank_col)))


def mean_ranks(df: DataFrame, groups: list[str], value: str, rank_col: str = "rank") -> DataFrame:
    """Each group's different values with the mean rank of their rows, from 1 for
    the lowest value.

    Counts per value are spread over ranges of (group, value), so a group that
    holds most rows or values is ranked by many tasks; only the ranges' totals
    cross them.
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = materialize(counts.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()))
    before = Window.unboundedPreceding, -1
    offsets = ranged.groupBy(*groups, "_range").agg(F.sum("_n").alias("_range_n")).withColumn(
        "_offset", F.coalesce(F.sum("_range_n").over(
            Window.partitionBy(*groups).orderBy("_range").rowsBetween(*before)), F.lit(0))).drop("_range_n")
    lower = F.coalesce(F.sum("_n").over(Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(*before)), F.lit(0))
    return ranged.withColumn("_lower", lower).join(broadcast_if_small(offsets), [*groups, "_range"]).select(
        *groups, value, (F.col("_offset") + F.col("_lower") + (F.col("_n") + 1) / 2).alias(rank_col))
