"""Running totals over a whole table without sending it through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.llm.stored import stored


def running_totals(rows: DataFrame, order: Sequence[str], size: str,
                   within: Sequence[str] = ()) -> DataFrame:
    """Add ``rows_before``, ``size_before`` and ``size_total`` to each row: how
    many rows precede it in ``order``, the sum of their ``size``, and that of all.

    With ``within``, counting starts anew for each value of those columns.
    Rows are range-partitioned, so only one total per partition (and per
    ``within`` value in it) crosses partitions; a value that holds most of the
    table is spread over many partitions.  Rows equal in every ``order`` column
    follow each other in any order.
    """
    keys = [*within, *order]
    ranged = stored(rows.repartitionByRange(*keys).withColumn("range_no", F.spark_partition_id()),
                    "running-totals")
    ranges = Window.partitionBy(*within)
    earlier = ranges.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("range_no", *within)
               .agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("total"))
               .select(F.col("range_no").alias("offset_range"),
                       *[F.col(c).alias(f"offset_{c}") for c in within],
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_offset"),
                       F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("size_offset"),
                       F.sum("total").over(ranges).alias("size_total")))
    same = F.col("range_no") == F.col("offset_range")
    for c in within:
        same = same & F.col(c).eqNullSafe(F.col(f"offset_{c}"))
    inside = Window.partitionBy("range_no", *within).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumns({"rows_inside": F.count(F.lit(1)).over(inside),
                                "size_inside": F.coalesce(F.sum(size).over(inside), F.lit(0))})
            .join(offsets, same)
            .select(*rows.columns,
                    (F.col("rows_inside") + F.col("rows_offset")).alias("rows_before"),
                    (F.col("size_inside") + F.col("size_offset")).alias("size_before"),
                    "size_total"))
