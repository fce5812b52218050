"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fathom.session import scratch_path


def stored(df: DataFrame, purpose: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from shared files: nothing upstream runs again, a
    lost executor takes no data with it, and only the columns in use are read.
    Tasks hold a row group in memory, of at least 100 rows by default; where rows
    are megabytes long, ``group_rows`` keeps groups smaller.
    """
    path = scratch_path(df.sparkSession, purpose)
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table, which needs no Python worker as one made from a list does."""
    return spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])


def documents_in(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")
