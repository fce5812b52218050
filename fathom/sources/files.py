"""File scans for the raw formats the jobs accept besides Parquet.

* ``text_scan``: one row per line, blank lines included.
* ``csv_scan``: CSV with a header, every column text unless a schema is given.
* ``positional_scan``: headerless comma-separated lines parsed by position into
  declared types, without quote handling; a path may be a glob over many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.sources.sinks import read_csv


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in column ``value``."""
    return spark.read.text(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    return read_csv(spark, path, schema, **options)


def positional_scan(spark: SparkSession, path: str, schema: T.StructType,
                    separator: str = ",", strict: bool = True) -> DataFrame:
    """Split each line on ``separator`` and type field *i* as ``schema[i]``.

    Extra trailing fields are ignored, and the last declared field is cut at
    the next separator.  ``strict`` makes a bad number or a short line fail the
    job (ANSI cast and index); otherwise such values become NULL.
    """
    parts = F.split(F.col("value"), "\\Q" + separator + "\\E", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = parts[i] if strict else F.get(parts, i)
        cols.append((raw.cast(field.dataType) if strict else raw.try_cast(field.dataType)).alias(field.name))
    return spark.read.text(path).select(*cols)
