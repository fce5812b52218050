"""Profile of raw tables: missing, blank, different and repeated values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fathom.sources.tables import SCHEMAS, read_table

#: Bytes of a SHA-256.  Texts of as many bytes or more travel as theirs.
HASH_BYTES = 32
#: White space that leaves a text blank.
BLANKS = " \t\n\r"


def cell_values(first: int, df: DataFrame) -> DataFrame:
    """One row per cell: the number of its column, a key of its value, whether it is
    blank and its length.  Columns count from ``first`` + 1; a cell of number
    ``first`` stands for the whole row.  Keys are short, as tasks hold very many."""
    keys, cells = [], []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`").cast("string")
        is_text = isinstance(field.dataType, StringType)
        short = value.cast("binary")
        keys.append(F.when(F.octet_length(value) >= HASH_BYTES, F.unhex(F.sha2(value, 256))).otherwise(short) if is_text else short)
        cells.append((F.btrim(value, F.lit(BLANKS)) == "" if is_text else F.lit(None).cast("boolean"),
                      F.length(value) if is_text else F.lit(None).cast("int")))
    keyed = df.select(F.array(*keys).alias("keys"), *[F.struct(blank.alias("blank"), length.alias("length")).alias(f"c{i}")
                                                      for i, (blank, length) in enumerate(cells)])
    row = F.struct(F.lit(first).alias("cell"), F.unhex(F.sha2(F.to_json("keys"), 256)).alias("key"),
                   F.lit(None).cast("boolean").alias("blank"), F.lit(None).cast("int").alias("length"))
    each = [F.struct(F.lit(first + 1 + i).alias("cell"), F.col("keys")[i].alias("key"), F.col(f"c{i}.blank").alias("blank"),
                     F.col(f"c{i}.length").alias("length")) for i in range(len(cells))]
    return keyed.select(F.inline(F.array(row, *each)))


def input_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column, empty tables included.

    Equal values are counted within each task first, so a very frequent value
    travels once per task; all tables share the same two shuffles.
    """
    spark = next(iter(tables.values())).sparkSession
    names, cells = [], []
    for table, df in tables.items():
        cells.append(cell_values(len(names), df))
        names += [(len(names) + i, table, name, is_text) for i, (name, is_text) in enumerate(
            [(None, False)] + [(f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields])]
    columns = spark.createDataFrame(names, "cell int, table_name string, column_name string, is_text boolean")
    values = reduce(DataFrame.unionByName, cells).groupBy("cell", "key").agg(
        F.count(F.lit(1)).alias("n"), F.max("blank").alias("blank"), F.max("length").alias("length"))
    found = values.groupBy("cell").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("nulls"), F.count("key").alias("different"),
        F.sum(F.when(F.col("blank"), F.col("n"))).alias("blank"), F.max("length").cast("long").alias("length"))
    zero = F.lit(0).cast("long")
    joined = columns.join(found, "cell", "left")
    repeats = F.max(F.when(F.col("column_name").isNull(), F.col("n") - F.col("different"))).over(Window.partitionBy("table_name"))
    return joined.select(
        "table_name", "column_name", F.coalesce("n", zero).alias("row_count"), F.coalesce(repeats, zero).alias("repeats"),
        F.coalesce("nulls", zero).alias("nulls"), F.coalesce("different", zero).alias("distinct_values"),
        F.when(F.col("is_text"), F.coalesce("blank", zero)).alias("blanks"), F.col("length").alias("longest")).where("column_name IS NOT NULL")


def input_profile_from(spark: SparkSession, folder: str) -> DataFrame:
    return input_profile({name: read_table(spark, folder, name) for name in SCHEMAS})


# Reference SQL (DuckDB): one statement per column, put together from the declared tables.

INPUT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count,"
    f" count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats, count(*) - count({f.name}) AS nulls,"
    f" count(DISTINCT {f.name}) AS distinct_values, "
    + (f"count(*) FILTER (trim({f.name}, chr(32) || chr(9) || chr(10) || chr(13)) = '') AS blanks, max(length({f.name})) AS longest"
       if isinstance(f.dataType, StringType) else "NULL::BIGINT AS blanks, NULL::BIGINT AS longest") + f" FROM {t}"
    for t, schema in SCHEMAS.items() for f in schema.fields)
