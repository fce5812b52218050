"""Contiguous shards of near-equal size in bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.running import running_totals
from fathom.llm.stored import documents_in

SHARDS = 16


def byte_shards(rows: DataFrame, shards: int, size: str = "size",
                order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in the shard).

    Rows keep their global ``order``: each shard is one stretch of it.  A row
    goes to the shard in which the middle of its bytes lies, so a shard's size
    differs from its equal part by at most half a row at each end.  ``size``
    must be positive.  A row larger than a whole part may leave a neighbouring
    shard empty; an empty table gives an empty result.
    """
    cut = running_totals(rows, order, size).withColumn("shard", F.expr(
        f"int((2 * cast(size_before AS decimal(25, 0)) + `{size}`) * {int(shards)} div (2 * size_total))"))
    starts = cut.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return cut.join(starts, "shard").select(
        *rows.columns, "shard", (F.col("rows_before") - F.col("first_row")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Write whole documents as one folder per shard (``shard=0``, ...), each
    sorted by ``slot``, with all their columns.  Older ``shard`` and ``slot``
    columns of ``docs`` give way to the new ones."""
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(doc_id).alias("doc_id"),
                       text_bytes(text).alias("size"), F.xxhash64(text).alias("text_hash"))
    (byte_shards(rows, shards, order=("doc_id", "text_hash"))
     .select("row.*", "shard", "slot")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def text_bytes(text: str):
    """Bytes of a text in UTF-8 and of the separator after it; a NULL text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def document_shards_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, by bytes of text in ``doc_id`` order.

    ``law`` names what the shards balance; ``grown_shard`` is NULL, since a
    different number of shards moves every cut.
    """
    rows = documents_in(spark, folder).select(
        "doc_id", text_bytes("text").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return byte_shards(rows, SHARDS, order=("doc_id", "text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
