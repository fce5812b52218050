"""Exact duplicates: documents whose texts are the same but for white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.stored import documents_in, stored

#: Characters that do not count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def half_digest(sha256: Column) -> Column:
    """128 bits of a SHA-256 digest in hexadecimal form."""
    return F.substring(sha256, 1, 32)


def equal_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                key: Callable[[Column], Column] = half_digest) -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when they are identical without white space; a NULL text
    counts as empty.  Of equal texts the longest original stays, then the
    smallest id; a NULL id comes after all others.  Columns: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.  When the kept row
    is repeated with its id and length, every repeat says ``kept``.

    Documents are grouped by a 128-bit content key.  The bytes behind each key
    are compared too: copies shrink to one text per task before the comparison,
    and keys that stand for more than one text are grouped by the text itself.
    Only keys and lengths are shuffled to find the kept document, and the join
    back to the members can be split where one text has very many copies.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")
    rows = docs.select(F.col(doc_id).alias("doc_id"), plain.alias("plain"),
                       F.length(F.coalesce(F.col(text), F.lit(""))).alias("n_chars")) \
        .withColumn("text_sha256", F.sha2("plain", 256)) \
        .withColumn("key", key(F.col("text_sha256")))

    shared = stored(rows.select("key", "plain").distinct().groupBy("key").count()
                    .where("count > 1").select("key"), "shared-keys")
    if shared.isEmpty():
        members = rows.withColumn("clash", F.lit(None).cast("string"))
    else:
        members = rows.join(shared.withColumn("is_shared", F.lit(True)), "key", "left") \
            .withColumn("clash", F.when(F.col("is_shared"), F.col("plain")))
    members = stored(members.select("doc_id", "n_chars", "text_sha256", "key", "clash"), "text-keys")

    first = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))
    groups = stored(members.groupBy("key", "clash")
                    .agg(F.count(F.lit(1)).alias("n"), F.min(first).alias("first"))
                    .where("n > 1")
                    .select(F.col("key").alias("group_key"), F.col("clash").alias("group_clash"), "n",
                            F.col("first.doc_id").alias("first_id"), (-F.col("first.col1")).alias("most_chars")),
                    "text-groups")
    same = (F.col("key") == F.col("group_key")) & F.col("clash").eqNullSafe(F.col("group_clash"))
    alone = F.col("n").isNull()
    return members.join(groups, same, "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("n_chars") == F.col("most_chars"))))
        .alias("kept"),
        "text_sha256")


def equal_texts_from(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of a folder of tables."""
    return equal_texts(documents_in(spark, folder))
