"""Secrets in texts, told apart from copied examples by who owns them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.stored import documents_in, stored
from fathom.operators.joins import broadcast_if_small

#: Kinds in the order in which spans that begin together are listed.  ``owned``
#: is for strings that only the ownership count shows to be credentials.
KINDS = ("assign", "access", "hex", "owned")
#: A telling name, a separator and the value, which is group 2.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 6
#: Whole runs of these characters count, so the least length is in the pattern.
ACCESS, HEX, OWNED = "AKIA[A-Z0-9]{16,}", "[0-9a-f]{24,}", "[A-Za-z0-9+/_=-]{20,}"
#: A value that this many owners hold is a widely copied example.
EXAMPLE_OWNERS = 5

def matches(text: Column, kind: str, pattern: str, group: int = 0, keep: Callable[[Column], Column] | None = None) -> Column:
    """Matches of ``pattern`` in order, each with its number (``nth``), the code
    points since the match before it, its own, and a hash of the ``value`` in
    ``group``; ``kept`` tells whether ``keep`` is true for the value.
    """
    regex = F.lit(pattern)
    found = F.arrays_zip(F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
                         F.split(text, pattern, -1).alias("before"))
    rows = F.transform(F.filter(found, lambda x: x["match"].isNotNull()), lambda x, nth: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), nth.alias("nth"), F.length(x["before"]).alias("before"),
        F.length(x["match"]).alias("length"), F.unhex(F.md5(x["value"])).alias("value"),
        (keep(x["value"]) if keep else F.lit(True)).alias("kept")))
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast(
        "array<struct<kind:int,nth:int,before:int,length:int,value:binary,kept:boolean>>"))


def placed_spans(found: DataFrame, examples: DataFrame) -> DataFrame:
    """``spans`` and ``examples`` of each different text (``text_key``) with a match.

    The lengths of matches and of what lies between them add up to their places.
    All steps after the first work within a text, on rows in order.
    """
    rows = found.where("size(matches) > 0").groupBy("text_key").agg(F.first("matches").alias("matches")).select(
        "text_key", F.explode("matches").alias("m")).select("text_key", "m.*")
    so_far = Window.partitionBy("text_key", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("before") + F.col("length")).over(so_far).cast("int")).where("kept").select(
        "text_key", (F.col("end") - F.col("length")).alias("start"), "kind", "end", "value")
    rows = rows.join(broadcast_if_small(examples.select("value", F.lit(True).alias("copied"))), "value", "left").withColumn(
        "copied", F.coalesce("copied", F.lit(False)))

    listed_kind = F.col("kind") < KINDS.index("owned")
    text = Window.partitionBy("text_key")
    rows = rows.withColumns({"end_before": F.max(F.when(listed_kind, F.col("end"))).over(text.orderBy("start")),
                             "start_after": F.min(F.when(listed_kind, F.col("start"))).over(text.orderBy(F.desc("start")))})
    alone = (F.coalesce("end_before", "start") <= F.col("start")) & (F.coalesce("start_after", "end") >= F.col("end"))
    return rows.groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.when(listed_kind | (alone & ~F.col("copied")), F.struct(
            "start", "kind", "end", "value", "copied")))).alias("spans"),
        F.collect_set(F.when(F.col("copied"), F.col("value"))).alias("examples"))


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Spans that look like secrets in every document, marked by ownership.

    Columns: ``doc_id``, ``spans`` (array of ``start``, ``kind`` as a place in
    :data:`KINDS`, ``end``, ``value``, a hash, and ``copied``) and ``examples``, the
    values in the text that at least ``example_owners`` owners hold; such spans are
    ``copied``.  Positions are code points, the end exclusive.  Assignments,
    access keys and hexadecimal strings are always listed.  Other long mixed
    strings are added only if few owners hold them and no listed span overlaps
    them.  A NULL text is empty; documents with a NULL owner share one owner.

    Values are counted over the whole corpus by distinct repositories and
    owners.  Counting shrinks to one row per value, owner and repository in
    each task first, so an example in most documents makes no large group.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.unhex(F.md5(whole.cast("binary"))).alias("text_key"),
        F.concat(matches(whole, "assign", ASSIGN, 2, lambda x: F.length(x) >= ASSIGN_LEAST),
                 matches(whole, "access", ACCESS), matches(whole, "hex", HEX),
                 matches(whole, "owned", OWNED, keep=lambda x: x.rlike("[0-9]") & x.rlike("[A-Za-z]"))).alias("matches")),
        "secret-matches")

    examples = stored(found.select("owner", "repository", F.explode("matches").alias("m")).where("m.kept")
                      .select("m.value", "owner", "repository").distinct()
                      .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
                      .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
                      .where(F.col("owners") >= example_owners), "secret-examples")
    spans = stored(placed_spans(found, examples), "secret-spans")
    return found.select("doc_id", "text_key").join(broadcast_if_small(spans), "text_key", "left").select(
        "doc_id", *[F.coalesce(c, F.array().cast(spans.schema[c].dataType)).alias(c) for c in ("spans", "examples")])


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def number_of(kind: str) -> Column:
    """How many ``spans`` are of one kind."""
    return F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long")


def document_secrets_from(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers, places and a digest of the secrets in every document, and how
    many of them are widely copied examples."""
    base = F.filter("spans", lambda x: x["kind"] < KINDS.index("owned"))
    return secret_spans(documents_in(spark, folder)).select(
        "doc_id",
        *[number_of(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x["copied"])).cast("long").alias("n_examples"))
