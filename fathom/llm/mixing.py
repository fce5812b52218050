"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.running import running_totals
from fathom.llm.stored import documents_in, stored

#: Size of the mix as a share of all words, and how often a document may recur.
SHARE, PASSES = 1.5, 2
#: Weights dealt to the sources in order of their names.
WEIGHTS = (3, 1, 2)


def word_count(text: str) -> Column:
    """Runs of characters other than white space; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def ticket(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A document's place in its source's shuffled queue, the same on every run."""
    return F.xxhash64(F.lit("mix"), F.col(doc_id), F.col(text))


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``weights`` dealt in turn to the distinct ``source`` values by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
        .cast("double").alias("weight"))


def targets(sizes: DataFrame, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """Add each source's ``target`` to a table of ``source``, ``source_size``, ``weight``.

    The mix holds ``share`` times all words, divided by weight.  No target goes
    above ``passes`` times its source; what that leaves over goes to the others
    by weight.  Sources fill up in order of size over weight, so the level at
    which the rest stand is that of the first source that does not fill up.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    levels = (sizes.withColumn("most", F.col("source_size") * F.lit(float(passes)))
              .withColumn("full_at", F.col("most") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share))
                                    - F.coalesce(F.sum("most").over(filling), F.lit(0.0)))
                          / (F.sum("weight").over(everything)
                             - F.coalesce(F.sum("weight").over(filling), F.lit(0.0)))))
    not_full = F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "source", "level"))
    standing = F.min(not_full).over(everything)["level"]
    return levels.withColumn("target", F.least("most", F.coalesce(F.col("weight") * standing, F.col("most")))) \
        .drop("most", "full_at", "level")


def fair_queue(rows: DataFrame, weights: DataFrame, share: float = SHARE,
               passes: int = PASSES) -> DataFrame:
    """Where each source's queue is cut so that the mix follows the weights.

    ``rows`` has ``source``, ``ticket`` and ``size``; ``weights`` has ``source``
    and a positive ``weight``.  Every document joins its source's queue
    ``passes`` times, in ``ticket`` order each time.  Its virtual finish time
    is the source's words up to the middle of the document over the source's
    weight.  All queues are merged by that time and cut where the mix has
    ``share`` times all words.

    Returns one row per source: ``source``, ``source_size``, ``weight``,
    ``target`` and ``last_tickets``, the last ticket taken in each pass (NULL
    if none), so documents are chosen by comparing tickets, without a shuffle.
    """
    queued = running_totals(rows.select("source", "ticket", "size"), ["ticket"], "size", within=["source"])
    queued = stored(queued, "mix-queue")
    sizes = queued.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("weight_source"), "weight")
    plan = stored(targets(sizes.join(known, F.col("source").eqNullSafe(F.col("weight_source")))
                          .drop("weight_source"), share, passes), "mix-targets")

    weight = plan.select(F.col("source").alias("weight_source"), "weight")
    served = (queued.join(weight, F.col("source").eqNullSafe(F.col("weight_source")))
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
              .select("source", "ticket", "turn", "size",
                      ((F.col("turn") * F.col("size_total") + F.col("size_before") + F.col("size") / 2)
                       / F.col("weight")).alias("finish")))
    merged = running_totals(served, ["finish", "source", "turn", "ticket"], "size")
    taken = merged.where(F.col("size_before") + F.col("size") / 2 <= F.col("size_total") * share / passes)
    lasts = taken.groupBy("source", "turn").agg(F.max("ticket").alias("last_ticket"))
    cuts = lasts.groupBy(F.col("source").alias("cut_source")).agg(
        F.map_from_entries(F.collect_list(F.struct("turn", "last_ticket"))).alias("by_turn"))
    last = F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda turn: F.try_element_at("by_turn", turn))
    return stored(plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
                  .select("source", "source_size", "weight", "target", last.alias("last_tickets")), "mix-cuts")


def times_taken(place: Column, last_tickets: Column) -> Column:
    """How many passes of its source take a document with this ticket."""
    return F.size(F.filter(last_tickets, lambda last: place <= last))


def mix(docs: DataFrame, weights: DataFrame, share: float = SHARE, passes: int = PASSES,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: documents of ``docs``, each as often as the mix takes it.

    All columns are kept.  Documents without words ride along with their
    neighbours in the queue; a NULL source is a source of its own; rows that
    repeat another row share its ticket and are taken together.  An empty
    table gives an empty mix.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                       ticket(doc_id, text).alias("ticket"), word_count(text).alias("size"))
    cuts = fair_queue(rows, weights, share, passes).select(F.col("source").alias("cut_source"), "last_tickets")
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
            .withColumn("times", times_taken(F.col("ticket"), F.col("last_tickets")))
            .where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("turn"))
            .select("row.*"))


def source_mix_from(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources takes of each document."""
    rows = stored(documents_in(spark, folder).select(
        "doc_id", "source", ticket().alias("ticket"), word_count("text").alias("size")), "mix-documents")
    cuts = fair_queue(rows, cyclic_weights(rows)).withColumnRenamed("source", "cut_source")
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * times_taken(F.col("ticket"), F.col("last_tickets"))).alias("taken"),
        "source", "weight")
