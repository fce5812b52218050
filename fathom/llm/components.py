"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.stored import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every node
    in ``links`` (columns ``a`` and ``b``).

    Each round takes the smallest root among a node's neighbours and then that
    root's own root, so chains shorten by half.  Rounds end when none changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")),
                   "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("root", "near").alias("next"), F.col("root").alias("before"))
        parents = roots.select(F.col("node").alias("parent"), F.col("root").alias("above"))
        moved = stored(lower.join(parents, F.col("next") == F.col("parent"))
                       .select("node", F.least("next", "above").alias("root"), "before"), "roots")
        roots = moved.select("node", "root")
        if moved.where("root < before").isEmpty():
            return roots
