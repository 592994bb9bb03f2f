"""Connected components of a graph given by its links, as joins and groupings.

Each round hangs every node's neighbours on the smallest node it knows: first
the larger neighbours, then the smaller ones. Paths shrink to stars in a number
of rounds that grows with the logarithm of their length. Every round is
written to the shared scratch folder, which cuts its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.session import materialise


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on its smallest one.
    Links run from the smaller node ``a`` to the larger node ``b``."""
    if larger:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = links.join(least, "a").select(F.col("least").alias("a"), "b")
    else:
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        joined = links.join(least, "b")
        hung = joined.select(F.col("least").alias("a"), F.col("a").alias("b")).union(least.select(F.col("least").alias("a"), "b"))
    return hung.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node
    in ``links`` (a, b) that isn't itself a root."""
    now = materialise(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while True:
        after = materialise(_hang(_hang(now, larger=True), larger=False), "links")
        # Stars are final: no node has two roots, and no root is hung on another.
        tangled = after.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("b")
        chained = after.join(after.select(F.col("b").alias("hung")).distinct(), F.col("a") == F.col("hung"), "left_semi").select("b")
        if tangled.union(chained).isEmpty():
            return after.select(F.col("b").alias("node"), F.col("a").alias("root"))
        now = after
