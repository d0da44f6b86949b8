"""Connected components of a graph given as links, with joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitrep.operators.latest import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) of every node in
    ``links`` (columns ``a``, ``b``; NULLs and loops are ignored) but the roots.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to the smaller ones.  The number
    of links never grows, and a node with very many neighbours is only ever
    reduced to their minimum."""
    now = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .distinct(), "links")
    state = None
    while True:
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lower, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u <> v").distinct())
        now = materialize(small, "links")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
