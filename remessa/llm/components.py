"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(pairs: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at the smallest node next to it."""
    lowest = (pairs.select(F.col("node").alias("at"), F.col("low").alias("next"))
              .union(pairs.select("low", "node"))
              .groupBy("at").agg(F.min("next").alias("lowest")))
    return (pairs.join(lowest, F.col("low") == F.col("at"))
            .select("node", F.least("low", "lowest").alias("low")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    lowest = pairs.groupBy("node").agg(F.min("low").alias("lowest"))
    others = (pairs.join(lowest, "node").where("low > lowest")
              .select(F.col("low").alias("node"), F.col("lowest").alias("low")))
    return others.union(lowest).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows ``(node, component)``: every linked node with the smallest node it reaches.

    ``links`` holds one row per undirected link, in columns ``a`` and ``b`` of one
    orderable type. Links with a NULL end, links of a node to itself and repeated
    links change nothing; a node without another link is not returned.

    Large-star and small-star steps alternate until nothing changes, which takes a
    number of rounds logarithmic in the component size. Minima are combined before
    each shuffle, and adaptive execution splits the join of a node with very many
    links. Each round is checkpointed, so lost executors cost one round at most.
    """
    pairs = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"),
                          (F.col(a) != F.col(b)).alias("apart"))
             .where("apart").select("node", "low").distinct().checkpoint())
    state = None
    while True:
        digest = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low")),
                           F.sum(F.xxhash64("low", "node").cast("decimal(38,0)"))).first()
        if digest == state or not digest[0]:
            return pairs.select("node", F.col("low").alias("component"))
        state = digest
        pairs = _small_star(_large_star(pairs)).checkpoint()
