"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from orderlens.sources.scratch import saved



def _with_least(pairs: DataFrame) -> DataFrame:
    """Pairs (node, other) with the smallest ``other`` of the node."""
    return pairs.join(pairs.groupBy("node").agg(F.min("other").alias("least")), "node")


def _links(pairs: DataFrame) -> DataFrame:
    """Distinct links, each from its larger node to its smaller one."""
    return pairs.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``links`` (a, b).

    Each round links the larger neighbours of a node to its smallest one, then
    its smaller neighbours, until nothing changes: the number of rounds grows
    with the logarithm of the longest chain, and links never multiply.
    """
    pairs, before = saved(_links(links.select(F.col("a").alias("node"), F.col("b").alias("other")))), None
    while (now := pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = pairs.union(pairs.select("other", "node"))
        larger = _links(_with_least(both).where("other > node")
                        .select(F.col("other").alias("node"), F.least("least", "node").alias("other")))
        pairs = saved(_links(_with_least(larger).select(F.explode(F.array("node", "other")).alias("node"),
                                                        F.col("least").alias("other"))))
    return pairs.select("node", F.col("other").alias("component")).union(
        pairs.select("other", "other").distinct())
