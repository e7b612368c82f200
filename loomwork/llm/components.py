"""Connected components of a link table, without collecting any part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(links: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest of itself and its partners ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected link table with their component.

    ``links`` has two bigint columns ``a`` and ``b``; nulls and self-links are
    ignored. Returns ``node`` and ``root``, the smallest node reachable; nodes
    without links to others do not appear. An empty table gives an empty one.

    Alternating star contraction: every node hands its larger partners, then
    its smaller ones, to the smallest node it knows, until only stars around
    each component's smallest node remain. That takes a number of rounds that
    grows with the logarithm of the longest path. Each round is checkpointed,
    so lineage stays short and a lost executor repeats one round at most.
    """
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_nearest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        low = _nearest(large)
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        links = small.checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
