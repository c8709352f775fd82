"""Connected components of a large edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.packing import stage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest node it knows."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("peer"))
    if larger:
        both = both.union(edges.select("b", "a"))
    lowest = both.groupBy("node").agg(F.least(F.min("peer"), F.col("node")).alias("low"))
    tied = both.join(lowest, "node")
    tied = tied.where("peer > node") if larger else tied
    out = tied.select(F.col("peer").alias("a"), F.col("low").alias("b"))
    if not larger:
        out = out.union(lowest.select(F.col("node"), "low"))
    return out.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is named by its smallest node.

    Each round contracts every neighbourhood to a star around its smallest member, so the rounds grow with the
    logarithm of the longest chain. NULL ends and loops are ignored; an empty table has no components.
    """
    current = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    before = None
    while True:
        current = stage(_stars(_stars(current, larger=True), larger=False), "edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        before = now
