"""Connected components of a link table, found by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.sources.publish import kept


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it is connected to.

    Each pass points every node at its smallest neighbour, records the move and
    rewrites the links between the nodes pointed at. Only nodes smaller than all
    their neighbours remain, so a few passes suffice even for long chains. Links
    and labels stay in tables; the driver only learns whether links are left.
    """
    links = kept(_ordered(links), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = kept(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("next")), "moves")
        # A node's own move may point at a node that moves too: follow it once more.
        hop = moves.select(F.col("node").alias("next"), F.col("next").alias("after"))
        moves = moves.join(hop, "next", "left").select("node", F.coalesce("after", "next").alias("next"))
        moves = kept(moves, "moves")
        if labels is None:
            labels = moves.select("node", F.col("next").alias("component"))
        else:
            step = moves.select(F.col("node").alias("component"), "next")
            labels = labels.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
            labels = kept(labels, "labels")
        left, right = (moves.select(F.col("node").alias(c), F.col("next").alias(f"{c}_next")) for c in "ab")
        links = links.join(left, "a").join(right, "b").select(F.col("a_next").alias("a"), F.col("b_next").alias("b"))
        links = kept(_ordered(links), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first, without links of a node to itself."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
