"""Connected components of a node/edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import materialize, release


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has ``node``; ``edges`` has ``a`` and ``b`` (undirected).  Each
    round hangs every node's neighbours on its smallest neighbour, first the
    larger ones and then the smaller ones, until each component is a star
    around its smallest node.  A chain of n nodes takes about log n rounds,
    and rounds go on until no edge changes.  Each round's edges are written
    out, so the plan never grows, and the round before is removed.
    """
    stars = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            break
        seen = state
        # A written table lets adaptive execution split the join at a node with very many neighbours.
        least = materialize(_smallest(stars))
        before, stars = stars, materialize(_hang_smaller(_hang_larger(stars, least)))
        release(before, least)
    return (nodes.select("node").join(stars, F.col("node") == F.col("high"), "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node that has a smaller one."""
    return edges.groupBy("high").agg(F.min("low").alias("m"))


def _hang_larger(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest of the node and its neighbours."""
    return (edges.join(least.withColumnRenamed("high", "node"), F.col("low") == F.col("node"), "left")
            .select("high", F.coalesce("m", "low").alias("low")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    least = _smallest(edges)
    hung = edges.join(least, "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return hung.unionByName(least.select("high", F.col("m").alias("low"))).distinct()
