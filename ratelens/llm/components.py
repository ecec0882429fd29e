"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node of the links ``a``, ``b``.

    In each round every node moves to the first of its neighbours in an order drawn anew, and links between nodes that met
    vanish. Long chains shrink by a constant share a round, like stars, so the rounds grow with the logarithm
    of the graph. Each round is stored; no link is ever held by the driver.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    at = None
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = lambda node: F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("drawn"), F.col(node).alias("node"))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("b"))
        moves = stored(first.select("a", F.least(order("a"), F.col("b"))["node"].alias("to")), "moves")
        again = moves.select(F.col("a").alias("to"), F.col("to").alias("then"))
        moves = stored(moves.join(again, "to").select("a", F.col("then").alias("to")), "moves")
        if at is None:
            at = moves.withColumnRenamed("a", "node")
        else:
            moved = at.join(moves.select(F.col("a").alias("to"), F.col("to").alias("then")), "to", "left")
            at = stored(moved.select("node", F.coalesce("then", "to").alias("to")), "nodes")
        ends = edges.join(moves, "a").select("b", F.col("to").alias("new_a"))
        ends = ends.join(moves.withColumnRenamed("a", "b"), "b").select(F.col("new_a").alias("a"), F.col("to").alias("b"))
        edges = stored(ends.where("a <> b").distinct(), "links")
    if at is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = at.groupBy("to").agg(F.min("node").alias("component"))
    return at.join(smallest, "to").select("node", "component")
