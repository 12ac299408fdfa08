"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versedex.llm.tables import keep


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``smallest``, the least node reachable from it, of links ``a``, ``b``.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    its least neighbour, until only stars are left; the number of rounds grows
    with the logarithm of the graph.  Each round is written to the shared
    folder.  A node's neighbours are never gathered in one row."""
    edges = keep(links.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("smallest")).distinct(), "links")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("smallest").alias("node"), F.col("node").alias("smallest")))
        larger = _hang(both.toDF("node", "near"), F.col("near") > F.col("node"))
        edges = keep(_hang(larger.toDF("node", "near"), F.lit(True)), "links")
    return edges


def _hang(near: DataFrame, moved) -> DataFrame:
    """Hang each node, and those of its neighbours that are ``moved``, on its least neighbour."""
    least = near.groupBy("node").agg(F.min("near").alias("least")).select(
        "node", F.least("node", "least").alias("smallest"))
    hung = near.join(least, "node").filter(moved).select(F.col("near").alias("node"), "smallest")
    return hung.unionByName(least).filter("node <> smallest").select(
        F.greatest("node", "smallest").alias("node"), F.least("node", "smallest").alias("smallest")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges changes."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "smallest")),
                           F.bit_xor(F.xxhash64("smallest", "node"))).first())
