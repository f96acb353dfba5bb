"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (a, b) with its ``component``, the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger neighbours to the
    smallest one it knows, then its smaller neighbours.  The table never holds more rows than
    there are links, and a few rounds do even for long chains.  Each round is checkpointed.
    Loops and repeated links do no harm; links with a null end are ignored.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
             .distinct().checkpoint())
    state = None
    while True:
        edges = _towards_smallest(_towards_smallest(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("node", F.col("to").alias("component"))
    return roots.union(edges.select(F.col("to").alias("node"), F.col("to").alias("component"))).distinct()


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Links (node > to) after every node has passed on its larger or its smaller neighbours."""
    sides = edges
    if larger:
        sides = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = sides.groupBy("node").agg(F.min("to").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    passed = sides.join(smallest, "node")
    if larger:
        return passed.where(F.col("to") > F.col("node")).select(
            F.col("to").alias("node"), F.col("low").alias("to")).distinct()
    moved = passed.where(F.col("to") != F.col("low")).select(
        F.col("to").alias("node"), F.col("low").alias("to"))
    return moved.union(smallest.select("node", F.col("low").alias("to"))).distinct()
