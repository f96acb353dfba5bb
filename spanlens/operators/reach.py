"""Transitive reach over the service graph, by breadth-first search.

Most service graphs have so few distinct edges that every worker can hold them all: then each
origin is searched in one go.  Otherwise the search is a series of joins: the frontier of each
step is joined with the distinct edge list.  A few steps make one job;
after it, new nodes are kept by an anti join against those already reached, so each node
enters once at its shortest hop count.  The search ends when the last step of a job finds no
new node.  Each job's result is stored in the shared scratch folder, so that plans stay short
whatever the depth of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spanlens.functions.frames import conform
from spanlens.operators.health import service_health
from spanlens.session import stored

REACH_SCHEMA = [("service_name", "string"), ("hops", "int")]
# Steps of the search that one job takes.
STEPS_AT_ONCE = 4
# Distinct edges (some 100 bytes each) that every worker may hold.
SHARED_EDGES = 100_000


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Directed edges (src, dst) with both ends named, one per pair."""
    return (edges.where(F.col("source_service").isNotNull() & F.col("target_service").isNotNull())
            .select(F.col("source_service").alias("src"), F.col("target_service").alias("dst"))
            .distinct())


def multi_source_reach(edges: DataFrame, sources: DataFrame, direction: str = "downstream",
                       max_steps: int | None = None, shared_edges: int = SHARED_EDGES) -> DataFrame:
    """For every (origin) in ``sources``: each node reachable in one or more steps with
    its shortest hop count.  ``direction='upstream'`` walks edges backwards.

    Returns (origin, service_name, hops).  A graph of up to ``shared_edges`` distinct edges is
    handed to all workers; a larger one is searched by joins.
    """
    e = distinct_edges(edges)
    if direction == "upstream":
        e = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    elif direction != "downstream":
        raise ValueError("direction must be 'downstream' or 'upstream'")
    e = stored(e, "reach-edges")
    origins = sources.select("origin").distinct()
    near = e.limit(shared_edges + 1).collect()
    if len(near) <= shared_edges:
        return _reach_of_shared_edges(near, origins, max_steps)
    return _reach_by_joins(e, origins, max_steps)


def _reach_of_shared_edges(edges: list[Row], origins: DataFrame, max_steps: int | None) -> DataFrame:
    """The search over a graph that each worker holds; every task takes some of the origins."""
    ahead: dict[str, list[str]] = {}
    for edge in edges:
        ahead.setdefault(edge["src"], []).append(edge["dst"])
    shared = origins.sparkSession.sparkContext.broadcast(ahead)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for origin in batch.column("origin").to_pylist():
                hops: dict[str, int] = {}
                frontier, step = [origin], 0
                while frontier and step != max_steps:
                    step += 1
                    frontier = list({node for at in frontier for node in shared.value.get(at, ())} - hops.keys())
                    hops.update(dict.fromkeys(frontier, step))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([origin] * len(hops), pa.string()), pa.array(list(hops), pa.string()),
                     pa.array(list(hops.values()), pa.int32())], names=["origin", "service_name", "hops"])

    return origins.mapInArrow(search, "origin string, service_name string, hops int")


def _reach_by_joins(e: DataFrame, origins: DataFrame, max_steps: int | None) -> DataFrame:
    """The search over a graph of any size."""
    frontier = origins.withColumn("node", F.col("origin"))
    reached, step = None, 0
    while max_steps is None or step < max_steps:
        ahead = []
        for _ in range(STEPS_AT_ONCE if max_steps is None else min(STEPS_AT_ONCE, max_steps - step)):
            step += 1
            frontier = frontier.join(e, frontier["node"] == e["src"]).select("origin", F.col("dst").alias("node")).distinct()
            ahead.append(frontier.withColumn("hops", F.lit(step)))
        new = reduce(DataFrame.unionByName, ahead).groupBy("origin", "node").agg(F.min("hops").alias("hops"))
        if reached is not None:
            new = new.join(reached.select("origin", "node"), ["origin", "node"], "left_anti")
        new = stored(new, "reach")
        reached = new if reached is None else reached.unionByName(new)
        frontier = new.where(F.col("hops") == step).drop("hops")
        if frontier.isEmpty():
            break
    if reached is None:
        reached = frontier.withColumn("hops", F.lit(0)).limit(0)
    return reached.select("origin", F.col("node").alias("service_name"), "hops")


def downstream_reach(edges: DataFrame, service: str) -> DataFrame:
    """Services ``service`` depends on directly or transitively, with shortest hops."""
    spark = edges.sparkSession
    src = spark.createDataFrame([(service,)], "origin string")
    return conform(multi_source_reach(edges, src, "downstream"), REACH_SCHEMA)


def upstream_impact(edges: DataFrame, service: str) -> DataFrame:
    """Services that reach ``service`` (would feel its failure), with shortest hops."""
    spark = edges.sparkSession
    src = spark.createDataFrame([(service,)], "origin string")
    return conform(multi_source_reach(edges, src, "upstream"), REACH_SCHEMA)


CRITICAL_IMPACT_SCHEMA = [("service_name", "string"), ("impacted_count", "bigint"),
                          ("direct_callers", "bigint"), ("max_hops", "int")]


def critical_impact(traces: DataFrame, edges: DataFrame, as_of, r: str = "1h") -> DataFrame:
    """For each critical service, how many services depend on it transitively.

    All critical services are searched together (one multi-origin search), not one by one.
    """
    crit = (service_health(traces, as_of, r)
            .where((F.col("health_status") == "critical") & F.col("service_name").isNotNull())
            .select(F.col("service_name").alias("origin")))
    crit = stored(crit, "critical-services")
    reach = multi_source_reach(edges, crit, "upstream").where(F.col("service_name") != F.col("origin"))
    agg = reach.groupBy("origin").agg(
        F.count(F.lit(1)).alias("impacted_count"),
        F.sum(F.when(F.col("hops") == 1, 1).otherwise(0)).alias("direct_callers"),
        F.max("hops").alias("max_hops"))
    out = crit.join(agg, "origin", "left").select(
        F.col("origin").alias("service_name"),
        F.coalesce("impacted_count", F.lit(0)).alias("impacted_count"),
        F.coalesce("direct_callers", F.lit(0)).alias("direct_callers"), "max_hops")
    return conform(out, CRITICAL_IMPACT_SCHEMA)
