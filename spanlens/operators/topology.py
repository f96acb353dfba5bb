"""Service dependency topology: neighbours with health, the service graph, edge
summaries and transitive reach.

Edges come from the dependency table (``source_service``, ``target_service``,
``call_count``), one row per collector snapshot, so a pair repeats; operators that show
rows keep repeats, and ``edge_totals`` collapses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.functions.frames import conform
from spanlens.operators.health import service_health, service_health_by_error_rate

DEPENDENCY_SCHEMA = [("direction", "string"), ("service_name", "string"),
                     ("call_count", "bigint"), ("health_status", "string")]


def _health_lookup(health: DataFrame, prefix: str) -> DataFrame:
    return health.where(F.col("service_name").isNotNull()).select(
        F.col("service_name").alias(f"{prefix}_name"),
        F.col("health_status").alias(f"{prefix}_health"))


def neighbour_rows(edges: DataFrame, health: DataFrame) -> DataFrame:
    """Every edge row seen from both ends: (service, direction, neighbour, call_count,
    neighbour health or 'unknown').  The health table has one row per service."""
    h = _health_lookup(health, "n")
    inbound = edges.select(F.col("target_service").alias("service"), F.lit("inbound").alias("direction"),
                           F.col("source_service").alias("neighbour"), "call_count")
    outbound = edges.select(F.col("source_service").alias("service"), F.lit("outbound").alias("direction"),
                            F.col("target_service").alias("neighbour"), "call_count")
    both = inbound.unionByName(outbound)
    return (both.join(h, both["neighbour"] == h["n_name"], "left")
            .select("service", "direction", "neighbour", "call_count",
                    F.coalesce(F.col("n_health"), F.lit("unknown")).alias("health_status")))


def service_dependencies(traces: DataFrame, edges: DataFrame, service: str, as_of,
                         r: str = "1h") -> DataFrame:
    """Inbound and outbound edge rows of one service with the neighbour's health.

    Health is that of ``r`` (one hour by default) at ``as_of``; 'unknown' when missing.
    Repeated rows stay separate; a self-loop gives one inbound and one outbound row.
    """
    mine = edges.where((F.col("source_service") == F.lit(service)) | (F.col("target_service") == F.lit(service)))
    rows = neighbour_rows(mine, service_health(traces, as_of, r)).where(F.col("service") == F.lit(service))
    return conform(rows.select("direction", F.col("neighbour").alias("service_name"), "call_count",
                               "health_status"), DEPENDENCY_SCHEMA)


NEIGHBOUR_TYPE = "array<struct<service_name:string,call_count:bigint,health_status:string>>"


def nested_dependencies(traces: DataFrame, edges: DataFrame, as_of, r: str = "1h") -> DataFrame:
    """For every service named in the edges, sorted arrays of its inbound and outbound
    neighbours (call_count desc nulls last, then name, then health)."""
    return nested_neighbours(edges, service_health(traces, as_of, r))


def nested_neighbours(edges: DataFrame, health: DataFrame) -> DataFrame:
    """``nested_dependencies`` with given health rows (service_name, health_status)."""
    rows = neighbour_rows(edges, health).where(F.col("service").isNotNull())
    item = F.struct(
        F.col("call_count").isNull().alias("k0"), (-F.col("call_count")).alias("k1"),
        F.col("neighbour").alias("k2"), F.col("health_status").alias("k3"),
        F.struct(F.col("neighbour").alias("service_name"), "call_count", "health_status").alias("v"))
    grouped = rows.groupBy("service").agg(
        F.array_sort(F.collect_list(F.when(F.col("direction") == "inbound", item))).alias("i"),
        F.array_sort(F.collect_list(F.when(F.col("direction") == "outbound", item))).alias("o"))
    return grouped.select(
        F.col("service").alias("service_name"),
        F.transform("i", lambda x: x["v"]).cast(NEIGHBOUR_TYPE).alias("inbound"),
        F.transform("o", lambda x: x["v"]).cast(NEIGHBOUR_TYPE).alias("outbound"))


def graph_services(edges: DataFrame) -> DataFrame:
    """Distinct names among callers and callees (a null name is one row)."""
    return (edges.select(F.col("source_service").alias("service_name"))
            .union(edges.select(F.col("target_service").alias("service_name")))
            .distinct())


GRAPH_SCHEMA = [("row_type", "string"), ("id", "string"), ("health", "string"),
                ("errorRate", "double"), ("requestCount", "bigint"), ("source", "string"),
                ("target", "string"), ("callCount", "bigint")]


def dependency_graph(traces: DataFrame, edges: DataFrame, as_of, r: str = "1h") -> DataFrame:
    """Node rows (one per service named in the edges, with health, defaulting to healthy)
    and edge rows (every edge row, not time-filtered) in one tagged table."""
    health = service_health(traces, as_of, r).where(F.col("service_name").isNotNull())
    nodes = graph_services(edges)
    node_rows = (nodes.join(health, nodes["service_name"] == health["service_name"], "left")
                 .select(F.lit("node").alias("row_type"), nodes["service_name"].alias("id"),
                         F.coalesce(health["health_status"], F.lit("healthy")).alias("health"),
                         F.coalesce(health["error_rate"], F.lit(0.0)).alias("errorRate"),
                         F.coalesce(health["request_count"], F.lit(0).cast("long")).alias("requestCount")))
    edge_rows = edges.select(F.lit("edge").alias("row_type"), F.col("source_service").alias("source"),
                             F.col("target_service").alias("target"), F.col("call_count").alias("callCount"))
    return conform(node_rows.unionByName(edge_rows, allowMissingColumns=True), GRAPH_SCHEMA)


EDGE_HEALTH_SCHEMA = [("source_service", "string"), ("target_service", "string"),
                      ("call_count", "bigint"), ("source_health", "string"),
                      ("target_health", "string")]


def edges_with_health(traces: DataFrame, edges: DataFrame, as_of, r: str = "1h") -> DataFrame:
    """Each edge row with the error-rate health of both endpoints (null when unknown)."""
    health = service_health_by_error_rate(traces, as_of, r)
    s = _health_lookup(health, "s")
    t = _health_lookup(health, "t")
    out = (edges.join(s, edges["source_service"] == s["s_name"], "left")
           .join(t, edges["target_service"] == t["t_name"], "left")
           .select("source_service", "target_service", "call_count",
                   F.col("s_health").alias("source_health"), F.col("t_health").alias("target_health")))
    return conform(out, EDGE_HEALTH_SCHEMA)


def dependency_counts(edges: DataFrame) -> DataFrame:
    """Inbound and outbound edge-row counts per non-null service name."""
    ends = (edges.select(F.col("target_service").alias("service_name"), F.lit(1).alias("i"), F.lit(0).alias("o"))
            .unionByName(edges.select(F.col("source_service").alias("service_name"), F.lit(0).alias("i"),
                                      F.lit(1).alias("o"))))
    return (ends.where(F.col("service_name").isNotNull()).groupBy("service_name")
            .agg(F.sum("i").cast("long").alias("inbound_count"), F.sum("o").cast("long").alias("outbound_count")))


EDGE_TOTAL_SCHEMA = [("source_service", "string"), ("target_service", "string"),
                     ("total_calls", "bigint"), ("snapshots", "bigint"),
                     ("first_seen", "timestamp"), ("last_seen", "timestamp")]


def edge_totals(edges: DataFrame) -> DataFrame:
    """One row per caller-callee pair: summed calls, snapshot count, first and last seen."""
    return conform(edges.groupBy("source_service", "target_service").agg(
        F.sum("call_count").alias("total_calls"), F.count(F.lit(1)).alias("snapshots"),
        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen")),
        EDGE_TOTAL_SCHEMA)


EDGE_WEIGHT_SCHEMA = [("source_service", "string"), ("target_service", "string"),
                      ("call_count", "bigint"), ("width", "double")]

# Drawn edge widths span this range, scaled linearly from 0 to the largest call count.
MIN_WIDTH = 1.0
MAX_WIDTH = 8.0


def edge_weights(edges: DataFrame) -> DataFrame:
    """Edge rows with a line width ``1 + 7 * call_count / max`` (max 0 or null -> 1).

    The maximum is a global one-row aggregate joined back to every row, not an unpartitioned
    window, so the rows stay spread over all tasks.
    """
    m = edges.agg(F.max("call_count").alias("m")).select(
        F.when(F.coalesce(F.col("m"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("m")).cast("double").alias("m"))
    out = edges.crossJoin(F.broadcast(m)).select(
        "source_service", "target_service", "call_count",
        (F.lit(MIN_WIDTH) + F.lit(MAX_WIDTH - MIN_WIDTH) * F.col("call_count") / F.col("m")).alias("width"))
    return conform(out, EDGE_WEIGHT_SCHEMA)
