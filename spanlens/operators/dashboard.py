"""The whole dashboard at one instant: a row per service with all that its panel shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.functions.health import latency_traffic_status
from spanlens.operators.metrics import TREND_SCHEMA, filled_snapshot, service_snapshots, service_trends
from spanlens.operators.topology import NEIGHBOUR_TYPE, graph_services, nested_neighbours
from spanlens.session import stored

TREND_TYPE = ("array<struct<timestamp:timestamp,time_text:string,latency_p95:double,"
              "avg_duration_ms:double,error_count:bigint,request_count:bigint>>")


def dashboard_snapshot(traces: DataFrame, edges: DataFrame, as_of, r: str = "1h") -> DataFrame:
    """Every named service that has a current span or is in the edges, with its health,
    current and baseline snapshots, minute trend and neighbours.

    A service without current spans is healthy, with zero requests and an empty trend.  Trend
    points carry their minute as ``HH:mm`` in UTC.
    """
    shots = stored(service_snapshots(traces, as_of, r), "service-snapshots")
    health = shots.where(F.col("current").isNotNull()).select("service_name", latency_traffic_status(
        F.col("current.latency_p50"), F.col("baseline.latency_p50"),
        F.col("current.request_count"), F.col("baseline.request_count")).alias("health_status"))
    names = health.select("service_name").union(
        graph_services(edges).where(F.col("service_name").isNotNull())).distinct()
    points = F.transform("trends", lambda x: F.struct(
        x["timestamp"].alias("timestamp"),
        F.date_format(F.to_utc_timestamp(x["timestamp"], F.current_timezone()), "HH:mm").alias("time_text"),
        *[x[c].alias(c) for c, _ in TREND_SCHEMA if c != "timestamp"]))
    joined = names
    for part in (health, shots, service_trends(traces, as_of, r), nested_neighbours(edges, health)):
        joined = joined.join(part, "service_name", "left")
    return joined.select(
        "service_name", F.coalesce("health_status", F.lit("healthy")).alias("health_status"),
        filled_snapshot("current"), filled_snapshot("baseline"),
        F.coalesce(points, F.array()).cast(TREND_TYPE).alias("trends"),
        *[F.coalesce(side, F.array()).cast(NEIGHBOUR_TYPE).alias(side) for side in ("inbound", "outbound")])
