"""Checks of the stored tables against the raw spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.operators.health import service_health, unpivot_metrics
from spanlens.operators.spans import assemble_traces, clean_spans, derive_service_edges
from spanlens.operators.topology import edge_totals
from spanlens.session import stored


def dependency_completeness(edges: DataFrame, spans: DataFrame) -> DataFrame:
    """Each caller-callee pair of the dependency table or the spans, and whether both have it.

    ``status`` is complete, missing (only in the spans) or unconfirmed (only in the table).
    """
    pair = ["source_service", "target_service"]
    shown = edge_totals(edges).dropna(subset=pair).select(
        *pair, F.col("total_calls").alias("shown"), F.lit(None).cast("long").alias("seen"), F.lit(1).alias("in_table"))
    seen = derive_service_edges(spans).select(
        *pair, F.lit(None).cast("long").alias("shown"), F.col("call_count").alias("seen"), F.lit(0).alias("in_table"))
    both = shown.unionByName(seen).groupBy(*pair).agg(
        F.max("shown").alias("shown_calls"), F.max("seen").alias("seen"), F.max("in_table").alias("in_table"))
    return both.select(
        *pair, "shown_calls", F.coalesce("seen", F.lit(0).cast("long")).alias("seen_calls"),
        F.when(F.col("in_table") == 0, "missing").when(F.col("seen").isNull(), "unconfirmed")
        .otherwise("complete").alias("status"))


AUDITED_METRICS = ["request_count", "error_count", "avg_duration_ms", "current_latency_p50",
                   "current_latency_p95", "current_latency_p99"]
# Largest relative deviation that still counts as accurate.
TOLERANCE = 0.01


def metrics_accuracy(traces: DataFrame, spans: DataFrame, as_of, r: str = "24h") -> DataFrame:
    """Service metrics over the assembled table beside those over traces built from raw spans.

    One row per service on either side, a null name included, and metric.
    """
    rebuilt = stored(assemble_traces(clean_spans(spans)[0]), "rebuilt-traces")
    sides = [unpivot_metrics(service_health(table, as_of, r), ["service_name"], AUDITED_METRICS)
             .withColumn("side", F.lit(side)) for side, table in (("shown", traces), ("raw", rebuilt))]
    both = sides[0].unionByName(sides[1]).groupBy("service_name", "metric").agg(
        *[F.max(F.when(F.col("side") == side, F.col("value"))).alias(side) for side in ("shown", "raw")],
        F.count(F.lit(1)).alias("sides"))
    deviation = F.when(F.col("raw") != 0, F.round(F.abs(F.col("shown") - F.col("raw")) / F.col("raw"), 6))
    same = (F.col("sides") == 2) & F.col("shown").eqNullSafe(F.col("raw"))
    return both.select("service_name", "metric", "shown", "raw", deviation.alias("deviation"),
                       (F.coalesce(deviation <= TOLERANCE, F.lit(False)) | same).alias("accurate"))
