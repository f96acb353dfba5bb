"""Root-cause suggestions for degraded services.

For each service in a degraded state, every service it depends on (directly or through
others) is a candidate.  Candidates are ranked by their own health, how much their
median latency and error rate moved against the baseline, how many of the degraded
service's calls into them failed in the current range (direct parent -> child span
links), and how close they are in the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlens.functions.frames import conform
from spanlens.functions.timerange import current_start, ts_lit
from spanlens.operators.health import multi_range_health
from spanlens.operators.metrics import error_flag
from spanlens.operators.reach import multi_source_reach
from spanlens.operators.spans import distinct_span_rows

# Weight of a candidate's own health state in its score.
STATUS_WEIGHT = {"critical": 2.0, "warning": 1.0, "healthy": 0.0}

ROOT_CAUSE_SCHEMA = [("service_name", "string"), ("candidate", "string"), ("hops", "int"),
                     ("candidate_health", "string"), ("candidate_error_rate", "double"),
                     ("latency_change_pct", "double"), ("failed_calls", "bigint"),
                     ("calls", "bigint"), ("score", "double"), ("rank", "int")]


def call_failures(spans: DataFrame, since) -> DataFrame:
    """Per (caller service, callee service): calls and failed calls in spans from ``since``."""
    rows = distinct_span_rows(spans.where(F.col("start_time") >= ts_lit(since))).where(
        F.col("service_name").isNotNull())
    parents = rows.select("trace_id", F.col("span_id").alias("link"), F.col("service_name").alias("caller"))
    parents = parents.groupBy("trace_id", "link", "caller").agg(F.count(F.lit(1)).alias("np"))
    children = (rows.where(F.col("parent_span_id").isNotNull())
                .groupBy("trace_id", F.col("parent_span_id").alias("link"), F.col("service_name").alias("callee"))
                .agg(F.count(F.lit(1)).alias("nc"), F.sum(error_flag()).alias("ne")))
    pairs = children.join(parents, ["trace_id", "link"]).select(
        "caller", "callee", (F.col("nc") * F.col("np")).alias("calls"), (F.col("ne") * F.col("np")).alias("failed_calls"))
    # A span that names itself as its parent meets itself in the join; that is no call.
    itself = rows.where(F.col("parent_span_id") == F.col("span_id")).select(
        F.col("service_name").alias("caller"), F.col("service_name").alias("callee"),
        F.lit(-1).alias("calls"), (-error_flag()).alias("failed_calls"))
    return pairs.unionByName(itself).groupBy("caller", "callee").agg(
        F.sum("calls").alias("calls"), F.sum("failed_calls").alias("failed_calls")).where(F.col("calls") > 0)


def root_cause_candidates(traces: DataFrame, edges: DataFrame, spans: DataFrame, as_of,
                          r: str = "1h", degraded: tuple[str, ...] = ("critical",)) -> DataFrame:
    """Ranked candidate causes for every service whose health is in ``degraded``."""
    health = (multi_range_health(traces, as_of, [r], with_baseline_columns=True)
              .where(F.col("service_name").isNotNull()))
    targets = health.where(F.col("health_status").isin(list(degraded))).select(
        F.col("service_name").alias("origin"))
    reach = multi_source_reach(edges, targets, "downstream")
    # The degraded service itself is a candidate at distance 0.
    cands = reach.unionByName(targets.select("origin", F.col("origin").alias("service_name"),
                                             F.lit(0).alias("hops")))
    cands = cands.groupBy("origin", "service_name").agg(F.min("hops").alias("hops"))
    h = health.select(F.col("service_name"), F.col("health_status").alias("candidate_health"),
                      F.col("error_rate").alias("candidate_error_rate"),
                      (F.when(F.col("baseline_p50") != 0,
                              (F.col("current_latency_p50") - F.col("baseline_p50")) / F.col("baseline_p50") * 100))
                      .alias("latency_change_pct"))
    failures = call_failures(spans, current_start(as_of, r))
    joined = (cands.join(h, "service_name", "left")
              .join(failures, (F.col("origin") == failures["caller"]) & (F.col("service_name") == failures["callee"]),
                    "left"))
    weight = F.coalesce(*[F.when(F.col("candidate_health") == s, F.lit(w)) for s, w in STATUS_WEIGHT.items()],
                        F.lit(0.0))
    fail_share = F.coalesce(F.col("failed_calls") / F.col("calls"), F.lit(0.0))
    rise = F.greatest(F.coalesce(F.col("latency_change_pct"), F.lit(0.0)), F.lit(0.0)) / 100
    score = (weight + F.coalesce(F.col("candidate_error_rate"), F.lit(0.0)) * 10 + fail_share * 5 + rise) / (
        F.col("hops") + 1)
    w = Window.partitionBy("origin").orderBy(F.col("score").desc(), F.col("service_name").asc())
    out = (joined.withColumn("score", score)
           .withColumn("rank", F.row_number().over(w))
           .select(F.col("origin").alias("service_name"), F.col("service_name").alias("candidate"), "hops",
                   "candidate_health", "candidate_error_rate", "latency_change_pct",
                   F.coalesce("failed_calls", F.lit(0)).alias("failed_calls"),
                   F.coalesce("calls", F.lit(0)).alias("calls"), "score", "rank"))
    return conform(out, ROOT_CAUSE_SCHEMA)
