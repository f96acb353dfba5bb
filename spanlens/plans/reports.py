"""Runnable reports: each takes a Spark session and the folder holding the tables.

Every report reads the tables below ``root`` (``{root}/{table}.parquet``) and runs one
operator with the report parameters.  Parameters come from the session configuration
(``spanlens.as_of``, ``spanlens.time_range``, ``spanlens.service`` and the others in
``Params``) and fall back to the defaults below, so a scheduled run sets them with
``--conf`` and an interactive run just calls the function.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.functions.timerange import current_start, to_instant, ts_lit
from spanlens.operators import (anomalies, audits, clusters, dashboard, failures, feedback, health, incidents,
                                latency, logs, metrics, reach, records, root_cause, spans, topology, traces)
from spanlens.plans import corrections, jobs, log_index
from spanlens.session import scratch_path, stored
from spanlens.sources import catalog
from spanlens.sources.tables import SCHEMAS, Tables


@dataclass(frozen=True)
class Params:
    """Report parameters; each can be set as ``spanlens.<name>`` in the session config."""
    as_of: str = "2026-12-02T00:00:00Z"
    time_range: str = "1h"
    service: str = "edge-router"
    upstream_service: str = "ledger-writer"
    compare: str = "edge-router|mobile-gateway|partner's-adapter|no-such-service"
    sort_field: str = "error_rate"
    sort_order: str = "desc"
    name_pattern: str = "api"
    statuses: str = "critical|warning"
    min_error_rate: float = 0.01
    min_requests: int = 10
    timeline_start: str = "2026-11-30T02:00:00Z"
    timeline_end: str = "2026-12-02T00:00:00Z"
    timeline_step: str = "15m"
    anomaly_range: str = "24h"
    anomaly_k: float = 3.0
    anomaly_n: int = 30
    audit_range: str = "24h"
    log_query: str = "error"
    tail_last_seen: int = 1796126400
    tail_query: str = ""
    merge_cutoff: str = "2026-12-01T12:00:00Z"
    score_name: str = "relevance"
    max_results: int = 5
    tag_conditions: str = "tags.environment = prod;status = OK;execution_time_ms > 1000"
    preview_table: str = "spans"
    display_zone: str = "America/New_York"
    release_time: int = 1796126400

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Params":
        values = {}
        for f in fields(cls):
            raw = spark.conf.get(f"spanlens.{f.name}", None)
            if raw is not None:
                values[f.name] = type(f.default)(raw)
        return cls(**values)

    def conditions(self) -> list[tuple[str, str, object]]:
        out = []
        for part in self.tag_conditions.split(";"):
            field, op, value = part.strip().split(" ", 2)
            out.append((field, op, int(value) if field in ("timestamp_ms", "execution_time_ms") else value))
        return out


def _ctx(spark: SparkSession, root: str) -> tuple[Tables, Params]:
    return Tables(spark, root), Params.from_session(spark)


# --- service health -------------------------------------------------------------------

def service_health(spark, root):
    t, p = _ctx(spark, root)
    return health.service_health(t.traces, p.as_of, p.time_range)


def service_health_by_error_rate(spark, root):
    t, p = _ctx(spark, root)
    return health.service_health_by_error_rate(t.traces, p.as_of, p.time_range)


def service_snapshot(spark, root):
    t, p = _ctx(spark, root)
    return metrics.service_snapshot(t.traces, p.service, p.as_of, p.time_range, "current")


def service_snapshot_baseline(spark, root):
    t, p = _ctx(spark, root)
    return metrics.service_snapshot(t.traces, p.service, p.as_of, p.time_range, "baseline")


def service_trend(spark, root):
    t, p = _ctx(spark, root)
    return metrics.service_trend(t.traces, p.service, p.as_of, p.time_range)


def trend_gap_fill(spark, root):
    t, p = _ctx(spark, root)
    return metrics.trend_gap_fill(t.traces, p.service, p.as_of, p.time_range)


def service_detail(spark, root):
    t, p = _ctx(spark, root)
    return metrics.service_detail(t.traces, p.service, p.as_of, p.time_range)


def metrics_comparison(spark, root):
    t, p = _ctx(spark, root)
    return metrics.metrics_comparison(t.traces, p.service, p.as_of, p.time_range)


def sorted_service_list(spark, root):
    t, p = _ctx(spark, root)
    return health.sort_services(health.service_health(t.traces, p.as_of, p.time_range),
                                p.sort_field, p.sort_order)


def filter_services(spark, root):
    t, p = _ctx(spark, root)
    return health.filter_services(health.service_health(t.traces, p.as_of, p.time_range),
                                  p.name_pattern, p.statuses.split("|"), p.min_error_rate, p.min_requests)


def compare_services(spark, root):
    t, p = _ctx(spark, root)
    return health.compare_services(health.service_health(t.traces, p.as_of, p.time_range),
                                   p.compare.split("|"))


def threshold_alerts(spark, root):
    t, p = _ctx(spark, root)
    return health.threshold_alerts(t.traces, t.alert_rules, p.as_of)


def alert_incidents(spark, root):
    """The incident history table, as written."""
    t, _ = _ctx(spark, root)
    return stored(incidents.alert_incidents(t.spans, t.alert_rules, t.app_logs), "alert-incidents")


def health_timeline(spark, root):
    t, p = _ctx(spark, root)
    return health.health_timeline(t.traces, p.timeline_start, p.timeline_end, p.timeline_step, "1h")


def service_list_display(spark, root):
    t, p = _ctx(spark, root)
    return health.service_list_display(health.service_health(t.traces, p.as_of, p.time_range))


def export_health_csv(spark, root):
    t, p = _ctx(spark, root)
    h = health.service_health(t.traces, p.as_of, p.time_range)
    return jobs.export_csv(h, scratch_path(spark, "health-csv"))


def materialize_service_health(spark, root):
    t, p = _ctx(spark, root)
    return jobs.materialize_service_health(t.traces, p.as_of, scratch_path(spark, "health-history"))


def approx_service_percentiles(spark, root):
    t, p = _ctx(spark, root)
    return metrics.approx_service_percentiles(t.traces, p.as_of, p.time_range)


def minute_rollup(spark, root):
    t, _ = _ctx(spark, root)
    stored = jobs.write_minute_rollup(t.traces, scratch_path(spark, "minute-rollup"))
    return stored.select(*[c for c, _ in metrics.ROLLUP_SCHEMA])


def hourly_percentiles_from_rollup(spark, root):
    t, _ = _ctx(spark, root)
    stored = jobs.write_minute_rollup(t.traces, scratch_path(spark, "minute-rollup"))
    return metrics.hourly_percentiles_from_rollup(stored)


def correct_minute_rollup(spark, root):
    """Rollup of the spans known at the cutoff, corrected for those that came later."""
    t, p = _ctx(spark, root)
    traces_path, path = scratch_path(spark, "traces"), scratch_path(spark, "minute-rollup")
    known = t.spans.where(F.col("ingested_at") <= ts_lit(p.merge_cutoff))
    jobs.write_minute_rollup(jobs.write_assembled_traces(known, traces_path), path)
    traces = jobs.merge_late_spans_into(traces_path, t.spans, p.merge_cutoff)
    rollup = corrections.correct_minute_rollup(traces, t.spans, p.merge_cutoff, path)
    return rollup.select(*[c for c, _ in metrics.ROLLUP_SCHEMA])


def correct_health_history(spark, root):
    """Changes that spans after the cutoff make to the health history stored at the cutoff."""
    t, p = _ctx(spark, root)
    traces_path, path = scratch_path(spark, "traces"), scratch_path(spark, "health-timeline")
    grid = (p.timeline_start, min(to_instant(p.timeline_end), to_instant(p.merge_cutoff)), p.timeline_step)
    known = t.spans.where(F.col("ingested_at") <= ts_lit(p.merge_cutoff))
    corrections.write_health_timeline(jobs.write_assembled_traces(known, traces_path), path, *grid)
    traces = jobs.merge_late_spans_into(traces_path, t.spans, p.merge_cutoff)
    return corrections.correct_health_history(traces, t.spans, p.merge_cutoff, path, *grid)


def trend_anomalies(spark, root):
    t, p = _ctx(spark, root)
    return anomalies.trend_anomalies(t.traces, p.as_of, p.anomaly_range, p.anomaly_k, p.anomaly_n)


def metric_anomaly_model(spark, root):
    t, p = _ctx(spark, root)
    return anomalies.metric_anomaly_model(t.traces, p.as_of, p.time_range)


def metrics_accuracy_audit(spark, root):
    t, p = _ctx(spark, root)
    return audits.metrics_accuracy(t.traces, t.spans, p.as_of, p.audit_range)


def dashboard_snapshot(spark, root):
    t, p = _ctx(spark, root)
    return jobs.write_snapshot(dashboard.dashboard_snapshot(t.traces, t.service_calls, p.as_of, p.time_range),
                               scratch_path(spark, "dashboard"))


# --- topology -------------------------------------------------------------------------

def service_dependencies(spark, root):
    t, p = _ctx(spark, root)
    return topology.service_dependencies(t.traces, t.service_calls, p.service, p.as_of)


def dependency_graph(spark, root):
    t, p = _ctx(spark, root)
    return topology.dependency_graph(t.traces, t.service_calls, p.as_of, p.time_range)


def graph_services(spark, root):
    t, _ = _ctx(spark, root)
    return topology.graph_services(t.service_calls)


def edges_with_health(spark, root):
    t, p = _ctx(spark, root)
    return topology.edges_with_health(t.traces, t.service_calls, p.as_of, p.time_range)


def dependency_counts(spark, root):
    t, _ = _ctx(spark, root)
    return topology.dependency_counts(t.service_calls)


def nested_dependencies(spark, root):
    t, p = _ctx(spark, root)
    return topology.nested_dependencies(t.traces, t.service_calls, p.as_of)


def edge_totals(spark, root):
    t, _ = _ctx(spark, root)
    return topology.edge_totals(t.service_calls)


def service_clusters(spark, root):
    t, _ = _ctx(spark, root)
    return clusters.service_clusters(t.service_calls)


def failure_origins(spark, root):
    t, _ = _ctx(spark, root)
    return failures.failure_origins(t.spans)


def edge_weights(spark, root):
    t, _ = _ctx(spark, root)
    return topology.edge_weights(t.service_calls)


def downstream_reach(spark, root):
    t, p = _ctx(spark, root)
    return reach.downstream_reach(t.service_calls, p.service)


def upstream_impact(spark, root):
    t, p = _ctx(spark, root)
    return reach.upstream_impact(t.service_calls, p.upstream_service)


def critical_impact(spark, root):
    t, p = _ctx(spark, root)
    return reach.critical_impact(t.traces, t.service_calls, p.as_of)


def root_cause_candidates(spark, root):
    t, p = _ctx(spark, root)
    return root_cause.root_cause_candidates(t.traces, t.service_calls, t.spans, p.as_of, p.time_range)


def derive_service_edges(spark, root):
    t, _ = _ctx(spark, root)
    return jobs.write_service_edges(t.spans, scratch_path(spark, "service-edges"))


def dependency_completeness_audit(spark, root):
    t, _ = _ctx(spark, root)
    return audits.dependency_completeness(t.service_calls, t.spans)


# --- traces ---------------------------------------------------------------------------

def recent_traces(spark, root):
    t, p = _ctx(spark, root)
    return traces.recent_traces(t.traces, p.as_of, p.time_range)


def recent_traces_for_service(spark, root):
    t, p = _ctx(spark, root)
    return traces.recent_traces(t.traces, p.as_of, p.time_range, service=p.service)


def trace_detail(spark, root):
    t, _ = _ctx(spark, root)
    first_id = t.traces.agg(F.min("trace_id")).first()[0]
    return traces.trace_detail(t.traces, t.spans, first_id)


def trace_list_view(spark, root):
    t, p = _ctx(spark, root)
    return traces.trace_list_view(traces.recent_traces(t.traces, p.as_of, p.time_range))


def service_picker(spark, root):
    t, p = _ctx(spark, root)
    return traces.service_picker(traces.recent_traces(t.traces, p.as_of, p.time_range))


def explode_spans(spark, root):
    t, _ = _ctx(spark, root)
    return spans.explode_spans(t.traces)


def trace_service_count(spark, root):
    t, _ = _ctx(spark, root)
    return traces.trace_service_count(t.traces)


def assemble_traces(spark, root):
    t, _ = _ctx(spark, root)
    return jobs.write_assembled_traces(t.spans, scratch_path(spark, "assembled-traces"))


def trace_lookup_table(spark, root):
    t, p = _ctx(spark, root)
    return jobs.write_trace_lookup(t.traces, t.spans, scratch_path(spark, "trace-lookup"), p.display_zone)


def merge_late_spans(spark, root):
    t, p = _ctx(spark, root)
    path = scratch_path(spark, "merged-traces")
    jobs.write_trace_table(t.traces, path)
    return jobs.merge_late_spans_into(path, t.spans, p.merge_cutoff)


def ingest_spans(spark, root):
    t, _ = _ctx(spark, root)
    good, _bad = jobs.ingest_spans(t.spans, scratch_path(spark, "spans-clean"),
                                   scratch_path(spark, "spans-quarantine"))
    return good.select(*spans.SPAN_COLUMNS, "start_date")


def rebuild_from_raw(spark, root):
    t, p = _ctx(spark, root)
    return jobs.rebuild_from_spans(t.spans, scratch_path(spark, "rebuilt"), p.as_of, p.audit_range)


def latency_breakdown(spark, root):
    t, _ = _ctx(spark, root)
    return latency.latency_breakdown(t.spans)


# --- logs -----------------------------------------------------------------------------

def log_search(spark, root):
    t, p = _ctx(spark, root)
    return logs.log_search(t.app_logs, p.log_query)


def indexed_log_search(spark, root):
    """The same search over a stored and indexed log table."""
    t, p = _ctx(spark, root)
    path, index = scratch_path(spark, "app-logs"), scratch_path(spark, "log-index")
    jobs.append_logs(t.app_logs, path)
    log_index.index_log_files(spark, path, index)
    return log_index.indexed_log_search(spark, path, index, p.log_query)


def log_tail_since(spark, root):
    t, p = _ctx(spark, root)
    return logs.log_tail_since(t.app_logs, p.tail_last_seen, p.tail_query)


def log_high_water_mark(spark, root):
    t, p = _ctx(spark, root)
    return logs.log_high_water_mark(t.app_logs, p.tail_last_seen, p.tail_query)


def error_log_patterns(spark, root):
    t, p = _ctx(spark, root)
    return logs.error_log_patterns(t.app_logs, p.release_time)


def service_error_logs(spark, root):
    t, p = _ctx(spark, root)
    return logs.service_error_logs(t.app_logs, p.service, p.as_of, p.time_range)


# --- recorded model-call traces and feedback ------------------------------------------

def ingest_trace_records(spark, root):
    t, _ = _ctx(spark, root)
    return jobs.upsert_records(t.trace_records, scratch_path(spark, "trace-records"))


def trace_record_search(spark, root):
    t, p = _ctx(spark, root)
    recs = t.trace_records
    return records.trace_record_search(recs, records.most_frequent_experiments(recs, 3), p.max_results)


def trace_records_by_tag(spark, root):
    t, p = _ctx(spark, root)
    return records.trace_records_by_tag(t.trace_records, p.conditions())


def trace_record_span_preview(spark, root):
    t, _ = _ctx(spark, root)
    return records.trace_record_span_preview(t.trace_records)


def record_span_durations(spark, root):
    t, _ = _ctx(spark, root)
    return records.record_span_durations(t.trace_records)


def feedback_summary(spark, root):
    t, _ = _ctx(spark, root)
    return feedback.feedback_summary(t.assessments)


def negative_feedback_cases(spark, root):
    t, _ = _ctx(spark, root)
    return feedback.negative_feedback_cases(t.assessments, t.trace_records)


def mean_score(spark, root):
    t, p = _ctx(spark, root)
    return feedback.mean_score(t.assessments, p.score_name)


def evaluation_dataset(spark, root):
    t, _ = _ctx(spark, root)
    cases = feedback.evaluation_dataset(t.trace_records, t.assessments, t.expectations)
    return jobs.write_evaluation_dataset(cases, scratch_path(spark, "evaluation-dataset"))


def word_overlap_score(spark, root):
    """Responses scored by the words they share with an accepted one."""
    t, _ = _ctx(spark, root)
    return feedback.score_responses(t.trace_records, t.expectations, feedback.word_overlap, "word_overlap")


def experiment_feedback(spark, root):
    t, _ = _ctx(spark, root)
    return feedback.experiment_feedback(t.assessments, t.trace_records)


def model_release_report(spark, root):
    t, _ = _ctx(spark, root)
    return feedback.model_release_report(t.trace_records, t.assessments)


# --- catalog and SQL ------------------------------------------------------------------

def table_preview(spark, root):
    t, p = _ctx(spark, root)
    return catalog.table_preview(t.get(p.preview_table))


def row_count(spark, root):
    t, p = _ctx(spark, root)
    return catalog.row_count(t.get(p.preview_table))


def list_tables(spark, root):
    catalog.register_tables(spark, root, list(SCHEMAS))
    return catalog.list_tables(spark, None)


# A parameterised statement over the span table: spans and errors per service since a time.
SPANS_BY_SERVICE_SQL = """
SELECT service_name, count(*) AS spans,
       sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS errors
FROM spans
WHERE start_time >= :since
GROUP BY service_name
"""


def run_sql(spark, root):
    _, p = _ctx(spark, root)
    catalog.register_tables(spark, root, ["spans", "traces", "service_calls", "app_logs"])
    return catalog.run_sql(spark, SPANS_BY_SERVICE_SQL, {"since": current_start(p.as_of, "24h")})
