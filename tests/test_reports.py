"""Dashboard snapshot, audits, rebuilt tables and own times on made-up spans."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from spanlens.operators.audits import dependency_completeness, metrics_accuracy
from spanlens.operators.dashboard import dashboard_snapshot
from spanlens.operators.health import health_timeline, service_health
from spanlens.operators.latency import latency_breakdown
from spanlens.operators.metrics import metrics_comparison, service_detail, service_snapshot, service_trend
from spanlens.operators.spans import assemble_traces
from spanlens.operators.topology import nested_dependencies
from spanlens.plans.jobs import rebuild_from_spans
from spanlens.sources.tables import SCHEMAS

NOW = "2026-12-01T12:00:00Z"


def span(trace, number, minutes_ago, service, duration, parent=None, operation="GET /", error=False):
    at = datetime(2026, 12, 1, 12) - timedelta(minutes=minutes_ago)
    return (trace, f"{number}", parent, service, operation, at, duration, error, 200, at, None)


@pytest.fixture
def spans(spark):
    rows = [span("t1", 1, 10, "api", 10.0), span("t1", 2, 10, "db", 4.0, parent="1"), span("t1", 2, 10, "db", 4.0, parent="1"),
            span("t2", 1, 10, "api", 30.0, error=True), span("t3", 1, 5, "api", 50.0), span("t4", 1, 80, "api", 5.0),
            span("t4", 3, 80, "old", 5.0, parent="1"), span("t5", 1, 3, None, 1.0), span("t6", 1, 3, "api", -1.0)]
    return spark.createDataFrame(rows, SCHEMAS["spans"])


@pytest.fixture
def calls(spark):
    at = datetime(2026, 12, 1)
    return spark.createDataFrame([("api", "db", 3, at, "c1"), ("api", "db", None, at, "c2"), ("api", "idle", 1, at, "c1"),
                                  (None, "db", 9, at, "c1")], SCHEMAS["service_calls"])


def test_dashboard_has_what_each_panel_shows(spark, spans, calls):
    traces = assemble_traces(spans)
    rows = {r.service_name: r for r in dashboard_snapshot(traces, calls, NOW).collect()}
    assert set(rows) == {"api", "db", "idle"}
    assert rows["api"].health_status == "critical" and rows["idle"].health_status == "healthy"
    neighbours = {r.service_name: r for r in nested_dependencies(traces, calls, NOW).collect()}
    for name, row in rows.items():
        detail = service_detail(traces, name, NOW).first()
        assert (row.current, row.baseline) == (detail.current, detail.baseline)
        assert [p.asDict() | {"time_text": None} for p in row.trends] == [p.asDict() | {"time_text": None} for p in detail.trends]
        assert (row.inbound, row.outbound) == (neighbours[name].inbound, neighbours[name].outbound)
        assert row.current == service_snapshot(traces, name, NOW).first()
        assert row.baseline == service_snapshot(traces, name, NOW, window="baseline").first()
        assert row.trends is not None and len(row.trends) == service_trend(traces, name, NOW).count()
    assert [p.time_text for p in rows["api"].trends] == ["11:50", "11:55", "11:57"]
    assert rows["idle"].current.request_count == 0 and rows["idle"].current.error_count is None


def test_comparison_of_a_service_without_spans_has_all_metrics(spark, spans):
    rows = metrics_comparison(assemble_traces(spans), "nobody", NOW).collect()
    assert len(rows) == 6 and all(r.current is None and r.pct_change is None for r in rows)


def test_completeness_of_the_dependency_table(spans, calls):
    rows = {(r.source_service, r.target_service): tuple(r)[2:] for r in dependency_completeness(calls, spans).collect()}
    assert rows == {("api", "db"): (3, 1, "complete"), ("api", "idle"): (1, 0, "unconfirmed"), ("api", "old"): (None, 1, "missing")}


def test_accuracy_tells_wrong_and_lacking_metrics(spark, spans):
    good = spans.where("duration_ms >= 0 and service_name is not null")
    rows = metrics_accuracy(assemble_traces(good), spans, NOW).collect()
    assert len(rows) == 18 and all(r.accurate for r in rows)
    rows = {(r.service_name, r.metric): r for r in metrics_accuracy(assemble_traces(good.where("trace_id <> 't4'")), spans, NOW).collect()}
    assert rows["api", "request_count"].deviation == 0.25 and not rows["api", "request_count"].accurate
    assert rows["old", "error_count"].shown is None and not rows["old", "error_count"].accurate
    assert rows["db", "error_count"].deviation is None and rows["db", "error_count"].accurate


def test_rebuilt_tables_depend_on_neither_order_nor_repeats(spark, spans, tmp_path):
    once = rebuild_from_spans(spans, str(tmp_path / "once"), NOW)
    for part in ("trace_id > 't2'", "trace_id < 't5'", "true"):
        again = rebuild_from_spans(spans.where(part), str(tmp_path / "again"), NOW)
    assert sorted(map(str, once.collect())) == sorted(map(str, again.collect()))
    found = {r.service_name: (r.request_count, r.callers, r.callees) for r in once.collect()}
    assert found == {"api": (4, 0, 2), "db": (1, 1, 0), "old": (1, 1, 0)}
    assert spark.read.parquet(str(tmp_path / "again/spans_quarantine")).count() == 2


def test_own_time_equals_a_count_of_milliseconds(spark):
    rng = random.Random(5)
    rows = []
    for trace in ("a", "b"):
        for i in range(60):
            at = datetime(2026, 12, 1) + timedelta(milliseconds=rng.randrange(80))
            duration = rng.choice([None, -1.0, math.inf, math.nan]) if rng.random() < 0.1 else float(rng.randrange(40))
            parent = rng.choice([None, str(i % 25), *[str(n) for n in range(25)]])
            rows.append((trace, str(i % 25), parent, rng.choice(["x", "y", None]), rng.choice("pq"), at, duration, None, None, at, f"{i}"))
    got = {(r.service_name, r.operation): r for r in
           latency_breakdown(spark.createDataFrame(rows + rows[:20], SCHEMAS["spans"])).collect()}

    valid = [r for r in rows if r[6] is not None and 0 <= r[6] < math.inf]
    busy = lambda r: range(ms := round((r[5] - datetime(2026, 12, 1)) / timedelta(milliseconds=1)), ms + int(r[6]))
    want = {}
    for r in valid:
        waited = set().union(*[busy(c) for c in valid if c is not r and c[0] == r[0] and c[2] == r[1]])
        n, total, own = want.get((r[3], r[4]), (0, 0, 0))
        want[r[3], r[4]] = (n + 1, total + r[6], own + len(set(busy(r)) - waited))
    assert got.keys() == want.keys()
    whole = sum(own for _, _, own in want.values())
    for key, (n, total, own) in want.items():
        assert (got[key].span_count, got[key].total_ms) == (n, total)
        assert math.isclose(got[key].own_ms, own, abs_tol=1e-9) and math.isclose(got[key].own_share, own / whole, abs_tol=1e-9)
    assert latency_breakdown(spark.createDataFrame([], SCHEMAS["spans"])).count() == 0


def test_timeline_is_the_service_list_of_each_moment(spark):
    rng = random.Random(2)
    spans = [span(f"t{i}", 1, rng.choice([0, 15, 30, 60, 75, 120, *range(0, 300, 7)]), rng.choice(["api", "db", None]),
                  float(rng.randrange(100)), error=rng.random() < 0.2) for i in range(400)]
    traces = assemble_traces(spark.createDataFrame(spans, SCHEMAS["spans"])).cache()
    start = datetime(2026, 12, 1, 9, tzinfo=timezone.utc)
    got = health_timeline(traces, "2026-12-01T09:00:00Z", "2026-12-01T10:30:00Z", "30m", "1h").drop("as_of")
    want = []
    for i in range(4):
        at = start + timedelta(minutes=30 * i)
        want += service_health(traces.where(F.col("trace_start") < F.lit(at)), at, "1h").collect()
    assert want and sorted(map(str, got.collect())) == sorted(map(str, want))
