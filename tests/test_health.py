"""Service health rules on hand-made traces, including odd rows."""

from datetime import datetime, timedelta, timezone

import pytest

from spanlens.operators.health import (filter_services, service_health, service_health_by_error_rate,
                                       service_list_display, sort_services)
from spanlens.operators.metrics import change_label, metrics_comparison, service_snapshot

AS_OF = datetime(2026, 12, 2, tzinfo=timezone.utc)
SCHEMA = ("trace_id string, trace_start timestamp, "
          "span_details array<struct<service_name:string,duration_ms:double,is_error:boolean>>, "
          "services_involved array<string>, total_trace_duration_ms double, span_count bigint")


def t(minutes_before):
    return AS_OF - timedelta(minutes=minutes_before)


@pytest.fixture(scope="module")
def traces(spark):
    rows = [
        # current-only service: healthy with no baseline
        ("a1", t(10), [("solo", 5.0, False)], ["solo"], 5.0, 1),
        # slower now than before: critical
        ("b1", t(10), [("slow", 20.0, True), ("slow", 30.0, None)], ["slow"], 50.0, 2),
        ("b2", t(70), [("slow", 10.0, False)], ["slow"], 10.0, 1),
        # same median, more requests: warning
        ("c1", t(5), [("busy", 10.0, False), ("busy", 10.0, False)], ["busy"], 20.0, 2),
        ("c2", t(90), [("busy", 10.0, False)], ["busy"], 10.0, 1),
        # baseline only: absent
        ("d1", t(100), [("gone", 1.0, False)], ["gone"], 1.0, 1),
        # exactly on the current bound (current) and the baseline bound (baseline)
        ("e1", t(60), [("edge", 4.0, False)], ["edge"], 4.0, 1),
        ("e2", t(120), [("edge", 4.0, False)], ["edge"], 4.0, 1),
        # future trace (clock skew) counts as current; null service; null duration; name with a quote
        ("f1", AS_OF + timedelta(minutes=20), [(None, 2.0, True), ("o'hare ", None, False)], None, None, 2),
        # null and empty span_details, null trace_start: no span rows
        ("g1", t(1), None, None, None, 0),
        ("g2", t(1), [], [], None, 0),
        ("g3", None, [("solo", 99.0, True)], ["solo"], 99.0, 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _by_name(df):
    return {r.service_name: r for r in df.collect()}


def test_health_rules(traces):
    h = _by_name(service_health(traces, AS_OF, "1h"))
    assert set(h) == {"solo", "slow", "busy", "edge", None, "o'hare "}
    assert h["solo"].health_status == "healthy" and h["solo"].request_count == 1
    assert h["slow"].health_status == "critical"
    assert h["slow"].current_latency_p50 == 25.0 and h["slow"].error_count == 1
    assert h["busy"].health_status == "warning"
    assert h["edge"].health_status == "healthy"
    assert h[None].health_status == "healthy" and h[None].error_rate == 1.0
    assert h["o'hare "].current_latency_p50 is None and h["o'hare "].request_count == 1
    assert h["busy"].requests_per_second == pytest.approx(2 / 3600)


def test_error_rate_rule(traces):
    h = _by_name(service_health_by_error_rate(traces, AS_OF, "1h"))
    assert h["slow"].health_status == "critical" and h["solo"].health_status == "healthy"


def test_sort_filter_display(traces):
    h = service_health(traces, AS_OF, "1h")
    ranked = {r.service_name: r.rank for r in sort_services(h, "error_rate", "desc").collect()}
    assert ranked[None] == 1 and ranked["slow"] == 2
    kept = {r.service_name for r in filter_services(h, "^s", ["critical", "healthy"], 0.0, 1).collect()}
    assert kept == {"solo", "slow"}
    d = {r.service_name: r for r in service_list_display(h).collect()}
    assert d["slow"].p50_text == "25.00" and d["slow"].error_rate_text == "50.00%"
    assert d["o'hare "].p50_text is None and d["busy"].requests_text == "2"


def test_snapshot_of_unknown_service(traces):
    row = service_snapshot(traces, "nobody", AS_OF, "1h").collect()
    assert len(row) == 1 and row[0].request_count == 0 and row[0].latency_p50 is None
    assert row[0].error_count is None and row[0].requests_per_second is None


def test_comparison_labels(spark, traces):
    cmp = {r.metric: r for r in metrics_comparison(traces, "slow", AS_OF, "1h").collect()}
    assert cmp["latency_p50"].label == "+150.0%" and cmp["latency_p50"].direction == "worse"
    df = spark.createDataFrame([(0.99,), (1.0,), (-4.0,), (12.25,), (-0.5,), (None,)], "p double")
    labels = [r[0] for r in df.select(change_label(df.p)).collect()]
    assert labels == ["~", "+1.0%", "-4.0%", "+12.3%", "~", None]
