"""Tables extended when windows close: each window once, whatever the batches and restarts."""

import os
import statistics
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from spanlens.sources.tables import SCHEMAS
from spanlens.streaming import closed_windows
from spanlens.streaming.on_time import NEVER, OnTimeSpans
from spanlens.streaming.sinks import Changelog

T0 = datetime(2026, 12, 1, tzinfo=timezone.utc)
# The duration of the one row that comes too late.
LATE = 99.0


def _span(i, start, arrived, service="a", duration=1.0, error=False):
    return ("t", f"s{i}", None, service, "GET /a", start, duration, error, 200, arrived, None)


def _spans():
    """Twelve hours of two services, one repeated row, one row over seven hours late."""
    rows = [_span(i, T0 + timedelta(minutes=7 * i), T0 + timedelta(minutes=7 * i + 1),
                  ["a", "b", None][i % 3], float(i * 37 % 11), i % 4 == 0) for i in range(103)]
    late = _span("late", T0 + timedelta(minutes=5), T0 + timedelta(hours=7, minutes=30), duration=LATE)
    in_time = _span("slow", T0 + timedelta(hours=2), T0 + timedelta(hours=8, minutes=30), duration=50.0)
    return sorted([*rows, rows[5], late, in_time], key=lambda r: r[9])


def _stream(spark, start, parts):
    """Feeds the parts to ``start``, the last two after a restart; returns its table and store."""
    base = tempfile.mkdtemp(prefix="spanlens-closed-test-")
    rows = _spans()
    size = -(-len(rows) // parts)
    store, table, checkpoint = (os.path.join(base, n) for n in ("store", "table", "checkpoint"))
    for stop in (parts - 2, parts):
        for i in range(stop):
            path = os.path.join(base, "in", f"part-{i}")
            if not os.path.exists(path):
                spark.createDataFrame(rows[i * size:(i + 1) * size], SCHEMAS["spans"]).coalesce(1).write.parquet(path)
        start(os.path.join(base, "in", "*"), store, table, checkpoint).awaitTermination()
    return Changelog(table).all_rows(spark), store


def _expected_health():
    hours = defaultdict(list)
    for row in {r for r in _spans() if r[6] != LATE and r[3]}:
        hours[row[3], row[5].replace(minute=0)].append(row[6])
    found = {}
    for (service, hour), values in hours.items():
        middle, earlier = statistics.median(values), hours.get((service, hour - timedelta(hours=1)))
        status = "healthy"
        if earlier and middle > statistics.median(earlier):
            status = "critical"
        elif earlier and len(values) > len(earlier):
            status = "warning"
        found[service, hour] = (middle, len(values) / 3600, status)
    return found


def _health(df):
    rows = df.selectExpr("service_name", "unix_seconds(hour_start) s", "latency_p50", "requests_per_second",
                         "health_status").collect()
    found = {(r[0], datetime.fromtimestamp(r[1], timezone.utc)): tuple(r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_hours_are_appended_once_when_they_close(spark):
    expected = _expected_health()
    # The newest start is 11:54, so the hours up to 4:00 are closed.
    closed = {key: row for key, row in expected.items() if key[1] < T0 + timedelta(hours=4)}
    for parts in (3, 4):
        history, store = _stream(spark, lambda source, store, table, checkpoint: closed_windows.stream_health_history(
            spark, source, store, table, checkpoint, files_per_batch=1), parts)
        assert _health(history) == closed
        still_open = closed_windows.health_between(
            OnTimeSpans(store), spark, closed_windows.last_newest_start(spark, store),
            NEVER)
        assert _health(still_open) == {key: row for key, row in expected.items() if key not in closed}


def test_breaches_are_appended_once_when_their_window_closes(spark):
    rules = spark.createDataFrame(
        [(1, None, "request_count", ">=", 3.0, "1h", "page", True),
         (2, "a", "max_duration_ms", ">", 40.0, "15m", "ticket", True),
         (3, None, "request_count", ">", 0.0, "24h", "page", True),
         (4, None, "request_count", ">", 0.0, "1h", "page", False),
         (5, None, "request_count", ">", None, "1h", "page", True)],
        "rule_id long, service_name string, metric string, comparator string, threshold double, "
        "time_range string, severity string, enabled boolean")
    history, store = _stream(spark, lambda source, store, table, checkpoint: closed_windows.stream_alert_history(
        spark, source, rules, store, table, checkpoint, files_per_batch=1), 3)
    counts = defaultdict(int)
    for row in {r for r in _spans() if r[6] != LATE}:
        counts[row[3], row[5].hour] += 1
    expected = {(1, service, hour, float(n)) for (service, hour), n in counts.items() if n >= 3 and hour < 4}
    expected.add((2, "a", 2, 50.0))
    rows = history.selectExpr("rule_id", "service_name", "hour(window_start)", "value").collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    still_open = closed_windows.breaches_between(
        OnTimeSpans(store), spark, rules, closed_windows.last_newest_start(spark, store),
        NEVER)
    assert still_open.where("rule_id = 3").count() == 3


def test_hours_are_worked_out_once_for_themselves_and_the_next(spark, capsys):
    closed_windows.hourly_health(spark.createDataFrame(_spans(), SCHEMAS["spans"])).explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "percentile" not in plan and plan.count("hourly-metrics") == 2
