"""Streams fed in several ways, with restarts, give the tables worked out in one go."""

import os
import random
import statistics
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from spanlens.operators.spans import clean_spans
from spanlens.sources.tables import SCHEMAS
from spanlens.streaming import metric_tables, service_edges, spans, trace_sessions
from spanlens.streaming.sinks import Changelog

T0 = datetime(2026, 12, 1, tzinfo=timezone.utc)
GAP, LATENESS = timedelta(minutes=5), timedelta(hours=7)


def _deliveries():
    """Thirty hours of traces that pause and go on, with repeats, late rows and odd values."""
    rng = random.Random(11)
    rows = []
    for i in range(260):
        start = T0 + timedelta(minutes=rng.choice([0, 2, 7]) + 9 * (i // 2), microseconds=rng.randrange(9) * 100_001)
        arrived = start + timedelta(minutes=rng.choice([1, 1, 1, 300]))
        rows.append((f"t{i // 2 % 40 if i % 5 else i // 10}", f"s{i % 90}", rng.choice([None, f"s{(i - 3) % 90}", f"s{i % 90}"]),
                     rng.choice(["a", "b", "b ", None]), "GET /a", start, rng.choice([None, 18.923, 0.1, 0.2, float(i % 13)]),
                     rng.choice([True, False, None]), 200, arrived, None))
    rows += [rows[7], rows[7], rows[100]]
    # The child of a span of the same trace, eight hours later, and a row that comes too late.
    rows.append(("t1", "child", "parent", "b", "GET /a", T0 + timedelta(hours=9), 1.0, False, 200, T0 + timedelta(hours=9, minutes=1), None))
    rows.append(("t1", "parent", None, "late-parent", "GET /a", T0 + timedelta(hours=1), 1.0, False, 200, T0 + timedelta(hours=1, minutes=1), None))
    rows.append(("t1", "x", "child", "never", "GET /a", T0, 5.0, False, 200, T0 + timedelta(hours=12), None))
    return sorted(rows, key=lambda r: r[9])


def _kept(rows):
    found = set()
    for row in rows:
        newest = max((r[5] for r in rows if r[9] < row[9]), default=row[5])
        if row[5] >= newest - LATENESS:
            found.add(row)
    return found


def _run(spark, start, parts):
    """Feeds the rows in so many files to ``start``, the last one after a restart."""
    base = tempfile.mkdtemp(prefix="spanlens-stream-test-")
    rows = _deliveries()
    size = -(-len(rows) // parts)
    paths = [os.path.join(base, n) for n in ("store", "table", "checkpoint")]
    for stop in (parts - 1, parts):
        for i in range(stop):
            path = os.path.join(base, "in", f"part-{i}")
            if not os.path.exists(path):
                spark.createDataFrame(rows[i * size:(i + 1) * size], SCHEMAS["spans"]).coalesce(1).write.parquet(path)
        start(spark, os.path.join(base, "in", "*"), *paths, files_per_batch=1).awaitTermination()
    return paths[0], paths[1]


def _instant(value):
    return value.astimezone(timezone.utc)


def _expected_sessions():
    traces = defaultdict(list)
    for row in _kept(_deliveries()):
        traces[row[0]].append(row)
    found = {}
    for trace, rows in traces.items():
        sessions = []
        for row in sorted(rows, key=lambda r: r[5]):
            if not sessions or row[5] - sessions[-1][-1][5] >= GAP:
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            details = sorted(((r[3], r[6], r[7]) for r in session),
                             key=lambda d: [(v is not None, v if v is not None else 0) for v in d])
            durations = [d[1] for d in details if d[1] is not None]
            total = 0.0
            for duration in durations:
                total += duration
            found[trace, session[0][5]] = (session[-1][5] + GAP, details, sorted({d[0] for d in details if d[0] is not None}),
                                           total if durations else None, len(session))
    return found


def test_sessions_are_appended_once_when_they_close(spark):
    expected = _expected_sessions()
    assert max(len(s[1]) for s in expected.values()) > 1
    newest = max(r[5] for r in _deliveries())
    for parts in (2, 5):
        store, table = _run(spark, trace_sessions.stream_trace_sessions, parts)
        closed = Changelog(table).all_rows(spark).collect()
        assert closed and all(_instant(r.session_end) <= newest - LATENESS for r in closed)
        rows = [*closed, *trace_sessions.SessionStore(store).sessions_still_open(spark).collect()]
        assert all(r.trace_start == r.session_start for r in rows) and len(rows) == len(expected)
        assert {(r.trace_id, _instant(r.session_start)): (
            _instant(r.session_end), [tuple(d) for d in r.span_details], r.services_involved,
            r.total_trace_duration_ms, r.span_count) for r in rows} == expected


def test_edges_count_children_however_late(spark):
    rows = _kept(_deliveries())
    expected = Counter((p[3], c[3]) for p in rows for c in rows
                       if p != c and p[0] == c[0] and p[1] == c[2] and p[3] is not None and c[3] is not None)
    assert expected["late-parent", "b"] == 1 and not any("never" in pair for pair in expected)
    for parts in (2, 5):
        _, table = _run(spark, service_edges.stream_service_edges, parts)
        got = service_edges.current_edges(spark, table).collect()
        assert len(got) == len(expected) and {(r[0], r[1]): r[2] for r in got} == expected


def _percentile(values, share):
    if not values:
        return None
    return values[0] if len(values) == 1 else statistics.quantiles(values, n=100, method="inclusive")[share - 1]


def _close(a, b):
    return a == b or a is not None and b is not None and abs(a - b) < 1e-9


def test_metric_tables(spark):
    rows = _kept(_deliveries())
    for start, seconds, step in ((metric_tables.stream_minute_metrics, 60, 60),
                                 (metric_tables.stream_trailing_metrics, 3600, 300)):
        windows = defaultdict(list)
        for row in rows:
            last = int(row[5].timestamp()) // step * step
            for begin in range(last - seconds + step, last + 1, step):
                windows[row[3], begin].append(row)
        _, table = _run(spark, start, 4)
        got = Changelog(table, metric_tables.WINDOW_KEYS).latest(spark).collect()
        assert len(got) == len(windows)
        for r in got:
            found = windows[r.service_name, int(r.window_start.timestamp())]
            durations = [row[6] for row in found if row[6] is not None]
            assert (r.window_end - r.window_start).total_seconds() == seconds
            assert (r.request_count, r.error_count) == (len(found), sum(row[7] is True for row in found))
            assert _close(r.latency_p95, _percentile(durations, 95))
            if seconds == 60:
                assert _close(r.avg_duration_ms, statistics.mean(durations) if durations else None)
            else:
                assert _close(r.latency_p50, _percentile(durations, 50))
                assert _close(r.requests_per_second, len(found) / 3600) and _close(r.error_rate, r.error_count / len(found))


def test_ingest_keeps_every_good_row_once(spark):
    def start(session, source, store, table, checkpoint, files_per_batch):
        return spans.stream_ingest_spans(session, source, table, store, checkpoint, files_per_batch=files_per_batch)

    _, table = _run(spark, start, 3)
    good, _ = clean_spans(spark.createDataFrame(_deliveries(), SCHEMAS["spans"]))
    got = spans.read_clean_spans(spark, table)
    assert got.count() == good.count() and got.exceptAll(good).count() == 0
