"""Stored results corrected after late spans, on rows made up for the test."""

from datetime import datetime

from pyspark.sql import functions as F

from spanlens.operators.health import health_timeline
from spanlens.operators.metrics import ROLLUP_SCHEMA, minute_rollup
from spanlens.operators.spans import assemble_traces
from spanlens.plans import corrections, jobs
from spanlens.sources.tables import SCHEMAS

CUTOFF = "2026-12-01T12:00:00Z"
GRID = ("2026-11-29T00:00:00Z", CUTOFF, "15m")


def span(trace, number, start, late=False, service="api", duration=5.0, error=False):
    at = datetime.fromisoformat(start)
    arrived = datetime(2026, 12, 1, 15) if late else at
    return (trace, f"{number:016x}", None, service, "GET /", at, duration, error, 200, arrived, None)


EARLY = [span("t1", 1, "2026-11-29 10:00:10"), span("t1", 2, "2026-11-29 10:00:20", service=None),
         span("t2", 3, "2026-11-30 00:10:00"), span("t3", 4, "2026-11-30 08:00:00", service="web"),
         span("t4", 5, "2026-12-01 09:30:00"), span("t4", 5, "2026-12-01 09:30:00")]
LATE = [span("t2", 6, "2026-11-29 23:50:00", late=True), span("t4", 7, "2026-12-01 09:31:00", late=True, error=True),
        span("t5", 8, "2026-12-01 09:40:00", late=True, service=None, duration=None)]


def known_and_all(spark, early=EARLY, late=LATE):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMAS["spans"])
    return frame(early), frame(early + late)


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_history_equals_one_of_all_spans_and_lists_each_change_once(spark, tmp_path):
    known, spans = known_and_all(spark)
    path = str(tmp_path / "history")
    corrections.write_health_timeline(assemble_traces(known), path, *GRID)
    traces = assemble_traces(spans)
    first, second = (corrections.correct_health_history(traces, spans, CUTOFF, path, *GRID) for _ in range(2))

    columns = ["as_of", "service_name", *corrections.JUDGED_COLUMNS]
    old, new = (rows(health_timeline(assemble_traces(s), *GRID), columns) for s in (known, spans))
    assert rows(spark.read.schema(corrections.TIMELINE_DDL).parquet(path), columns) == new
    changed = {r[:2] for r in set(old) ^ set(new)}
    found = first.collect()
    assert {(r.as_of, r.service_name) for r in found} == changed and len(found) == len(changed) > 8
    at_ten = {r.service_name: r for r in found if r.as_of == datetime(2026, 12, 1, 10)}
    assert tuple(at_ten["api"])[2:6] == (1, 2, 0, 1)
    assert at_ten[None].old_request_count is None and at_ten[None].new_request_count == 1
    assert second.count() == 0


def test_no_late_spans_change_nothing(spark, tmp_path):
    known, _ = known_and_all(spark)
    traces, path, rollup = assemble_traces(known), str(tmp_path / "history"), str(tmp_path / "rollup")
    before = corrections.write_health_timeline(traces, path, *GRID).count()
    assert corrections.correct_health_history(traces, known, CUTOFF, path, *GRID).count() == 0
    assert spark.read.parquet(path).count() == before
    stored = jobs.write_minute_rollup(traces, rollup).count()
    assert corrections.correct_minute_rollup(traces, known, CUTOFF, rollup).count() == stored


def test_rollup_changes_only_in_minutes_of_late_spans(spark, tmp_path):
    known, spans = known_and_all(spark)
    path, columns = str(tmp_path / "rollup"), [c for c, _ in ROLLUP_SCHEMA]
    jobs.write_minute_rollup(assemble_traces(known), path)
    traces = assemble_traces(spans)
    for _ in range(2):
        table = corrections.correct_minute_rollup(traces, spans, CUTOFF, path)
        assert rows(table, columns) == rows(minute_rollup(traces), columns)


def test_rollup_of_other_minutes_is_not_computed_again(spark, tmp_path):
    early = [span("t1", 1, "2026-12-01 09:00:00"), span("t2", 2, "2026-12-01 09:05:00")]
    known, spans = known_and_all(spark, early, [span("t1", 3, "2026-12-01 09:00:30", late=True)])
    path = str(tmp_path / "rollup")
    jobs.write_minute_rollup(assemble_traces(known), path)
    # Traces of the other minute are made to differ from their stored summary, which stays.
    traces = assemble_traces(spans).where(F.col("trace_id") != "t2")
    table = corrections.correct_minute_rollup(traces, spans, CUTOFF, path)
    assert rows(table, ["minute", "request_count"]) == [
        (datetime(2026, 12, 1, 9), 2), (datetime(2026, 12, 1, 9, 5), 1)]


def test_a_day_without_rows_any_more_is_emptied(spark, tmp_path):
    known, spans = known_and_all(spark, [span("t1", 1, "2026-12-01 00:01:00")], [span("t1", 2, "2026-11-30 23:59:00", late=True)])
    path = str(tmp_path / "rollup")
    jobs.write_minute_rollup(assemble_traces(known), path)
    table = corrections.correct_minute_rollup(assemble_traces(spans), spans, CUTOFF, path)
    assert rows(table, ["minute", "request_count"]) == [(datetime(2026, 11, 30, 23, 59), 2)]
