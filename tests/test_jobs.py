"""Jobs that write tables: repeated loads, late spans, upserts and exports of made-up rows."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from spanlens.operators.records import trace_records_by_tag
from spanlens.operators.reach import critical_impact, downstream_reach
from spanlens.operators.spans import SPAN_COLUMNS, assemble_traces
from spanlens.plans import jobs
from spanlens.session import build_session, checkpoint_dir
from spanlens.sources.tables import SCHEMAS
from spanlens.streaming import spans as streams
from spanlens.streaming import trace_sessions


def span(trace, number, start, arrived=None, service="api", duration=5.0):
    at = datetime.fromisoformat(start)
    return (trace, f"{number:016x}", None, service, "GET /", at, duration, False, 200,
            datetime.fromisoformat(arrived or start), None)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMAS["spans"])


def held(df):
    return sorted((r.trace_id, r.span_id) for r in df.collect())


def test_loads_for_one_day_add_up_and_a_rerun_changes_nothing(spark, frame, tmp_path):
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    first = frame(span("t1", 1, "2026-12-01 10:00:00"), span("t1", 1, "2026-12-01 10:00:00"), span("t9", 9, "2026-12-01 10:00:00", duration=-1.0))
    second = frame(span("t2", 2, "2026-12-01 11:00:00"), span("t1", 1, "2026-12-01 10:00:00"), span("t3", 3, "2026-11-30 23:00:00"))
    for delivery in (first, second, second, first):
        table, aside = jobs.ingest_spans(delivery, good, bad)
    assert [t for t, _ in held(table)] == ["t1", "t2", "t3"] and [t for t, _ in held(aside)] == ["t9"]


def test_stream_keeps_rows_that_arrive_long_after_others(spark, frame, tmp_path):
    source = str(tmp_path / "in")
    paths = [str(tmp_path / name) for name in ("good", "bad", "state")]
    for rows in ([span("t1", 1, "2026-12-01 20:00:00")], [span("t2", 2, "2026-12-01 02:00:00"), span("t1", 1, "2026-12-01 20:00:00")],
                 [span("t3", 3, "2026-11-20 02:00:00"), span("t4", 4, "2026-11-20 02:00:00", duration=None)]):
        frame(*rows).coalesce(1).write.mode("append").parquet(source)
        streams.stream_ingest_spans(spark, source, *paths).awaitTermination()
    assert [t for t, _ in held(streams.read_clean_spans(spark, paths[0]))] == ["t1", "t2", "t3"]
    assert [t for t, _ in held(spark.read.parquet(paths[1]))] == ["t4"]


def test_a_late_span_that_moves_a_trace_to_another_day_leaves_one_row(spark, frame, tmp_path):
    path = str(tmp_path / "traces")
    early = [span("t1", 1, "2026-12-01 00:00:05"), span("t2", 2, "2026-12-01 12:00:00")]
    jobs.write_assembled_traces(frame(*early), path)
    spans = frame(*early, span("t1", 3, "2026-11-30 23:59:59", arrived="2026-12-01 06:00:00"))
    for _ in range(2):
        merged = jobs.merge_late_spans_into(path, spans, "2026-12-01T05:00:00Z")
    assert sorted(map(str, merged.collect())) == sorted(map(str, assemble_traces(spans).collect()))


def test_sessions_keep_microseconds(spark, frame, tmp_path):
    source, store, table, state = (str(tmp_path / name) for name in ("in", "store", "out", "state"))
    frame(span("t1", 1, "2026-12-01 10:00:00.123456"), span("t1", 2, "2026-12-01 10:04:59.000001"),
          span("t1", 3, "2026-12-01 10:09:59.000001"), span("t2", 4, "2026-12-01 10:00:00.000009")).write.parquet(source)
    trace_sessions.stream_trace_sessions(spark, source, store, table, state).awaitTermination()
    rows = trace_sessions.SessionStore(store).sessions_still_open(spark).select(
        "trace_id", F.date_format("session_start", "HH:mm:ss.SSSSSS"), F.date_format("session_end", "HH:mm:ss.SSSSSS"), "span_count")
    assert sorted(map(tuple, rows.collect())) == [
        ("t1", "10:00:00.123456", "10:09:59.000001", 2), ("t1", "10:09:59.000001", "10:14:59.000001", 1),
        ("t2", "10:00:00.000009", "10:05:00.000009", 1)]


def test_records_are_upserted_by_id(spark, tmp_path):
    def records(*rows):
        return spark.createDataFrame([(i, "e", status, 1, 2, {"release": tag}, "{}", None, None) for i, status, tag in rows],
                                     SCHEMAS["trace_records"])

    path = str(tmp_path / "records")
    jobs.upsert_records(records(("tr-1", "OK", "v1"), ("tr-2", "OK", "2")), path)
    for _ in range(2):
        table = jobs.upsert_records(records(("tr-2", "ERROR", "2"), ("tr-3", "OK", "v2")), path)
    assert sorted((r.trace_id, r.status) for r in table.collect()) == [("tr-1", "OK"), ("tr-2", "ERROR"), ("tr-3", "OK")]
    found = trace_records_by_tag(records(("tr-1", "OK", "v2"), ("tr-2", "OK", "2")), [("tags.release", "=", 2)])
    assert [r.trace_id for r in found.collect()] == ["tr-2"]


def test_csv_holds_the_rows_with_their_spaces(spark, tmp_path):
    rows = [("a ", 1.5), (" b", None), ('say "x", y', 2.0), ("line\nbreak", 3.0)]
    df = spark.createDataFrame(rows, "service_name string, value double")
    jobs.export_csv(df, str(tmp_path / "csv"))
    back = spark.read.schema(df.schema).csv(str(tmp_path / "csv"), header=True, escape='"', multiLine=True)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_scratch_space_needs_no_preset_folder(spark):
    assert checkpoint_dir(spark) == checkpoint_dir(build_session())
    calls = spark.createDataFrame([("a", "b", 1, None, "c"), ("b", "c", 1, None, "c")], SCHEMAS["service_calls"])
    assert {r.service_name for r in downstream_reach(calls, "a").collect()} >= {"b", "c"}
    assert critical_impact(spark.createDataFrame([], SCHEMAS["traces"]), calls, "2026-12-01T00:00:00Z").count() == 0


def test_reruns_replace_one_day_or_one_moment_only(spark, frame, tmp_path):
    def table(*starts):
        return assemble_traces(frame(*[span(f"t{i}", i, at) for i, at in enumerate(starts)]))

    rollup, history = str(tmp_path / "rollup"), str(tmp_path / "history")
    jobs.write_minute_rollup(table("2026-12-01 10:00:00", "2026-12-02 10:00:00", "2026-12-02 11:00:00"), rollup)
    again = jobs.write_minute_rollup(table("2026-12-01 09:00:00", "2026-12-02 12:00:00"), rollup, date(2026, 12, 2))
    assert sorted(str(r.minute) for r in again.collect()) == ["2026-12-01 10:00:00", "2026-12-02 12:00:00"]
    assert jobs.write_minute_rollup(table(), rollup, date(2026, 12, 2)).count() == 1

    one = table("2026-12-01 10:00:00")
    for at in ("2026-12-01T10:05:00.25Z", "2026-12-01T10:05:00.5Z", "2026-12-01T10:05:00.5Z"):
        stored = jobs.materialize_service_health(one, at, history, ["1h"])
    assert stored.count() == 2
    assert jobs.materialize_service_health(table(), "2026-12-01T10:05:00.5Z", history, ["1h"]).count() == 1


def test_one_trace_is_looked_up_in_one_partition(spark, frame, tmp_path):
    path = str(tmp_path / "lookup")
    spans = frame(span("t1", 1, "2026-07-01 10:00:00", service="b"), span("t1", 1, "2026-07-01 10:00:00", service="b"),
                  span("t1", 2, "2026-07-01 10:00:00", service="a"), span("t1", 3, "2026-07-01 10:00:00", service=None),
                  span("t1", 4, "2026-07-01 10:00:00", service="c", duration=None), span("t1", 5, "2026-07-01 10:00:00", service="z", duration=9.0),
                  span("other", 6, "2026-07-01 10:00:00"), *[span(f"u{i}", i, "2026-12-01 10:00:00") for i in range(50)])
    traces = assemble_traces(spans.where("trace_id <> 'other'")).union(spark.createDataFrame(
        [("bare", None, None, None, None, 0)], SCHEMAS["traces"]))
    table = jobs.write_trace_lookup(traces, spans, path, "America/New_York", parts=8)
    assert table.count() == 52
    found = jobs.look_up_trace(spark, path, "t1")
    row = found.first()
    assert row.start_text == "2026-07-01 06:00:00"
    assert [tuple(s) for s in row.services] == [("z", 9.0), (None, 5.0), ("a", 5.0), ("b", 5.0), ("c", None)]
    assert found.count() == 1 and jobs.look_up_trace(spark, path, "other").count() == 0
    assert tuple(jobs.look_up_trace(spark, path, "bare").first()) == ("bare", None, None, [])
    read = {r[0] for r in found.select(F.input_file_name()).collect()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(read) == 1 and "PartitionFilters: [isnotnull(trace_part" in plan and "EqualTo(trace_id,t1)" in plan


def test_assembled_table_has_one_file_per_partition(spark, frame, tmp_path):
    path = tmp_path / "traces"
    rows = [span(f"t{i}", i, "2026-12-01 10:00:00") for i in range(200)]
    jobs.write_assembled_traces(frame(*rows).repartition(6), str(path), parts=16)
    files = [list(part.glob("*.parquet")) for part in path.glob("trace_parts=16/trace_part=*")]
    assert len(files) == 16 and all(len(found) == 1 for found in files)
    late = span("t3", 900, "2026-12-01 09:00:00", arrived="2026-12-02 00:00:00")
    merged = jobs.merge_late_spans_into(str(path), frame(*rows, late), "2026-12-01T12:00:00Z")
    assert merged.count() == 200 and merged.where("trace_id = 't3'").first().span_count == 2
