"""Alerts, anomalies, trends, percentiles, error logs and table views on rows made up for the test."""

from datetime import datetime, timedelta, timezone

import pytest
from spanlens.operators.health import threshold_alerts
from spanlens.operators.logs import service_error_logs
from spanlens.operators.metrics import (approx_service_percentiles, hourly_percentiles_from_rollup, minute_rollup,
                                        trend_gap_fill)
from spanlens.sources import catalog
from spanlens.sources.tables import SCHEMAS

AS_OF = datetime(2026, 12, 2, tzinfo=timezone.utc)


def traces(spark, *rows):
    """One trace per (minutes before AS_OF, service, durations, errors)."""
    return spark.createDataFrame([
        (f"t{i}", AS_OF - timedelta(minutes=ago), [(service, d, n < errors) for n, d in enumerate(durations)],
         [service] if service else [], None, len(durations))
        for i, (ago, service, durations, errors) in enumerate(rows)], SCHEMAS["traces"])


def rule(number, service, metric, comparator, threshold, time_range="1h", enabled=True):
    values = {"rule_id": number, "service_name": service, "metric": metric, "comparator": comparator,
              "threshold": threshold, "time_range": time_range, "severity": "high", "enabled": enabled}
    return tuple(values.get(name) for name in SCHEMAS["alert_rules"].fieldNames())


def test_threshold_alerts_list_each_breach(spark):
    given = traces(spark, (10, "api", [10.0, 30.0], 1), (50, "web", [5.0], 0), (20, None, [None], 1), (100, "api", [99.0], 0))
    rules = spark.createDataFrame([
        rule(1, "api", "error_rate", ">", 0.4), rule(2, None, "error_count", ">=", 1.0),
        rule(3, "api", "max_duration_ms", ">", 50.0), rule(4, "api", "max_duration_ms", ">", 50.0, "24h"),
        rule(5, "absent", "error_count", ">=", 0.0), rule(6, None, "no_such_metric", ">", 0.0),
        rule(7, None, "request_count", ">", None), rule(8, None, "request_count", ">", 0.0, enabled=False),
        rule(9, None, "avg_duration_ms", "<", 10.0)], SCHEMAS["alert_rules"])
    found = {(r.rule_id, r.service_name): (r.value, r.time_range) for r in threshold_alerts(given, rules, AS_OF).collect()}
    assert found == {(1, "api"): (0.5, "1h"), (2, "api"): (1.0, "1h"), (2, None): (1.0, "1h"),
                     (4, "api"): (99.0, "24h"), (9, "web"): (5.0, "1h")}


def test_trend_gap_fill_has_every_minute(spark):
    given = traces(spark, (3, "api", [4.0], 1), (-2, "api", [6.0], 0), (2, "web", [9.0], 0))
    rows = sorted(tuple(r)[1:] for r in trend_gap_fill(given, "api", AS_OF, "5m").collect() if r.request_count)
    assert rows == [(4.0, 4.0, 1, 1), (6.0, 6.0, 0, 1)]
    minutes = sorted(r.timestamp for r in trend_gap_fill(given, "api", AS_OF, "5m").collect())
    end = AS_OF.replace(tzinfo=None)
    assert minutes == [end + timedelta(minutes=m) for m in (-5, -4, -3, -2, -1, 0, 2)]
    assert trend_gap_fill(given, "absent", AS_OF, "5m").count() == 6


def near(found, exact):
    return found == pytest.approx(exact, rel=0.01)


def test_approximate_percentiles_are_close(spark):
    values = [float(v) for v in range(1, 2001)]
    given = traces(spark, (10, "api", values[::2], 0), (20, "api", values[1::2], 0), (5, None, [None], 0), (90, "old", [1.0], 0))
    found = {r.service_name: r for r in approx_service_percentiles(given, AS_OF).collect()}
    assert set(found) == {"api", None} and tuple(found[None])[1:] == (0, None, None, None)
    api = found["api"]
    assert api.n == 2000 and near(api.p50, 1000.5) and near(api.p95, 1900.05) and near(api.p99, 1980.01)


def test_hourly_percentiles_come_from_stored_minutes(spark):
    values = [float(v) for v in range(1, 2001)]
    given = traces(spark, (10, "api", values[:1000], 0), (20, "api", values[1000:], 0), (90, "api", [7.0, None], 0), (10, None, [None], 0))
    rollup = minute_rollup(given, with_sketch=True)
    found = {(r.service_name, r.hour.hour): r for r in hourly_percentiles_from_rollup(rollup).collect()}
    assert set(found) == {("api", 23), ("api", 22), (None, 23)}
    late = found["api", 23]
    assert (late.n, late.request_count) == (2000, 2000) and near(late.p50, 1000.5) and near(late.p99, 1980.01)
    assert tuple(found["api", 22])[2:] == (1, 2, 7.0, 7.0, 7.0) and tuple(found[None, 23])[2:] == (0, 1, None, None, None)


def test_error_logs_of_a_service_latest_first(spark):
    end = int(AS_OF.timestamp())
    logs = spark.createDataFrame([
        (end, "APP", "ERROR in API"), (end - 3600, None, "api: error"), (end - 3601, "APP", "api error, too old"),
        (end + 1, "APP", "api error, too new"), (end, "APP", "api fine"), (end, "APP", "web error"), (None, "APP", "api error"),
        (end - 5, "b", "api error"), (end - 5, "a", "api error"), (end - 5, None, "api error"), (end, "APP", None)], SCHEMAS["app_logs"])
    found = lambda limit: sorted((r.timestamp - end, r.source) for r in service_error_logs(logs, "Api", AS_OF, limit=limit).collect() if r.source)
    assert service_error_logs(logs, "Api", AS_OF).count() == 5
    assert found(3) == [(-5, "a"), (0, "APP")]


def test_preview_shows_one_row_by_column(spark):
    table = spark.createDataFrame([(1, ["x", None], None)], "id bigint, `odd name` array<string>, empty double")
    assert [tuple(r) for r in catalog.table_preview(table).orderBy("position").collect()] == [
        (1, "id", "bigint", "1"), (2, "odd name", "array<string>", "[x, null]"), (3, "empty", "double", None)]
    assert catalog.table_preview(table.limit(0)).count() == 0


def test_sql_parameters_are_values_not_text(spark):
    spark.createDataFrame([("a", 1), ("x' OR '1' = '1", 2)], "name string, n int").createOrReplaceTempView("named_rows")
    found = catalog.run_sql(spark, "SELECT n FROM named_rows WHERE name = :name", {"name": "x' OR '1' = '1"})
    assert [r.n for r in found.collect()] == [2] and found.dtypes == [("n", "int")]
