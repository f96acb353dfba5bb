"""Repeated span rows are removed without shuffling the rows that have no equal."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spanlens.operators.incidents import alert_incidents
from spanlens.operators.spans import span_hash, span_key, without_repeats
from spanlens.sources.tables import SCHEMAS

START = datetime(2026, 12, 1, 10)


def _spans(spark, places):
    """Made-up spans: one per place, its number in the id and in the time of start and arrival."""
    return spark.createDataFrame([
        ("t", f"s{i}", None, "api", "GET /", START + timedelta(minutes=i), 1.0 * i, False, 200,
         START + timedelta(minutes=i, seconds=1), None) for i in places], SCHEMAS["spans"])


def _ids(rows):
    return sorted(row["span_id"] for row in rows.collect())


@pytest.mark.parametrize("shared_hashes", [0, 100])
def test_repeats_and_earlier_rows_are_left_out(spark, shared_hashes):
    keyed = lambda places: _spans(spark, places).select(
        "span_id", span_hash().alias("row_hash"), span_key().alias("row_key"))
    assert _ids(without_repeats(keyed([1, 2, 2, 3]), shared_hashes=shared_hashes)) == ["s1", "s2", "s3"]
    assert _ids(without_repeats(keyed([1, 2, 2, 3, 4]), keyed([0, 1, 2]), shared_hashes=shared_hashes)) == ["s3", "s4"]


def test_equal_hashes_alone_make_no_repeat(spark):
    rows = _spans(spark, [1, 2, 2]).select("span_id", F.lit(7).cast("long").alias("row_hash"), span_key().alias("row_key"))
    assert _ids(without_repeats(rows)) == ["s1", "s2"]


def test_a_trace_counts_once_in_each_incident_that_it_is_in(spark, capsys):
    rules = spark.createDataFrame(
        [(1, None, "request_count", ">=", 1.0, "15m", "page", True), (2, None, "request_count", ">=", 1.0, "1h", "page", True)],
        SCHEMAS["alert_rules"])
    logs = spark.createDataFrame([], SCHEMAS["app_logs"])
    found = alert_incidents(_spans(spark, [0, 16, 17, 50]), rules, logs)
    assert sorted((r.rule_id, r.started.hour, r.started.minute, r.windows, r.traces) for r in found.collect()) == [
        (1, 10, 0, 2, 1), (1, 10, 45, 1, 1), (2, 10, 0, 1, 1)]
    found.explain()
    assert "count(distinct trace_id" not in capsys.readouterr().out
