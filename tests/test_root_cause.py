"""Calls between services and how many of them failed."""

from datetime import datetime, timedelta, timezone

from spanlens.operators.root_cause import call_failures
from spanlens.sources.tables import SCHEMAS

T0 = datetime(2026, 12, 1, tzinfo=timezone.utc)


def _span(span, parent, service, error, micros=0):
    start = T0 + timedelta(microseconds=micros)
    return ("t", span, parent, service, "GET /a", start, 1.0, error, 200, start, None)


def test_calls_pair_different_spans_only(spark):
    rows = [_span("1", None, "web", False), _span("2", "1", "cart", True), _span("3", "1", "cart", False),
            _span("3", "1", "cart", False), _span("4", "4", "loop", True), _span("5", "4", "loop", True),
            _span("6", "1", None, True), _span("7", "none", "web", True)]
    found = call_failures(spark.createDataFrame(rows, SCHEMAS["spans"]), T0)
    assert set(map(tuple, found.collect())) == {("web", "cart", 2, 1), ("loop", "loop", 1, 1)}
