"""Tables that the span stream extends when time windows close: hourly health and alert history.

A window is closed once the newest start lies the allowed lateness behind its end: no later row
can change it.  The stream keeps no state.  On-time rows are stored by hour of start, and a
batch that closes windows works them out from there, with exact percentiles, and appends them
once.  A batch that runs again after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.functions.health import latency_traffic_status
from spanlens.functions.timerange import TIME_RANGES, hour
from spanlens.operators.incidents import window_breaches, window_metrics
from spanlens.operators.metrics import grouped_metrics
from spanlens.session import stored
from spanlens.streaming.on_time import ALWAYS, HOUR, LATENESS, NEVER, SECOND, OnTimeSpans
from spanlens.streaming.sinks import Changelog
from spanlens.streaming.spans import read_span_stream, run_batches

def _closed_until(newest: int, length: int) -> int:
    """The end of the last window of ``length`` that is closed at this newest start."""
    return newest if newest in (ALWAYS, NEVER) else (newest - LATENESS) // length * length


# --- hourly health --------------------------------------------------------------------

def hourly_health(spans: DataFrame) -> DataFrame:
    """Health of each service and hour, judged against the same service's hour before.

    Median latency above that hour's is critical, else more requests are a warning.  Spans
    without a service are left out.
    """
    named = spans.where(F.col("service_name").isNotNull()).withColumn("hour_start", hour(F.col("start_time")))
    hours = grouped_metrics(named, ["service_name", "hour_start"], [0.5], ["latency_p50"], small_groups=True)
    hours = stored(hours.select("service_name", "hour_start", "latency_p50", "request_count"), "hourly-metrics")
    earlier = hours.select("service_name", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
                           F.col("latency_p50").alias("earlier_p50"), F.col("request_count").alias("earlier_count"))
    status = latency_traffic_status(F.col("latency_p50"), F.col("earlier_p50"),
                                    F.col("request_count"), F.col("earlier_count"))
    return hours.join(earlier, ["service_name", "hour_start"], "left").select(
        "service_name", "hour_start", "latency_p50",
        (F.col("request_count") / F.lit(3600.0)).alias("requests_per_second"), status.alias("health_status"))


def health_between(store: OnTimeSpans, spark: SparkSession, before: int, after: int) -> DataFrame:
    """Health of the hours that close while the newest start moves from ``before`` to ``after``.

    With ``after`` = ``NEVER``: of all hours that are still open.
    """
    since, until = _closed_until(before, HOUR), _closed_until(after, HOUR)
    spans = store.between(spark, since - HOUR if since < until else since, until)
    return hourly_health(spans).where(F.unix_micros("hour_start") >= since)


# --- alert history --------------------------------------------------------------------

def breaches_between(store: OnTimeSpans, spark: SparkSession, rules: DataFrame, before: int, after: int,
                     ranges: Sequence[str] = tuple(TIME_RANGES)) -> DataFrame:
    """Breaches in the windows that close while the newest start moves from ``before`` to ``after``."""
    bounds = {name: (_closed_until(before, TIME_RANGES[name] * SECOND),
                     _closed_until(after, TIME_RANGES[name] * SECOND)) for name in ranges}
    closing = [b for b in bounds.values() if b[0] < b[1]] or [(ALWAYS, ALWAYS)]
    spans = store.between(spark, min(b[0] for b in closing), max(b[1] for b in closing))
    return window_breaches(window_metrics(spans, bounds), rules)


# --- streams --------------------------------------------------------------------------

def _stream_closed(spark: SparkSession, source: str, store: str, table: str, checkpoint: str, name: str,
                   closed: Callable[[OnTimeSpans, SparkSession, int, int], DataFrame],
                   trigger: dict | None, files_per_batch: int | None):
    spans, log = OnTimeSpans(store), Changelog(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before, after = spans.add(batch, batch_id)
        log.write(closed(spans, batch.sparkSession, before, after), batch_id)

    return run_batches(read_span_stream(spark, source, files_per_batch), name, checkpoint, handle, trigger)


def stream_health_history(spark: SparkSession, source: str, store: str, table: str, checkpoint: str,
                          trigger: dict | None = None, files_per_batch: int | None = None):
    """Appends each hour's health to ``table`` when the hour closes; ``store`` keeps the spans."""
    return _stream_closed(spark, source, store, table, checkpoint, "health_history", health_between,
                          trigger, files_per_batch)


def stream_alert_history(spark: SparkSession, source: str, rules: DataFrame, store: str, table: str,
                         checkpoint: str, trigger: dict | None = None, files_per_batch: int | None = None):
    """Appends each window's breaches of ``rules`` to ``table`` when the window closes."""
    def closed(spans: OnTimeSpans, session: SparkSession, before: int, after: int) -> DataFrame:
        return breaches_between(spans, session, rules, before, after)

    return _stream_closed(spark, source, store, table, checkpoint, "alert_history", closed,
                          trigger, files_per_batch)


def last_newest_start(spark: SparkSession, store: str) -> int:
    """How far a stream has read: the newest start in its ``store``."""
    return OnTimeSpans(store).last_batch(spark)[1]
