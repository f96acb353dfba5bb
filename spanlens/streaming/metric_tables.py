"""Service metrics kept up to date from the span stream: per minute, and over a trailing hour.

Each batch works out the windows that its rows touch and writes them as new versions of their
rows; ``Changelog.latest`` is the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.functions.frames import join_null_safe
from spanlens.functions.quantiles import parts_at_ranks, percentiles_of_parts
from spanlens.functions.quantiles import value_part as _duration_part
from spanlens.functions.timerange import minute, truncate
from spanlens.operators.metrics import grouped_metrics
from spanlens.session import stored
from spanlens.streaming.on_time import HOUR, LATENESS, SECOND, OnTimeSpans
from spanlens.streaming.sinks import Changelog
from spanlens.streaming.spans import read_span_stream, run_batches

WINDOW_KEYS = ["service_name", "window_start"]


def _window_end(seconds: int):
    return F.timestamp_micros(F.unix_micros("window_start") + seconds * SECOND)


# --- minutes --------------------------------------------------------------------------

def minute_metrics(rows: DataFrame) -> DataFrame:
    """Requests, errors, average and 95th percentile of latency per service and minute."""
    found = grouped_metrics(rows.withColumn("window_start", minute(F.col("start_time"))), WINDOW_KEYS,
                            [0.95], ["latency_p95"], small_groups=True)
    return found.select(*WINDOW_KEYS, _window_end(60).alias("window_end"), "request_count", "error_count",
                        "avg_duration_ms", "latency_p95")


def stream_minute_metrics(spark: SparkSession, source: str, store: str, table: str, checkpoint: str,
                          trigger: dict | None = None, files_per_batch: int | None = None):
    """Keeps ``minute_metrics`` of all on-time spans in ``table``; ``store`` keeps the spans.

    A batch reads the stored spans of the hours that it has rows for, and of those the minutes
    and services that it has rows for.
    """
    spans, log = OnTimeSpans(store), Changelog(table, WINDOW_KEYS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest_before, newest = spans.add(batch, batch_id)
        new = spans.of_batch(session, batch_id)
        touched = new.select("start_hour", "service_name", minute(F.col("start_time")).alias("minute")).distinct()
        earlier = spans.before(session, batch_id, newest_before - LATENESS, newest).withColumn(
            "minute", minute(F.col("start_time")))
        again = join_null_safe(earlier, touched, ["start_hour", "service_name", "minute"], "left_semi")
        log.write(minute_metrics(new.unionByName(again.drop("minute"))), batch_id)

    return run_batches(read_span_stream(spark, source, files_per_batch), "minute_metrics", checkpoint, handle, trigger)


# --- trailing hour --------------------------------------------------------------------

PANE_SECONDS = 300
PANE_SCHEMA = "service_name string, pane timestamp, duration_ms double, n long, errors long, pane_hour long"


def pane_counts(rows: DataFrame) -> DataFrame:
    """How often each duration occurs per service and five minutes, and how often with an error."""
    return rows.groupBy("service_name", truncate(F.col("start_time"), PANE_SECONDS).alias("pane"), "duration_ms").agg(
        F.count("*").alias("n"), F.count_if(F.coalesce("is_error", F.lit(False))).alias("errors")).withColumn(
        "pane_hour", F.floor(F.unix_micros("pane") / HOUR))


def _spaced(start: str, seconds: int, direction: int):
    """The instants from ``start`` on, or back from it, that are five minutes apart."""
    return F.transform(F.sequence(F.lit(0), F.lit(seconds - PANE_SECONDS), F.lit(PANE_SECONDS)),
                       lambda step: F.timestamp_micros(F.unix_micros(start) + step.cast("long") * (direction * SECOND)))


def _windows_of(pane: str, seconds: int):
    """The starts of all windows that hold a pane; there is one every five minutes."""
    return _spaced(pane, seconds, -1)


def trailing_metrics(panes: DataFrame, touched: DataFrame, seconds: int = 3600) -> DataFrame:
    """Metrics of the ``touched`` windows (service_name, window_start) from the counts of panes.

    A pane is in many windows, so what those get of it is one count per range of durations.  The
    counts tell in which ranges a window's percentiles lie, and only the durations in those are
    ranked.
    """
    merged = stored(panes.groupBy("service_name", "pane", "duration_ms").agg(
        F.sum("n").alias("n"), F.sum("errors").alias("errors")).withColumn("__part", _duration_part("duration_ms")),
        "pane-counts")
    sums = [F.sum("n").alias("n"), F.sum("errors").alias("errors")]
    spread = merged.groupBy("service_name", "pane", "__part").agg(*sums).withColumn(
        "window_start", F.explode(_windows_of("pane", seconds)))
    counts = stored(join_null_safe(spread, touched, WINDOW_KEYS, "left_semi").groupBy(
        *WINDOW_KEYS, "__part").agg(*sums), "window-counts")
    totals = counts.groupBy(*WINDOW_KEYS).agg(F.sum("n").alias("request_count"), F.sum("errors").alias("error_count"))

    probs = [0.5, 0.95]
    wanted = parts_at_ranks(counts.where("__part IS NOT NULL").withColumnRenamed("n", "__size"), WINDOW_KEYS, probs)
    wanted = wanted.withColumn("pane", F.explode(_spaced("window_start", seconds, 1)))
    near = join_null_safe(merged, wanted, ["service_name", "pane", "__part"]).groupBy(
        *WINDOW_KEYS, "__part", "__n", "__before", "duration_ms").agg(F.sum("n").alias("n"))
    percentiles = percentiles_of_parts(near, WINDOW_KEYS, "duration_ms", "n", probs, ["latency_p50", "latency_p95"])
    return join_null_safe(totals, percentiles, WINDOW_KEYS, "left").select(
        *WINDOW_KEYS, _window_end(seconds).alias("window_end"), "request_count", "error_count",
        (F.col("request_count") / F.lit(float(seconds))).alias("requests_per_second"),
        (F.col("error_count").cast("double") / F.col("request_count")).alias("error_rate"),
        "latency_p50", "latency_p95")


def stream_trailing_metrics(spark: SparkSession, source: str, store: str, table: str, checkpoint: str,
                            trigger: dict | None = None, files_per_batch: int | None = None, seconds: int = 3600):
    """Keeps each service's metrics over every window of ``seconds``, one every five minutes.

    ``store`` keeps the spans, to know repeats, and the counts of panes, which all windows are
    made from.
    """
    spans, log = OnTimeSpans(store), Changelog(table, WINDOW_KEYS)
    panes = Changelog(f"{store}/panes", partition_by=["pane_hour"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        spans.add(batch, batch_id)
        panes.write(pane_counts(spans.of_batch(session, batch_id)), batch_id)
        new = panes.of_batch(session, batch_id, PANE_SCHEMA)
        touched = new.select("service_name", F.explode(_windows_of("pane", seconds)).alias("window_start")).distinct()
        reach = -(-seconds * SECOND // HOUR)
        hours = new.select(F.explode(F.sequence(
            F.col("pane_hour") - reach, F.col("pane_hour") + reach)).alias("pane_hour")).distinct()
        near = session.read.schema(PANE_SCHEMA).parquet(panes.path).join(F.broadcast(hours), "pane_hour", "left_semi")
        log.write(trailing_metrics(near, touched, seconds), batch_id)

    return run_batches(read_span_stream(spark, source, files_per_batch), "trailing_metrics", checkpoint, handle, trigger)
