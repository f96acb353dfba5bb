"""Latency, error and traffic metrics over span rows: snapshots, minute trends, rollups."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.functions.frames import conform, join_null_safe
from spanlens.functions.quantiles import (exact_percentiles, exact_percentiles_of_small_groups,
                                          parts_at_ranks, percentiles_of_parts, value_part)
from spanlens.functions.timerange import (baseline_start, current_start, hour, minute,
                                          range_seconds, to_instant, ts_lit)
from spanlens.operators.spans import span_rows
from spanlens.session import stored

SNAPSHOT_SCHEMA = [
    ("latency_p50", "double"), ("latency_p95", "double"), ("latency_p99", "double"),
    ("avg_duration_ms", "double"), ("max_duration_ms", "double"), ("error_count", "bigint"),
    ("error_rate", "double"), ("request_count", "bigint"), ("requests_per_second", "double"),
]

TREND_SCHEMA = [
    ("timestamp", "timestamp"), ("latency_p95", "double"), ("avg_duration_ms", "double"),
    ("error_count", "bigint"), ("request_count", "bigint"),
]


def error_flag(col: str = "is_error") -> Column:
    """1 for an error span, 0 otherwise (a null flag is no error)."""
    return F.when(F.col(col), F.lit(1)).otherwise(F.lit(0))


def base_aggs() -> list[Column]:
    """Counts, sums and extremes computed in the same pass as the percentile sketch."""
    return [
        F.count(F.lit(1)).alias("request_count"),
        F.sum(error_flag()).cast("long").alias("error_count"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.sum("duration_ms").alias("duration_sum"),
    ]


def grouped_metrics(rows: DataFrame, keys: Sequence[str],
                    probs: Sequence[float] = (0.5, 0.95, 0.99),
                    names: Sequence[str] = ("p50", "p95", "p99"), small_groups: bool = False) -> DataFrame:
    """Per group: request_count, error_count, avg/max/sum of duration, n and exact percentiles.

    ``small_groups`` suits many groups that are each a small share of the rows.
    """
    percentiles = exact_percentiles_of_small_groups if small_groups else exact_percentiles
    return percentiles(rows, keys, "duration_ms", probs, names, extra_aggs=base_aggs())


# Parts of windows that are told to every task, up to this many (some 100 bytes each).
BROADCAST_PARTS = 500_000


def sliding_metrics(rows: DataFrame, length: int, wanted_end: Callable[[Column], Column],
                    broadcast_parts: int = BROADCAST_PARTS) -> DataFrame:
    """What ``grouped_metrics`` gives, per service and window of ``length`` panes.

    Rows have the number of their ``pane``; a window is named by its ``end``, the pane after its
    last one, and only those that ``wanted_end`` accepts are worked out.  Windows overlap, so they
    add up counts per pane and range of durations.  Those tell in which ranges a window's
    percentiles lie, and only the rows in those are ranked.
    """
    keys, probs = ["service_name", "end"], [0.5, 0.95, 0.99]
    rows = rows.withColumn("duration_ms", F.col("duration_ms").cast("double")).withColumn("__part", value_part("duration_ms"))
    counts = rows.groupBy("service_name", "pane", "__part").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(error_flag()).alias("errors"),
        F.sum("duration_ms").alias("total"), F.max("duration_ms").alias("longest"))
    ends = F.filter(F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.col("pane") + i), wanted_end)
    parts = stored(counts.withColumn("end", F.explode(ends)).groupBy(*keys, "__part").agg(
        F.sum("rows").alias("__size"), F.sum("errors").alias("errors"), F.sum("total").alias("total"),
        F.max("longest").alias("longest")), "window-parts")
    timed = F.sum(F.when(F.col("__part").isNotNull(), F.col("__size")))
    totals = parts.groupBy(*keys).agg(
        F.sum("__size").alias("request_count"), F.sum("errors").cast("long").alias("error_count"),
        (F.sum("total") / timed).alias("avg_duration_ms"), F.max("longest").alias("max_duration_ms"))

    ranked = parts_at_ranks(parts.where("__part IS NOT NULL"), keys, probs).withColumn(
        "pane", F.explode(F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.col("end") - i)))
    ranked = stored(ranked.groupBy("service_name", "pane", "__part").agg(
        F.collect_list(F.struct("end", "__n", "__before")).alias("windows")), "window-ranks")
    few = ranked.count() <= broadcast_parts
    near = join_null_safe(rows.select("service_name", "pane", "__part", "duration_ms").where("__part IS NOT NULL"),
                          F.broadcast(ranked) if few else ranked, ["service_name", "pane", "__part"])
    near = near.select("service_name", "__part", "duration_ms", F.explode("windows").alias("w")).select(
        "*", "w.*", F.lit(1).alias("n"))
    percentiles = percentiles_of_parts(near, keys, "duration_ms", "n", probs, ["p50", "p95", "p99"])
    return join_null_safe(totals, percentiles, keys, "left")


def metrics_snapshot(rows: DataFrame, seconds: int) -> DataFrame:
    """Exactly one row of metrics over ``rows`` (no group by).

    With no rows: request_count 0 and every other column null.
    """
    return conform(grouped_metrics(rows, []).select(*_snapshot_columns(seconds)), SNAPSHOT_SCHEMA)


def _snapshot_columns(seconds: int) -> list[Column]:
    """The snapshot's columns from those of ``grouped_metrics``."""
    n = F.col("request_count")
    found = {
        "latency_p50": F.col("p50"), "latency_p95": F.col("p95"), "latency_p99": F.col("p99"),
        "avg_duration_ms": F.col("avg_duration_ms"), "max_duration_ms": F.col("max_duration_ms"),
        "error_count": F.col("error_count"), "request_count": n,
        "error_rate": F.try_divide(F.col("error_count").cast("double"), n),
        "requests_per_second": F.when(n > 0, n / F.lit(float(seconds))),
    }
    return [found[name].cast(dtype).alias(name) for name, dtype in SNAPSHOT_SCHEMA]


def _of_service(rows: DataFrame, service: str | None) -> DataFrame:
    name = F.col("service_name")
    return rows.where(name.isNotNull() if service is None else name == F.lit(service))


def service_snapshots(traces: DataFrame, as_of, r: str = "1h", service: str | None = None) -> DataFrame:
    """Per named service, or for one, its snapshots ``current`` and ``baseline`` from one scan.

    A snapshot is null where the window holds no span of the service; ``filled_snapshot``
    turns that into the snapshot of no rows.
    """
    rows = _of_service(span_rows(traces, since=baseline_start(as_of, r)), service)
    is_current = F.col("trace_start") >= ts_lit(current_start(as_of, r))
    found = grouped_metrics(rows.withColumn("is_current", is_current), ["service_name", "is_current"])
    snapshot = F.struct(*_snapshot_columns(range_seconds(r)))
    return found.groupBy("service_name").agg(
        F.max(F.when(F.col("is_current"), snapshot)).alias("current"),
        F.max(F.when(~F.col("is_current"), snapshot)).alias("baseline"))


def filled_snapshot(name: str) -> Column:
    """The snapshot column, or zero requests and nulls where it is null."""
    empty = F.struct(*[F.lit(0 if c == "request_count" else None).cast(t).alias(c) for c, t in SNAPSHOT_SCHEMA])
    return F.coalesce(F.col(name), empty).alias(name)


def service_trends(traces: DataFrame, as_of, r: str = "1h", service: str | None = None) -> DataFrame:
    """Per named service, or for one, the array ``trends`` of its minutes in time order."""
    rows = _of_service(span_rows(traces, since=current_start(as_of, r)), service)
    minutes = exact_percentiles_of_small_groups(
        rows.withColumn("timestamp", minute(F.col("trace_start"))), ["service_name", "timestamp"],
        "duration_ms", [0.95], ["latency_p95"], extra_aggs=base_aggs())
    point = F.struct(*[F.col(c).cast(t).alias(c) for c, t in TREND_SCHEMA])
    return minutes.groupBy("service_name").agg(F.array_sort(F.collect_list(point)).alias("trends"))


def service_snapshot(traces: DataFrame, service: str, as_of, r: str = "1h",
                     window: str = "current") -> DataFrame:
    """Metric snapshot of one service over the current or the baseline window."""
    seconds = range_seconds(r)
    if window == "current":
        rows = span_rows(traces, since=current_start(as_of, r))
    elif window == "baseline":
        rows = (span_rows(traces, since=baseline_start(as_of, r))
                .where(F.col("trace_start") < ts_lit(current_start(as_of, r))))
    else:
        raise ValueError("window must be 'current' or 'baseline'")
    return metrics_snapshot(rows.where(F.col("service_name") == F.lit(service)), seconds)


def service_trend(traces: DataFrame, service: str, as_of, r: str = "1h") -> DataFrame:
    """Minute-by-minute p95, average, errors and requests of one service (current range).

    Minutes without spans are absent; see ``trend_gap_fill`` for a continuous series.
    """
    rows = (span_rows(traces, since=current_start(as_of, r))
            .where(F.col("service_name") == F.lit(service))
            .withColumn("timestamp", minute(F.col("trace_start"))))
    m = exact_percentiles_of_small_groups(rows, ["timestamp"], "duration_ms", [0.95],
                                          ["latency_p95"], extra_aggs=base_aggs())
    return conform(m, TREND_SCHEMA)


def trend_gap_fill(traces: DataFrame, service: str, as_of, r: str = "1h") -> DataFrame:
    """The minute trend with every minute from ``as_of - r`` to ``as_of`` present.

    Minutes without spans get zero counts and null latency.  The minute grid is a
    generated range of at most r/60 + 1 rows, so the fill is a small left join.
    """
    trend = service_trend(traces, service, as_of, r)
    first = to_instant(current_start(as_of, r))
    first = first - timedelta(seconds=first.second, microseconds=first.microsecond)
    last = to_instant(as_of)
    last = last - timedelta(seconds=last.second, microseconds=last.microsecond)
    spark = traces.sparkSession
    steps = int((last - first).total_seconds() // 60)
    grid = spark.range(0, steps + 1).select(
        F.timestamp_micros(F.lit(int(first.timestamp() * 1_000_000)) + F.col("id") * F.lit(60_000_000))
        .alias("timestamp"))
    filled = grid.join(trend, "timestamp", "full_outer")
    return conform(filled.select(
        "timestamp", "latency_p95", "avg_duration_ms",
        F.coalesce("error_count", F.lit(0)).alias("error_count"),
        F.coalesce("request_count", F.lit(0)).alias("request_count"),
    ), TREND_SCHEMA)


def service_detail(traces: DataFrame, service: str, as_of, r: str = "1h") -> DataFrame:
    """Current and baseline snapshots and the minute trend of one service in one row."""
    head = traces.sparkSession.range(1).select(F.lit(service).alias("service_name"))
    no_points = F.array().cast("array<struct<" + ",".join(f"{c}:{t}" for c, t in TREND_SCHEMA) + ">>")
    return (head.join(service_snapshots(traces, as_of, r, service), "service_name", "left")
            .join(service_trends(traces, as_of, r, service), "service_name", "left")
            .select("service_name", filled_snapshot("current"), filled_snapshot("baseline"),
                    F.coalesce("trends", no_points).alias("trends")))


# Metrics shown side by side in the service panel, in display order.
COMPARED_METRICS = ["latency_p50", "latency_p95", "latency_p99", "error_rate",
                    "avg_duration_ms", "requests_per_second"]


def pct_change(current: Column, baseline: Column) -> Column:
    """(current - baseline) / baseline * 100; null when baseline is 0 or a side is null."""
    return F.when(baseline != 0, (current - baseline) / baseline * F.lit(100.0))


def change_label(pct: Column) -> Column:
    """'~' within 1 %, else signed percent with one decimal ('+12.3%', '-4.0%')."""
    rounded = F.format_string("%.1f", F.round(pct, 1))
    return (F.when(pct.isNull(), F.lit(None).cast("string"))
            .when(F.abs(pct) < 1, F.lit("~"))
            .when(pct > 0, F.concat(F.lit("+"), rounded, F.lit("%")))
            .otherwise(F.concat(rounded, F.lit("%"))))


def change_direction(pct: Column) -> Column:
    return (F.when(pct.isNull(), F.lit(None).cast("string"))
            .when(F.abs(pct) < 1, F.lit("flat"))
            .when(pct > 0, F.lit("worse"))
            .otherwise(F.lit("better")))


def metrics_comparison(traces: DataFrame, service: str, as_of, r: str = "1h") -> DataFrame:
    """Six metrics of one service, current against baseline, with change and label."""
    head = traces.sparkSession.range(1).select(F.lit(service).alias("service_name"))
    both = (head.join(service_snapshots(traces, as_of, r, service), "service_name", "left")
            .select(filled_snapshot("current"), filled_snapshot("baseline")))
    rows = both.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"current.{m}").alias("current"),
                 F.col(f"baseline.{m}").alias("baseline")) for m in COMPARED_METRICS])).alias("x")
    ).select("x.*")
    pct = pct_change(F.col("current"), F.col("baseline"))
    return (rows.withColumn("pct_change", pct)
            .withColumn("label", change_label(F.col("pct_change")))
            .withColumn("direction", change_direction(F.col("pct_change"))))


ROLLUP_SCHEMA = [
    ("service_name", "string"), ("minute", "timestamp"), ("request_count", "bigint"),
    ("error_count", "bigint"), ("duration_count", "bigint"), ("duration_sum", "double"),
    ("duration_max", "double"), ("p50", "double"), ("p95", "double"), ("p99", "double"),
]

# Size parameter of the stored KLL sketches: normalised rank error about 0.3 %.
ROLLUP_SKETCH_K = 1000


def minute_rollup(traces: DataFrame, with_sketch: bool = False) -> DataFrame:
    """Per (service_name, minute): counts, duration sum/max and exact p50/p95/p99.

    With ``with_sketch`` the rows also carry ``duration_sketch``, a KLL sketch of the
    minute's durations, so that coarser percentiles can later be merged from the stored
    rows without rescanning spans.
    """
    rows = span_rows(traces).withColumn("minute", minute(F.col("trace_start")))
    extra = base_aggs()
    if with_sketch:
        extra = extra + [F.kll_sketch_agg_double(F.col("duration_ms"), F.lit(ROLLUP_SKETCH_K))
                         .alias("duration_sketch")]
    m = exact_percentiles_of_small_groups(rows, ["service_name", "minute"], "duration_ms",
                                          [0.5, 0.95, 0.99], extra_aggs=extra)
    m = m.withColumnRenamed("n", "duration_count").withColumnRenamed("max_duration_ms", "duration_max")
    m = m.withColumn("duration_sum", F.when(F.col("duration_count") > 0, F.col("duration_sum")))
    cols = [F.col(c).cast(t).alias(c) for c, t in ROLLUP_SCHEMA]
    if with_sketch:
        cols.append(F.col("duration_sketch"))
    return m.select(*cols)


HOURLY_SCHEMA = [
    ("service_name", "string"), ("hour", "timestamp"), ("n", "bigint"),
    ("request_count", "bigint"), ("p50", "double"), ("p95", "double"), ("p99", "double"),
]


def hourly_percentiles_from_rollup(rollup: DataFrame) -> DataFrame:
    """Per (service_name, hour) percentiles merged from stored minute sketches.

    Reads only the rollup rows (one per service-minute): counts add up exactly and the
    KLL sketches merge, so no span is rescanned.
    """
    merged = (rollup.withColumn("hour", hour(F.col("minute")))
              .groupBy("service_name", "hour")
              .agg(F.sum("duration_count").alias("n"),
                   F.sum("request_count").alias("request_count"),
                   F.kll_merge_agg_double("duration_sketch").alias("sk")))
    q = lambda p: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sk", F.lit(p)))
    return conform(merged.select("service_name", "hour", "n", "request_count",
                                 q(0.5).alias("p50"), q(0.95).alias("p95"), q(0.99).alias("p99")),
                   HOURLY_SCHEMA)


APPROX_SCHEMA = [("service_name", "string"), ("n", "bigint"), ("p50", "double"),
                 ("p95", "double"), ("p99", "double")]


def approx_service_percentiles(traces: DataFrame, as_of, r: str = "1h",
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 per service over the current range in a single pass.

    GK sketches are built per partition and merged after the shuffle, so memory per
    service is bounded whatever its size; the rank error is at most n / accuracy.
    """
    rows = span_rows(traces, since=current_start(as_of, r))
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("service_name").agg(F.count("duration_ms").alias("n"), q.alias("q"))
    return conform(agg.select("service_name", "n", F.col("q")[0].alias("p50"),
                              F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")),
                   APPROX_SCHEMA)
