"""Service health: per-service metrics over a trailing range judged against the range
before it, and the list views, alerts and history built on it.

All variants share one plan: span rows are read once from ``as_of - 2r`` on (the bound
reaches the Parquet scan), each row is tagged with the windows it belongs to, and one
grouped pass (plus the bounded percentile refinement) computes current and baseline
metrics together; a pivot of the small per-(service, window) table replaces a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlens.functions.frames import conform
from spanlens.functions.health import error_rate_status, latency_traffic_status
from spanlens.functions.timerange import (TIME_RANGES, baseline_start, range_seconds,
                                          to_instant, ts_lit)
from spanlens.operators.metrics import grouped_metrics, sliding_metrics
from spanlens.operators.spans import span_rows

HEALTH_SCHEMA = [
    ("service_name", "string"), ("current_latency_p50", "double"),
    ("current_latency_p95", "double"), ("current_latency_p99", "double"),
    ("avg_duration_ms", "double"), ("max_duration_ms", "double"), ("error_count", "bigint"),
    ("request_count", "bigint"), ("error_rate", "double"), ("requests_per_second", "double"),
    ("health_status", "string"),
]
HEALTH_COLUMNS = [c for c, _ in HEALTH_SCHEMA]
NUMERIC_HEALTH_COLUMNS = [c for c, t in HEALTH_SCHEMA if t in ("double", "bigint")]


def _tag(label: Column, seconds: int, win: str) -> Column:
    return F.struct(label.alias("tag"), F.lit(seconds).alias("seconds"), F.lit(win).alias("win"))


def _health_from_tagged(tagged: DataFrame, status_rule: str) -> DataFrame:
    """Health rows per (tag, seconds, service_name) from rows tagged with windows."""
    return _judged(grouped_metrics(tagged, ["tag", "seconds", "service_name", "win"]), status_rule)


def _judged(m: DataFrame, status_rule: str) -> DataFrame:
    """Health rows from the metrics of each (tag, seconds, service_name) and window."""
    cur = F.col("win") == "current"
    base = (F.col("win") == "baseline") & F.col("service_name").isNotNull()
    pv = m.groupBy("tag", "seconds", "service_name").agg(
        F.max(F.when(cur, F.col("p50"))).alias("current_latency_p50"),
        F.max(F.when(cur, F.col("p95"))).alias("current_latency_p95"),
        F.max(F.when(cur, F.col("p99"))).alias("current_latency_p99"),
        F.max(F.when(cur, F.col("avg_duration_ms"))).alias("avg_duration_ms"),
        F.max(F.when(cur, F.col("max_duration_ms"))).alias("max_duration_ms"),
        F.max(F.when(cur, F.col("error_count"))).alias("error_count"),
        F.max(F.when(cur, F.col("request_count"))).alias("request_count"),
        F.max(F.when(base, F.col("p50"))).alias("baseline_p50"),
        F.max(F.when(base, F.col("request_count"))).alias("baseline_count"),
    ).where(F.col("request_count").isNotNull())
    out = (pv.withColumn("error_rate", F.col("error_count").cast("double") / F.col("request_count"))
           .withColumn("requests_per_second", F.col("request_count") / F.col("seconds").cast("double")))
    if status_rule == "latency_traffic":
        status = latency_traffic_status(F.col("current_latency_p50"), F.col("baseline_p50"),
                                        F.col("request_count"), F.col("baseline_count"))
    elif status_rule == "error_rate":
        status = error_rate_status(F.col("error_rate"))
    else:
        raise ValueError("status_rule must be 'latency_traffic' or 'error_rate'")
    return out.withColumn("health_status", status)


def _range_tags(ts: Column, as_of, ranges: Sequence[str], with_baseline: bool) -> Column:
    tags = []
    for r in ranges:
        s = range_seconds(r)
        cur_lo = ts_lit(to_instant(as_of) - timedelta(seconds=s))
        base_lo = ts_lit(to_instant(as_of) - timedelta(seconds=2 * s))
        t = F.when(ts >= cur_lo, _tag(F.lit(r), s, "current"))
        if with_baseline:
            t = t.when(ts >= base_lo, _tag(F.lit(r), s, "baseline"))
        tags.append(t)
    return F.filter(F.array(*tags), lambda x: x.isNotNull())


def multi_range_health(traces: DataFrame, as_of, ranges: Sequence[str] = ("15m", "1h", "24h"),
                       status_rule: str = "latency_traffic",
                       with_baseline_columns: bool = False) -> DataFrame:
    """Health rows for several ranges at one ``as_of`` from a single scan.

    Returns the health columns plus ``time_range``.  A span row is tagged once per range
    whose current or baseline window holds it, so the spans are read once for all ranges.
    """
    with_base = status_rule == "latency_traffic"
    longest = max(range_seconds(r) for r in ranges)
    since = to_instant(as_of) - timedelta(seconds=(2 if with_base else 1) * longest)
    rows = span_rows(traces, since=since)
    tagged = (rows.select("service_name", "duration_ms", "is_error",
                          F.explode(_range_tags(F.col("trace_start"), as_of, ranges, with_base)).alias("t"))
              .select("service_name", "duration_ms", "is_error", "t.*"))
    h = _health_from_tagged(tagged, status_rule)
    extra = ["baseline_p50", "baseline_count"] if with_baseline_columns else []
    return h.select(F.col("tag").alias("time_range"), *HEALTH_COLUMNS, *extra)


def service_health(traces: DataFrame, as_of, r: str = "1h",
                   status_rule: str = "latency_traffic") -> DataFrame:
    """Per-service latency percentiles, errors, request rate and health status.

    Current window ``trace_start >= as_of - r`` (no upper bound), baseline window
    ``[as_of - 2r, as_of - r)``.  One row per service with a current span; a null name is
    its own group and never has a baseline.  ``status_rule='error_rate'`` judges by the
    current error rate instead and does not read the baseline range at all.
    """
    return conform(multi_range_health(traces, as_of, [r], status_rule), HEALTH_SCHEMA)


def service_health_by_error_rate(traces: DataFrame, as_of, r: str = "1h") -> DataFrame:
    return service_health(traces, as_of, r, status_rule="error_rate")


def health_timeline(traces: DataFrame, start, end, step: str = "15m", r: str = "1h") -> DataFrame:
    """``service_health`` at every ``as_of`` of a grid from ``start`` to ``end`` (inclusive).

    Each point sees only traces that started before it, so later ones don't change it.  A point's
    baseline is what is current one range earlier, so each window is worked out once for both.
    """
    r_s, step_s = range_seconds(r), range_seconds(step)
    t0, t1 = to_instant(start), to_instant(end)
    t0_us = int(t0.timestamp() * 1_000_000)
    last = int((t1 - t0).total_seconds() // step_s)
    rows = span_rows(traces.where(F.col("trace_start") < ts_lit(t1)), since=t0 - timedelta(seconds=2 * r_s))

    # Windows are made up of panes; they end at a point, or one range before it.
    pane_s = gcd(r_s, step_s)
    length, apart = r_s // pane_s, step_s // pane_s
    rows = rows.withColumn("pane", F.floor((F.unix_micros("trace_start") - t0_us) / (pane_s * 1_000_000)))

    def point_at(end: Column) -> Column:
        return F.when((end % apart == 0) & end.between(0, last * apart), (end / apart).cast("int"))

    wins = F.array(F.struct(point_at(F.col("end")).alias("tag"), F.lit("current").alias("win")),
                   F.struct(point_at(F.col("end") + length).alias("tag"), F.lit("baseline").alias("win")))
    metrics = sliding_metrics(rows, length, lambda end: point_at(end).isNotNull() | point_at(end + length).isNotNull())
    tagged = metrics.select("*", F.explode(wins).alias("t")).select("*", "t.*", F.lit(r_s).alias("seconds"))
    h = _judged(tagged.where(F.col("tag").isNotNull()), "latency_traffic")
    as_of_col = F.timestamp_micros(F.lit(t0_us) + F.col("tag").cast("long") * F.lit(step_s * 1_000_000))
    return conform(h.withColumn("as_of", as_of_col),
                   [("as_of", "timestamp")] + HEALTH_SCHEMA)


# Columns a user may sort the service list by.
SORTABLE_COLUMNS = ["service_name", "health_status", "current_latency_p50", "current_latency_p95",
                    "current_latency_p99", "error_rate", "request_count", "requests_per_second"]


def sort_services(health: DataFrame, field: str = "request_count", order: str = "desc") -> DataFrame:
    """Health rows with ``rank``: position after sorting by ``field`` (text lower-cased,
    nulls last), ties in the default order (request_count desc, service_name asc).

    The input holds one row per service, so a single ordered window is small.
    """
    if field not in SORTABLE_COLUMNS:
        raise ValueError(f"cannot sort by {field!r}")
    key = F.lower(F.col(field)) if field in ("service_name", "health_status") else F.col(field)
    key = key.desc_nulls_last() if order == "desc" else key.asc_nulls_last()
    w = Window.orderBy(key, F.col("request_count").desc_nulls_last(), F.col("service_name").asc_nulls_last())
    return health.withColumn("rank", F.row_number().over(w).cast("int"))


def filter_services(health: DataFrame, name_pattern: str | None = None,
                    statuses: Sequence[str] | None = None, min_error_rate: float | None = None,
                    min_requests: int | None = None) -> DataFrame:
    """Health rows meeting every given filter; a null value fails its filter."""
    cond = F.lit(True)
    if name_pattern:
        cond = cond & F.coalesce(F.col("service_name").rlike(name_pattern), F.lit(False))
    if statuses is not None:
        cond = cond & F.coalesce(F.col("health_status").isin(list(statuses)), F.lit(False))
    if min_error_rate is not None:
        cond = cond & F.coalesce(F.col("error_rate") >= F.lit(min_error_rate), F.lit(False))
    if min_requests is not None:
        cond = cond & F.coalesce(F.col("request_count") >= F.lit(min_requests), F.lit(False))
    return health.where(cond)


# Metrics offered in service comparison, in display order.
COMPARED_HEALTH_METRICS = ["current_latency_p50", "current_latency_p95", "current_latency_p99",
                           "avg_duration_ms", "max_duration_ms", "error_rate",
                           "requests_per_second", "request_count", "error_count"]


def unpivot_metrics(health: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """One row per (keys, metric) with the metric's value as double."""
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in metrics])
    return health.select(*keys, F.explode(arr).alias("x")).select(*keys, "x.metric", "x.value")


def compare_services(health: DataFrame, names: Sequence[str]) -> DataFrame:
    """Side-by-side metrics of the chosen services; names without a health row give nulls."""
    spark = health.sparkSession
    wanted = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "service_name string")
    metrics = spark.createDataFrame([(m,) for m in COMPARED_HEALTH_METRICS], "metric string")
    values = unpivot_metrics(health.join(wanted, "service_name", "left_semi"), ["service_name"],
                             COMPARED_HEALTH_METRICS)
    grid = wanted.crossJoin(metrics)
    return grid.join(values, ["service_name", "metric"], "left").select("service_name", "metric", "value")


_COMPARATORS = {">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
                "<=": lambda a, b: a <= b, "=": lambda a, b: a == b, "!=": lambda a, b: a != b}


def _compare(comparator: Column, value: Column, threshold: Column) -> Column:
    expr = F.lit(False)
    for op, fn in _COMPARATORS.items():
        expr = F.when(comparator == op, F.coalesce(fn(value, threshold), F.lit(False))).otherwise(expr)
    return expr


ALERT_SCHEMA = [("rule_id", "bigint"), ("service_name", "string"), ("metric", "string"),
                ("value", "double"), ("threshold", "double"), ("severity", "string"),
                ("time_range", "string")]


def threshold_alerts(traces: DataFrame, rules: DataFrame, as_of,
                     ranges: Sequence[str] = tuple(TIME_RANGES)) -> DataFrame:
    """Every breach of an enabled threshold rule against service health at ``as_of``.

    Health for all ranges comes from one scan (``multi_range_health``), without the baselines,
    as no rule can name a status; rules join the unpivoted health on (time_range, metric) and, for rules naming a service, on the
    service too, so no rule is paired with every row.
    """
    health = multi_range_health(traces, as_of, ranges, status_rule="error_rate")
    values = unpivot_metrics(health, ["time_range", "service_name"], NUMERIC_HEALTH_COLUMNS)
    live = rules.where(F.col("enabled") & F.col("threshold").isNotNull()).select(
        "rule_id", F.col("service_name").alias("rule_service"), "metric", "comparator",
        "threshold", "time_range", "severity")
    named = live.where(F.col("rule_service").isNotNull()).join(
        values, (live["time_range"] == values["time_range"]) & (live["metric"] == values["metric"])
        & (live["rule_service"] == values["service_name"]))
    anyone = live.where(F.col("rule_service").isNull()).alias("r").join(
        values.alias("v"), ["time_range", "metric"])
    cols = lambda df, tr, mt: df.select("rule_id", "service_name", mt, "value", "threshold",
                                        "severity", tr, "comparator")
    both = cols(named, live["time_range"], live["metric"]).unionByName(
        cols(anyone, "time_range", "metric"))
    breached = both.where(_compare(F.col("comparator"), F.col("value"), F.col("threshold")))
    return conform(breached, ALERT_SCHEMA)


DISPLAY_SCHEMA = [("service_name", "string"), ("health_status", "string"), ("p50_text", "string"),
                  ("p95_text", "string"), ("p99_text", "string"), ("avg_text", "string"),
                  ("error_rate_text", "string"), ("rps_text", "string"), ("requests_text", "string")]


def fixed2(c: Column) -> Column:
    """Exactly two decimals, half up; null stays null."""
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


def service_list_display(health: DataFrame) -> DataFrame:
    """Health rows as display text: fixed decimals, percent and thousands separators."""
    return conform(health.select(
        "service_name", "health_status",
        fixed2(F.col("current_latency_p50")).alias("p50_text"),
        fixed2(F.col("current_latency_p95")).alias("p95_text"),
        fixed2(F.col("current_latency_p99")).alias("p99_text"),
        fixed2(F.col("avg_duration_ms")).alias("avg_text"),
        F.when(F.col("error_rate").isNotNull(),
               F.concat(fixed2(F.col("error_rate") * 100), F.lit("%"))).alias("error_rate_text"),
        fixed2(F.col("requests_per_second")).alias("rps_text"),
        F.format_number(F.col("request_count"), 0).alias("requests_text"),
    ), DISPLAY_SCHEMA)
