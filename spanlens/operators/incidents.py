"""Breaches of threshold rules in fixed time windows, and the incidents that they form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlens.functions.timerange import TIME_RANGES, truncate
from spanlens.operators.health import NUMERIC_HEALTH_COLUMNS, _compare, unpivot_metrics
from spanlens.operators.metrics import grouped_metrics
from spanlens.operators.spans import span_hash, span_key, without_repeats
from spanlens.session import stored

# Every window is made up of whole slots of this many seconds.
SLOT = 900
ALL_TIME = (-(1 << 60), 1 << 60)


def window_metrics(spans: DataFrame, bounds: dict[str, tuple[int, int]]) -> DataFrame:
    """Health metrics per time range, service and window of that length, aligned to the epoch.

    ``bounds`` gives for each time range the stretch, in microseconds since the epoch, that its
    windows lie in.
    """
    start = F.unix_micros("start_time")
    tags = [F.when((start >= since) & (start < until), F.struct(
        F.lit(name).alias("time_range"), F.lit(float(TIME_RANGES[name])).alias("seconds"),
        truncate(F.col("start_time"), TIME_RANGES[name]).alias("window_start")))
        for name, (since, until) in bounds.items()]
    tagged = spans.select("service_name", "duration_ms", "is_error", F.explode(
        F.filter(F.array(*tags), lambda tag: tag.isNotNull())).alias("tag")).select("*", "tag.*")
    found = grouped_metrics(tagged, ["time_range", "seconds", "service_name", "window_start"], names=[
        "current_latency_p50", "current_latency_p95", "current_latency_p99"])
    return found.withColumn("error_rate", F.col("error_count").cast("double") / F.col("request_count")).withColumn(
        "requests_per_second", F.col("request_count") / F.col("seconds"))


def rule_breaches(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Each window's values that breach an enabled rule, with the rule's columns.

    A rule without a service applies to all; a null value never breaches.
    """
    values = unpivot_metrics(windows, ["time_range", "service_name", "window_start"], NUMERIC_HEALTH_COLUMNS)
    live = rules.where(F.col("enabled") & F.col("threshold").isNotNull()).withColumnRenamed(
        "service_name", "rule_service")
    return values.join(live, ["time_range", "metric"]).where(
        (F.col("rule_service").isNull() | (F.col("rule_service") == F.col("service_name")))
        & _compare(F.col("comparator"), F.col("value"), F.col("threshold")))


def window_breaches(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Breaches of enabled threshold rules, one row per rule, service and window."""
    return rule_breaches(windows, rules).select(
        "rule_id", "service_name", "window_start", "metric", "value", "threshold", "severity")


def join_incidents(breaches: DataFrame) -> DataFrame:
    """Runs of breached windows that follow each other without a gap, per rule and service."""
    length = F.element_at(F.create_map(*[F.lit(v) for pair in TIME_RANGES.items() for v in pair]), F.col("time_range"))
    begin = F.unix_seconds("window_start")
    place = F.row_number().over(Window.partitionBy("rule_id", "service_name").orderBy("window_start"))
    worst = F.when(F.first("comparator") == "<", F.min("value")).otherwise(F.max("value"))
    return breaches.select("*", begin.alias("begin"), length.alias("length"), (begin - place * length).alias("run")).groupBy(
        "rule_id", "service_name", "metric", "severity", "run").agg(
        F.min("begin").alias("started"), F.max(F.col("begin") + F.col("length")).alias("ended"),
        F.count("*").alias("windows"), worst.alias("worst")).drop("run")


def _slot(seconds: Column) -> Column:
    return F.floor(seconds / SLOT).cast("long").alias("slot")


def alert_incidents(spans: DataFrame, rules: DataFrame, logs: DataFrame) -> DataFrame:
    """Incidents with the traces, calling services and error log lines of their time.

    Breaches are judged over all distinct spans with a service, however late they came.  A log
    line belongs to an incident if it names the service and has "error" in it, in any case.
    Spans and logs are brought down to what each slot of 15 minutes holds before they meet the
    incidents, so a long incident or many rules don't multiply the rows.
    """
    named = spans.where(F.col("service_name").isNotNull())
    measured = without_repeats(named.select(
        "service_name", "start_time", "duration_ms", "is_error", span_hash().alias("row_hash"), span_key().alias("row_key")))
    windows = window_metrics(measured, dict.fromkeys(TIME_RANGES, ALL_TIME))
    incidents = stored(join_incidents(rule_breaches(windows, rules)), "incidents")
    key = ["rule_id", "service_name", "started"]
    slots = incidents.select(*key, F.explode(F.sequence(
        F.floor(F.col("started") / SLOT), F.floor(F.col("ended") / SLOT) - 1)).alias("slot"))

    at = _slot(F.unix_micros("start_time") / 1_000_000)
    # A trace counts in the first of an incident's slots that it has, so it is noted with the slot before.
    visits = named.select("service_name", "trace_id", at).repartition("service_name", "trace_id").distinct()
    earlier = F.lag("slot").over(Window.partitionBy("service_name", "trace_id").orderBy("slot"))
    traces = visits.withColumn("earlier", earlier).groupBy("service_name", "slot", "earlier").agg(
        F.count("*").alias("traces"))
    # Both sides are dealt out as the join needs them, so removing repeats takes no other shuffle.
    parents = named.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("service_name").alias("caller"))
    children = named.where(F.col("parent_span_id").isNotNull()).select("trace_id", "parent_span_id", "service_name", at)
    callers = children.repartition("trace_id", "parent_span_id").distinct().join(
        parents.repartition("trace_id", "parent_span_id").distinct(), ["trace_id", "parent_span_id"]).where(
        F.col("caller") != F.col("service_name")).select("service_name", "slot", "caller").distinct()

    message = F.lower("message")
    errors = logs.where(message.contains("error")).groupBy(_slot(F.col("timestamp")), message.alias("line")).agg(
        F.count("*").alias("lines"))
    mentions = slots.select("slot", "service_name").distinct().join(errors, "slot").where(
        F.col("line").contains(F.lower("service_name"))).groupBy("slot", "service_name").agg(
        F.sum("lines").alias("lines"))

    def per_incident(found: DataFrame, count: Column) -> DataFrame:
        return slots.join(found, ["service_name", "slot"]).groupBy(*key).agg(count)

    new = F.col("earlier").isNull() | (F.col("earlier") < F.floor(F.col("started") / SLOT))

    def instant(name: str) -> Column:
        return F.timestamp_seconds(name).alias(name)

    return (incidents.join(per_incident(traces, F.sum(F.when(new, F.col("traces"))).alias("traces")), key, "left")
            .join(per_incident(callers, F.countDistinct("caller").alias("callers")), key, "left")
            .join(per_incident(mentions, F.sum("lines").alias("log_entries")), key, "left")
            .select("rule_id", "service_name", instant("started"), instant("ended"), "metric", "severity",
                    "windows", "worst", *[F.coalesce(name, F.lit(0)).cast("long").alias(name)
                                          for name in ("traces", "callers", "log_entries")]))
