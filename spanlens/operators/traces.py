"""Trace list, trace detail and trace-shape operators over the assembled trace table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.functions.frames import conform
from spanlens.functions.timerange import current_start, ts_lit
from spanlens.operators.spans import distinct_span_rows

TRACE_INFO_SCHEMA = [("trace_id", "string"), ("trace_start", "timestamp"),
                     ("services_involved", "array<string>"), ("total_duration_ms", "double"),
                     ("span_count", "bigint")]

# Rows shown in a trace list.
TRACE_LIST_LIMIT = 100


def recent_traces(traces: DataFrame, as_of, r: str = "1h", service: str | None = None,
                  limit: int = TRACE_LIST_LIMIT) -> DataFrame:
    """The ``limit`` most recent traces with ``trace_start >= as_of - r``, latest first,
    ties by smaller trace_id; optionally only traces whose services include ``service``.

    Ordering plus limit plans as a per-partition top-k merged on one task, so only
    ``limit`` rows per partition move.
    """
    kept = traces.where(F.col("trace_start") >= ts_lit(current_start(as_of, r)))
    if service is not None:
        kept = kept.where(F.coalesce(F.array_contains("services_involved", F.lit(service)), F.lit(False)))
    top = (kept.orderBy(F.col("trace_start").desc(), F.col("trace_id").asc()).limit(limit)
           .select("trace_id", "trace_start", "services_involved",
                   F.col("total_trace_duration_ms").alias("total_duration_ms"), "span_count"))
    return conform(top, TRACE_INFO_SCHEMA)


TRACE_DETAIL_SCHEMA = [("trace_id", "string"), ("trace_start", "timestamp"),
                       ("service_name", "string"), ("total_duration_ms", "double")]


def trace_detail(traces: DataFrame, spans: DataFrame, trace_id: str) -> DataFrame:
    """One trace's header with the time spent in each service.

    No header row: no output.  Per distinct service among the trace's distinct span rows,
    the sum of non-null durations; no span rows: one row with null service and total.
    Both tables are read with a pushed-down equality on trace_id.
    """
    header = (traces.where(F.col("trace_id") == F.lit(trace_id))
              .select("trace_id", "trace_start").limit(1))
    per_service = (spans.where(F.col("trace_id") == F.lit(trace_id)).dropDuplicates()
                   .groupBy("trace_id", "service_name")
                   .agg(F.sum("duration_ms").alias("total_duration_ms")))
    out = header.join(per_service, "trace_id", "left")
    return conform(out, TRACE_DETAIL_SCHEMA)


OVERVIEW_COLUMNS = ["trace_id", "trace_start", "start_text", "services"]


def trace_overview(traces: DataFrame, spans: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every trace with its start as local time text and the time spent in each service.

    ``services`` has a struct per distinct service of the trace's distinct span rows: the longest
    total duration first, unknown ones last, ties by name.  It is empty for a trace without spans.
    """
    per_service = distinct_span_rows(spans).groupBy("trace_id", "service_name").agg(
        F.sum("duration_ms").alias("total_duration_ms"))
    # Structs sort by their fields in turn, nulls first.
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("total_duration_ms").isNull().alias("unknown"), (-F.col("total_duration_ms")).alias("descending"),
        "service_name", "total_duration_ms")))
    services = per_service.groupBy("trace_id").agg(F.transform(ordered, lambda s: F.struct(
        s["service_name"].alias("service_name"), s["total_duration_ms"].alias("total_duration_ms"))).alias("services"))
    local = F.convert_timezone(F.current_timezone(), F.lit(zone), F.col("trace_start").cast("timestamp_ntz"))
    none = F.array().cast("array<struct<service_name:string,total_duration_ms:double>>")
    return traces.select("trace_id", "trace_start").join(services, "trace_id", "left").select(
        "trace_id", "trace_start", F.date_format(local, "yyyy-MM-dd HH:mm:ss").alias("start_text"),
        F.coalesce("services", none).alias("services"))


TRACE_LIST_VIEW_SCHEMA = [("trace_id", "string"), ("trace_id_short", "string"),
                          ("trace_start", "timestamp"), ("shown_services", "array<string>"),
                          ("hidden_count", "int"), ("total_duration_ms", "double"),
                          ("span_count", "bigint")]

# Characters of a trace id shown in the list, and services shown before "+N".
SHORT_ID_CHARS = 16
SHOWN_SERVICES = 5


def trace_list_view(recent: DataFrame) -> DataFrame:
    """Trace list rows for display: shortened id, first five services, count of the rest."""
    arr = F.col("services_involved")
    out = recent.select(
        "trace_id",
        F.concat(F.substring("trace_id", 1, SHORT_ID_CHARS), F.lit("...")).alias("trace_id_short"),
        "trace_start",
        F.when(arr.isNotNull(), F.slice(arr, 1, SHOWN_SERVICES)).alias("shown_services"),
        F.when(arr.isNotNull(), F.greatest(F.size(arr) - SHOWN_SERVICES, F.lit(0))).otherwise(0).alias("hidden_count"),
        "total_duration_ms", "span_count")
    return conform(out, TRACE_LIST_VIEW_SCHEMA)


def service_picker(recent: DataFrame) -> DataFrame:
    """Distinct non-null service names of the given traces' services_involved."""
    return (recent.select(F.explode("services_involved").alias("service_name"))
            .where(F.col("service_name").isNotNull()).distinct())


def trace_service_count(traces: DataFrame) -> DataFrame:
    """Services, stored span count and span_details length per trace."""
    size_or_null = lambda c: F.when(F.col(c).isNotNull(), F.size(c))
    return conform(traces.select("trace_id", size_or_null("services_involved").alias("service_count"),
                                 "span_count", size_or_null("span_details").alias("detail_count")),
                   [("trace_id", "string"), ("service_count", "int"), ("span_count", "bigint"),
                    ("detail_count", "int")])
