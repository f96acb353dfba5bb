"""Where failures start, and how far up their traces they spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.functions.frames import join_null_safe
from spanlens.operators.spans import distinct_span_rows
from spanlens.session import stored

GROUP = ["service_name", "operation"]
PLACE = ["trace_id", "span_id"]


def _reached(start: DataFrame, steps: DataFrame) -> DataFrame:
    """``start`` and all it leads to: distinct (up, service_name, operation, trace_id, span_id).

    ``steps`` leads from a span id to the next one within a trace, upwards or not.  Each pass
    takes all traces one step further, so there are as many as the longest chain of failures.
    """
    tag = ["up", *GROUP, *PLACE]
    found = frontier = stored(start.select(*tag).distinct(), "failure-steps")
    while not frontier.isEmpty():
        ahead = frontier.join(steps, ["up", *PLACE]).select(
            "up", *GROUP, "trace_id", F.col("next_id").alias("span_id")).distinct()
        frontier = stored(join_null_safe(ahead, found, tag, "left_anti"), "failure-steps")
        found = found.union(frontier)
    return found


def failure_origins(spans: DataFrame) -> DataFrame:
    """Per (service, operation) the failed calls that no failed call below them explains.

    ``origins`` counts those calls and ``traces`` their traces.  ``failed_callers`` counts the
    failed calls above them that only failed calls connect to them, and ``surfaced`` the origins
    whose failure so reached the start of the trace.  Exact repeated rows count once.

    One walk follows each kind of failure upwards and another the failures of trace starts
    downwards.  Both step over span ids, not over pairs of rows.
    """
    failed = stored(distinct_span_rows(spans).where("is_error").select(*PLACE, "parent_span_id", *GROUP), "failed-spans")
    by_id = failed.groupBy(*PLACE).agg(F.count("*").alias("rows"))
    links = failed.where(F.col("parent_span_id").isNotNull()).select(*PLACE, "parent_span_id").distinct().join(
        by_id.select("trace_id", F.col("span_id").alias("parent_span_id")), ["trace_id", "parent_span_id"])
    steps = stored(links.select(F.lit(True).alias("up"), *PLACE, F.col("parent_span_id").alias("next_id")).union(
        links.select(F.lit(False), "trace_id", "parent_span_id", "span_id")), "failure-links")
    explained = steps.where(~F.col("up")).select(*PLACE).distinct()
    origins = stored(failed.join(explained, PLACE, "left_anti"), "failure-origins")

    is_root = F.col("parent_span_id").isNull()
    above = origins.join(by_id.select("trace_id", F.col("span_id").alias("parent_span_id")),
                         ["trace_id", "parent_span_id"]).select(
        F.lit(True).alias("up"), *GROUP, "trace_id", F.col("parent_span_id").alias("span_id"))
    nothing = F.lit(None).cast("string")
    roots = failed.where(is_root).select(
        F.lit(False).alias("up"), nothing.alias("service_name"), nothing.alias("operation"), *PLACE)
    reached = _reached(above.union(roots), steps)

    callers = reached.where("up").join(by_id, PLACE).groupBy(*GROUP).agg(F.sum("rows").alias("failed_callers"))
    from_root = reached.where(~F.col("up")).select(
        "trace_id", F.col("span_id").alias("parent_span_id"), F.lit(True).alias("below_root"))
    counted = origins.join(from_root, ["trace_id", "parent_span_id"], "left").groupBy(*GROUP).agg(
        F.count("*").alias("origins"), F.countDistinct("trace_id").alias("traces"),
        F.count_if(is_root | F.coalesce("below_root", F.lit(False))).alias("surfaced"))
    return join_null_safe(counted, callers, GROUP, "left").select(
        *GROUP, "origins", "traces", F.coalesce("failed_callers", F.lit(0).cast("long")).alias("failed_callers"), "surfaced")
