"""Where traces spend their time: what each operation does itself, without the calls it awaits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlens.functions.frames import conform
from spanlens.operators.spans import distinct_span_rows
from spanlens.session import stored

BREAKDOWN_SCHEMA = [("service_name", "string"), ("operation", "string"), ("span_count", "bigint"),
                    ("total_ms", "double"), ("own_ms", "double"), ("own_share", "double")]
# Longer durations end here, so that end times stay within a long: some 127,000 years.
MAX_DURATION_US = 4e18


def busy_periods(spans: DataFrame) -> DataFrame:
    """Per (trace_id, link) the periods in which ``running`` children of the span ``link`` run.

    Running totals over starts and ends give periods that don't overlap, so no pair of
    children is ever compared.
    """
    children = spans.where(F.col("parent_span_id").isNotNull())
    steps = children.select("trace_id", F.col("parent_span_id").alias("link"), F.explode(F.array(
        F.struct(F.col("start_us").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end_us").alias("at"), F.lit(-1).alias("step")))).alias("s"))
    changes = steps.groupBy("trace_id", "link", F.col("s.at").alias("from_us")).agg(F.sum("s.step").alias("step"))
    order = Window.partitionBy("trace_id", "link").orderBy("from_us")
    return (changes.withColumn("to_us", F.lead("from_us").over(order))
            .withColumn("running", F.sum("step").over(order))
            .where(F.col("running") > 0).drop("step"))


def latency_breakdown(spans: DataFrame) -> DataFrame:
    """Per (service_name, operation): spans, their total time, their own time and its share.

    Own time leaves out the periods within the span in which at least one child runs.  Exact
    repeated rows count once; rows without a finite duration of 0 or more are left out.
    """
    rows = distinct_span_rows(spans).where(
        (F.col("duration_ms") >= 0) & (F.col("duration_ms") < float("inf"))).select(
        "trace_id", "span_id", "parent_span_id", "service_name", "operation", "duration_ms",
        F.unix_micros("start_time").alias("start_us"))
    length = F.least(F.round(F.col("duration_ms") * 1000), F.lit(MAX_DURATION_US)).cast("long")
    rows = stored(rows.withColumn("end_us", F.col("start_us") + length), "timed-spans")

    periods = busy_periods(rows)
    parents = rows.withColumnRenamed("span_id", "link")
    # A span that names itself as its parent is in its own periods: it needs one more child.
    others = F.col("running") > F.when(F.col("link") == F.col("parent_span_id"), 1).otherwise(0)
    within = F.least("end_us", "to_us") - F.greatest("start_us", "from_us")
    waits = (parents.join(periods, ["trace_id", "link"]).where(others & (within > 0))
             .select("service_name", "operation", F.lit(0).alias("spans"), F.lit(0.0).alias("ms"),
                     within.alias("waited_us")))
    runs = rows.select("service_name", "operation", F.lit(1).alias("spans"), F.col("duration_ms").alias("ms"),
                       F.lit(0).cast("long").alias("waited_us"))
    totals = stored(runs.unionByName(waits).groupBy("service_name", "operation").agg(
        F.sum("spans").alias("span_count"), F.sum("ms").alias("total_ms"),
        (F.sum("ms") - F.sum("waited_us") / 1000).alias("own_ms")), "operation-times")
    whole = totals.agg(F.sum("own_ms").alias("all_ms"))
    return conform(totals.crossJoin(F.broadcast(whole)).withColumn(
        "own_share", F.when(F.col("all_ms") != 0, F.col("own_ms") / F.col("all_ms"))), BREAKDOWN_SCHEMA)
