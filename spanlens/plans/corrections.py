"""Corrects stored results after late spans have arrived.

A trace's spans all count at the trace's start, so late spans can change stored results only
near the starts, old and new, of the traces that they belong to.  Each correction finds those
instants, computes what depends on them again and replaces it.  All else stays unread.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.functions.timerange import minute, range_seconds, to_instant, ts_lit, utc_date
from spanlens.operators.health import HEALTH_SCHEMA, health_timeline
from spanlens.operators.metrics import minute_rollup
from spanlens.session import stored

TIMELINE_DDL = ", ".join(f"{c} {t}" for c, t in [("as_of", "timestamp"), *HEALTH_SCHEMA, ("as_of_date", "date")])

# What a correction of the health history compares.
JUDGED_COLUMNS = ["request_count", "error_count", "health_status"]


def touched_starts(spans: DataFrame, cutoff) -> DataFrame:
    """The starts, as known at ``cutoff`` and now, of each trace with a span ingested after it."""
    late = spans.where(F.col("ingested_at") > ts_lit(cutoff)).select("trace_id").distinct()
    known = F.when(F.col("ingested_at") <= ts_lit(cutoff), F.col("start_time"))
    starts = spans.join(late, "trace_id", "left_semi").groupBy("trace_id").agg(
        F.array(F.min("start_time"), F.min(known)).alias("starts"))
    return starts.select(F.explode("starts").alias("trace_start")).where("trace_start IS NOT NULL").distinct()


def _days(dates: DataFrame) -> list[date]:
    """The distinct days in a one-column table; there are at most as many as stored partitions."""
    return sorted(row[0] for row in dates.distinct().collect())


def _near(instant: Column, days: Iterable[date], lead: timedelta = timedelta()) -> Column:
    """Whether an instant is on one of the sorted ``days``, or less than ``lead`` before it."""
    runs: list[list[date]] = []
    for day in days:
        if runs and day - runs[-1][1] == timedelta(days=1):
            runs[-1][1] = day
        else:
            runs.append([day, day])
    midnight = lambda day: datetime.combine(day, time(), timezone.utc)
    return reduce(or_, [(instant >= ts_lit(midnight(first) - lead)) & (instant < ts_lit(midnight(last) + timedelta(days=1)))
                        for first, last in runs], F.lit(False))


def _replace_days(rows: DataFrame, path: str, column: str, days: Iterable[date]) -> None:
    """Replace the partitions of ``days``, also those that have no rows any more."""
    for day in days:
        rows.where(F.col(column) == F.lit(day)).drop(column).write.mode("overwrite").parquet(
            f"{path}/{column}={day.isoformat()}")


def write_health_timeline(traces: DataFrame, path: str, start, end, step: str = "15m", r: str = "1h") -> DataFrame:
    """Store ``health_timeline`` as a history table with one partition per day."""
    history = health_timeline(traces, start, end, step, r).withColumn("as_of_date", utc_date(F.col("as_of")))
    history.repartition("as_of_date").write.mode("overwrite").partitionBy("as_of_date").parquet(path)
    return traces.sparkSession.read.schema(TIMELINE_DDL).parquet(path)


def correct_health_history(traces: DataFrame, spans: DataFrame, cutoff, path: str, start, end,
                           step: str = "15m", r: str = "1h") -> DataFrame:
    """Correct the history at ``path`` for spans ingested after ``cutoff``; return what changed.

    ``traces`` are the assembled traces with the late spans in them.  The grid and range are
    those that ``write_health_timeline`` got.  Only days with a point whose current or earlier
    range holds a touched trace are computed again.  The result has one row per point and
    service that appears, disappears or has another count or status.  A second run changes
    nothing and returns no rows.  After a run that stopped half-way, the next one corrects and
    returns what is left.
    """
    lead = timedelta(seconds=2 * range_seconds(r))
    at = F.col("trace_start")
    reached = touched_starts(spans, cutoff).select(F.explode(F.sequence(utc_date(at), utc_date(at + F.lit(lead)))))
    days = [d for d in _days(reached) if to_instant(start).date() <= d <= to_instant(end).date()]
    now = health_timeline(traces.where(_near(at, days, lead)), start, end, step, r)
    now = stored(now.withColumn("as_of_date", utc_date(F.col("as_of"))).where(F.col("as_of_date").isin(days)), "health-history")
    before = traces.sparkSession.read.schema(TIMELINE_DDL).parquet(path).where(F.col("as_of_date").isin(days))

    judged = F.struct(*JUDGED_COLUMNS)
    both = before.select("as_of", "service_name", judged.alias("old")).unionByName(
        now.select("as_of", "service_name", judged.alias("new")), allowMissingColumns=True)
    changes = both.groupBy("as_of", "service_name").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    changes = stored(changes.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "as_of", "service_name",
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in JUDGED_COLUMNS for side in ("old", "new")]), "health-changes")
    _replace_days(now, path, "as_of_date", days)
    return changes


def correct_minute_rollup(traces: DataFrame, spans: DataFrame, cutoff, path: str) -> DataFrame:
    """Correct the stored minute rollup at ``path`` for spans ingested after ``cutoff``.

    Only the minutes in which a touched trace starts, or started before, are summarised again
    from ``traces``, which have the late spans in them.  The other minutes of those days keep
    their stored rows.  A second run gives the same table.
    """
    spark = traces.sparkSession
    minutes = stored(touched_starts(spans, cutoff).select(minute(F.col("trace_start")).alias("minute")).distinct(), "minutes")
    days = _days(minutes.select(utc_date(F.col("minute"))))
    touched = traces.where(_near(F.col("trace_start"), days)).withColumn("minute", minute(F.col("trace_start")))
    again = minute_rollup(touched.join(minutes, "minute", "left_semi").drop("minute"), with_sketch=True)
    table = spark.read.schema(f"{_ddl(again)}, minute_date date").parquet(path)
    kept = table.where(F.col("minute_date").isin(days)).join(minutes, "minute", "left_anti")
    rows = kept.unionByName(again.withColumn("minute_date", utc_date(F.col("minute"))))
    _replace_days(stored(rows, "minute-rollup"), path, "minute_date", days)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
