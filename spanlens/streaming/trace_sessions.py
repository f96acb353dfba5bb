"""Assembled traces from the span stream: sessions of spans that close after a quiet gap.

A session is final once the newest start lies the allowed lateness behind its end.  Each batch
takes the stored rows that have become final since the last one, adds those of sessions that were
still open there, and appends every session that is now closed, once.  So each row is read about
once, however many batches a trace is spread over, and there is no stream state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlens.operators.spans import ASSEMBLED_COLUMNS, with_assembled_rows
from spanlens.session import stored
from spanlens.streaming.on_time import ALWAYS, LATENESS, MEASURED, NEVER, SECOND, OnTimeSpans
from spanlens.streaming.sinks import Changelog
from spanlens.streaming.spans import read_span_stream, run_batches

GAP = 300 * SECOND

# What a session needs of its spans.
SPAN_PARTS = ["trace_id", *MEASURED]

SESSION_COLUMNS = ["session_start", "session_end", *ASSEMBLED_COLUMNS]


def with_sessions(rows: DataFrame, gap: int = GAP) -> DataFrame:
    """Distinct span rows with ``session_start`` and ``session_end``, the last start plus the gap.

    A row belongs to the session before it in its trace if it starts less than ``gap``
    microseconds after that session's last row.
    """
    trace = Window.partitionBy("trace_id").orderBy("start_time")
    start = F.unix_micros("start_time")
    opens = F.coalesce(start - F.lag(start).over(trace) >= gap, F.lit(True))
    numbered = rows.withColumn("opens", opens).withColumn("session", F.sum(F.col("opens").cast("long")).over(trace))
    session = Window.partitionBy("trace_id", "session")
    return numbered.withColumn("session_start", F.min("start_time").over(session)).withColumn(
        "session_end", F.timestamp_micros(F.unix_micros(F.max("start_time").over(session)) + gap)).drop(
        "opens", "session")


def grouped_sessions(rows: DataFrame) -> DataFrame:
    """One row per session of distinct span rows, which are in the array ``rows``."""
    return with_sessions(rows).groupBy("trace_id", "session_start", "session_end").agg(
        F.collect_list(F.struct(*MEASURED)).alias("rows"))


def assembled_sessions(sessions: DataFrame) -> DataFrame:
    """One assembled trace per session of ``grouped_sessions``."""
    return with_assembled_rows(sessions.withColumn("trace_start", F.col("session_start"))).select(*SESSION_COLUMNS)


class SessionStore:
    """What the stream keeps below ``path``: on-time rows, and those of sessions still open."""

    def __init__(self, path: str):
        self.spans = OnTimeSpans(path, SPAN_PARTS)
        self.open_rows = Changelog(f"{path}/open-sessions")

    def final_rows(self, spark: SparkSession, batch_id: int, before: int, after: int) -> DataFrame:
        """Rows whose sessions may close while the newest start moves from ``before`` to ``after``."""
        since = before if before == ALWAYS else before - LATENESS
        rows = self.spans.between(spark, since, after if after in (ALWAYS, NEVER) else after - LATENESS).select(
            *SPAN_PARTS)
        if batch_id > 0:
            rows = rows.unionByName(self.open_rows.of_batch(spark, batch_id - 1, rows.schema))
        return rows

    def sessions_still_open(self, spark: SparkSession) -> DataFrame:
        """The sessions, as far as they are known, that the stream has not appended yet."""
        batch_id, newest = self.spans.last_batch(spark)
        return assembled_sessions(grouped_sessions(self.final_rows(spark, batch_id + 1, newest, NEVER)))


def stream_trace_sessions(spark: SparkSession, source: str, store: str, table: str, checkpoint: str,
                          trigger: dict | None = None, files_per_batch: int | None = None):
    """Appends each session to ``table`` when it closes; ``store`` keeps the spans."""
    kept, log = SessionStore(store), Changelog(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before, after = kept.spans.add(batch, batch_id)
        sessions = stored(grouped_sessions(kept.final_rows(session, batch_id, before, after)), "sessions")
        closed = F.unix_micros("session_end") <= after - LATENESS
        log.write(assembled_sessions(sessions.where(closed)), batch_id)
        kept.open_rows.write(sessions.where(~closed).select("trace_id", F.inline("rows")), batch_id)

    return run_batches(read_span_stream(spark, source, files_per_batch), "trace_sessions", checkpoint, handle, trigger)
