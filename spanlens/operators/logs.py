"""Application log search and tailing.

Log rows are (timestamp epoch seconds, source, message).  Search is a case-insensitive
plain substring test (``%`` and ``_`` are literal, unlike LIKE); a tail poll keeps rows
strictly newer than the last seen timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.functions.frames import conform
from spanlens.functions.timerange import epoch_seconds_date, range_seconds, to_instant

LOG_LINE_SCHEMA = [("timestamp", "bigint"), ("source", "string"), ("message", "string"),
                   ("time_text", "string"), ("source_label", "string"), ("line", "string")]

# Width of the source label in a log line, and the label used for a missing source.
SOURCE_WIDTH = 6
UNKNOWN_SOURCE = "UNKNOWN"
# Sources shown unpadded.
KNOWN_SOURCES = ["APP", "SYSTEM"]


def hhmmss(epoch_seconds: Column) -> Column:
    """'HH:MM:SS' (UTC) of epoch seconds; eight spaces when missing or 0."""
    day = F.pmod(epoch_seconds, F.lit(86400))
    text = F.format_string("%02d:%02d:%02d", (day / 3600).cast("long"),
                           (F.pmod(day, F.lit(3600)) / 60).cast("long"), F.pmod(day, F.lit(60)))
    return F.when(F.coalesce(epoch_seconds, F.lit(0)) == 0, F.lit(" " * 8)).otherwise(text)


def source_label(source: Column) -> Column:
    src = F.coalesce(source, F.lit(UNKNOWN_SOURCE))
    return F.when(src.isin(KNOWN_SOURCES), src).otherwise(F.rpad(src, SOURCE_WIDTH, " "))


def text_match(message: Column, query: str | None) -> Column:
    if not query:
        return F.lit(True)
    return F.lower(F.coalesce(message, F.lit(""))).contains(F.lower(F.lit(query)))


def format_log_lines(logs: DataFrame) -> DataFrame:
    t = hhmmss(F.col("timestamp"))
    s = source_label(F.col("source"))
    return conform(logs.select(
        "timestamp", "source", "message", t.alias("time_text"), s.alias("source_label"),
        F.concat(F.lit("["), t, F.lit("] "), s, F.lit(": "), F.coalesce(F.col("message"), F.lit(""))).alias("line"),
    ), LOG_LINE_SCHEMA)


def log_search(logs: DataFrame, query: str | None = None) -> DataFrame:
    """Rows whose message contains ``query`` (case-insensitive), formatted as lines."""
    return format_log_lines(logs.where(text_match(F.col("message"), query)))


def _since(logs: DataFrame, last_seen: int | None) -> DataFrame:
    if not last_seen:
        return logs
    return logs.where(F.coalesce(F.col("timestamp"), F.lit(0)) > F.lit(int(last_seen)))


def log_tail_since(logs: DataFrame, last_seen: int | None, query: str | None = None) -> DataFrame:
    """One tail poll: rows newer than ``last_seen`` (strictly) matching ``query``."""
    return log_search(_since(logs, last_seen), query)


def log_high_water_mark(logs: DataFrame, last_seen: int | None, query: str | None = None) -> DataFrame:
    """After a poll: the new high-water timestamp and the number of new rows."""
    kept = _since(logs, last_seen).where(text_match(F.col("message"), query))
    ts = F.when(F.col("timestamp") != 0, F.col("timestamp"))
    return kept.agg(
        F.greatest(F.lit(int(last_seen or 0)), F.coalesce(F.max(ts), F.lit(0))).cast("long").alias("high_water_mark"),
        F.count(F.lit(1)).alias("new_rows"))


# Error log entries shown in the service panel.
SERVICE_LOG_LIMIT = 100


def service_error_logs(logs: DataFrame, service: str, as_of, r: str = "1h",
                       limit: int = SERVICE_LOG_LIMIT) -> DataFrame:
    """Latest error entries mentioning ``service`` within ``[as_of - r, as_of]``."""
    end = int(to_instant(as_of).timestamp())
    start = end - range_seconds(r)
    msg = F.lower(F.coalesce(F.col("message"), F.lit("")))
    kept = logs.where((F.col("timestamp") >= start) & (F.col("timestamp") <= end)
                      & msg.contains(F.lower(F.lit(service))) & msg.contains("error"))
    return (kept.orderBy(F.col("timestamp").desc(), F.col("message").asc_nulls_first(),
                         F.col("source").asc_nulls_first())
            .limit(limit).select("timestamp", "source", "message"))


def error_log_patterns(logs: DataFrame, release: int) -> DataFrame:
    """Message patterns of the error log, with counts before and since ``release`` (epoch seconds).

    A message's pattern is its last line that isn't blank, where tracebacks name the error, in
    lower case and with ``#`` for each word that holds a digit.  A pattern is new when no entry
    before the release has it.  Entries without a timestamp are left out.
    """
    lines = F.filter(F.split("message", "\n"), lambda line: line.rlike("[^ ]"))
    pattern = F.regexp_replace(F.lower(F.element_at(lines, -1)), r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "#")
    since = F.col("timestamp") >= release
    return logs.where(text_match(F.col("message"), "error") & (F.col("timestamp") != 0)).groupBy(
        pattern.alias("pattern")).agg(
        F.count_if(~since).alias("before"), F.count_if(since).alias("since"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")).withColumn(
        "is_new", F.col("before") == 0)


def with_log_date(logs: DataFrame) -> DataFrame:
    """Log rows unchanged plus ``log_date``: UTC date of the timestamp, null when missing or 0."""
    return logs.select("timestamp", "source", "message",
                       F.when(F.coalesce(F.col("timestamp"), F.lit(0)) != 0,
                              epoch_seconds_date(F.col("timestamp"))).alias("log_date"))
