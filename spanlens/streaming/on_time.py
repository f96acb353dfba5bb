"""Span rows that a stream keeps: those not too late, stored by hour of start.

A span that starts more than the allowed lateness before the newest start that arrived ahead of
it is dropped.  What is kept doesn't depend on how the rows are split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from spanlens.functions.timerange import minute
from spanlens.operators.spans import span_hash, span_key, without_repeats
from spanlens.sources.tables import SCHEMAS
from spanlens.streaming.sinks import Changelog

SECOND = 1_000_000
HOUR = 3600 * SECOND
LATENESS = 7 * HOUR
# Bounds, in microseconds since the epoch, before and after every timestamp.
ALWAYS, NEVER = -(1 << 60), 1 << 60

MEASURED = ["service_name", "start_time", "duration_ms", "is_error"]


def on_time_rows(batch: DataFrame, newest_before: int = ALWAYS, lateness: int = LATENESS) -> DataFrame:
    """Rows that start at most ``lateness`` before the newest start among rows ingested earlier.

    ``newest_before`` is the newest start of earlier batches, so the result doesn't depend on how
    the rows are split into batches.  The newest starts before and after a row's minute of arrival
    settle almost every row.  Only for the others is the running maximum taken within the minute.
    """
    def so_far(window: WindowSpec) -> Column:
        return F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    start, known = F.unix_micros("start_time"), F.lit(newest_before).cast("long")
    rows = batch.withColumn("minute", minute(F.col("ingested_at")))
    minutes = rows.groupBy("minute").agg(F.max(start).alias("newest")).select(
        "minute", F.greatest(so_far(Window.orderBy("minute")), known).alias("before"), "newest")
    placed = rows.join(F.broadcast(minutes), "minute", "left").withColumn("before", F.coalesce("before", known))
    settled = start >= F.greatest("before", "newest") - lateness
    open_rows = placed.where(~settled & (start >= F.col("before") - lateness))

    arrivals = rows.join(F.broadcast(open_rows.select("minute").distinct()), "minute", "left_semi").groupBy(
        "minute", "ingested_at").agg(F.max(start).alias("newest")).select(
        "ingested_at", so_far(Window.partitionBy("minute").orderBy("ingested_at")).alias("in_minute"))
    late = start < F.greatest("before", "in_minute") - lateness
    return placed.where(settled).select(*batch.columns).union(
        open_rows.join(arrivals, "ingested_at", "left").where(~late).select(*batch.columns))


def _hour_number() -> Column:
    return F.floor(F.unix_micros("start_time") / HOUR)


class OnTimeSpans:
    """The on-time rows of a span stream, stored by hour of start, and how far it has read.

    Keeps the given ``columns`` and ``row_key``, a digest of the whole row, so that only exact
    repeats are equal.  A row that an earlier batch stored is not stored again; for that, the
    stored rows of the same hours and times of arrival are compared.
    """

    def __init__(self, path: str, columns: Sequence[str] = tuple(MEASURED)):
        self.rows = Changelog(f"{path}/rows", partition_by=["start_hour"])
        self.newest = Changelog(f"{path}/newest")
        self.columns = [*columns, "ingested_at"]
        types = {field.name: field.dataType.simpleString() for field in SCHEMAS["spans"]}
        self.schema = ", ".join([*(f"{c} {types[c]}" for c in self.columns), "row_hash long", "row_key string", "start_hour long"])

    def newest_start(self, spark: SparkSession, batch_id: int) -> int:
        """The newest start read up to this batch, in microseconds."""
        if batch_id < 0:
            return ALWAYS
        return self.newest.of_batch(spark, batch_id, "newest long").first()["newest"]

    def last_batch(self, spark: SparkSession) -> tuple[int, int]:
        """The last batch that was read, and the newest start up to it."""
        row = spark.read.schema("newest long, batch_id long").parquet(self.newest.path).orderBy(
            F.desc("batch_id")).first()
        return row["batch_id"], row["newest"]

    def add(self, batch: DataFrame, batch_id: int) -> tuple[int, int]:
        """Stores a batch; the newest start before it and after it."""
        spark = batch.sparkSession
        before = self.newest_start(spark, batch_id - 1)
        arrival = F.unix_micros("ingested_at")
        newest, first, last = batch.agg(F.max(F.unix_micros("start_time")), F.min(arrival), F.max(arrival)).first()
        after = before if newest is None else max(before, newest)
        rows = on_time_rows(batch, before).select(
            *self.columns, span_hash().alias("row_hash"), span_key().alias("row_key"), _hour_number().alias("start_hour"))
        known = None
        if batch_id > 0:
            at = [F.timestamp_micros(F.lit(bound).cast("long")) for bound in (first, last)]
            known = self.before(spark, batch_id, before - LATENESS, after).where(F.col("ingested_at").between(*at))
        rows = without_repeats(rows, known, batch.select(span_hash().alias("row_hash")))
        self.rows.write(rows, batch_id)
        self.newest.write(spark.createDataFrame([(after,)], "newest long").coalesce(1), batch_id)
        return before, after

    def of_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch stored."""
        return self.rows.of_batch(spark, batch_id, self.schema)

    def before(self, spark: SparkSession, batch_id: int, since: int = ALWAYS, until: int = NEVER) -> DataFrame:
        """The rows that earlier batches stored, of the hours from ``since`` to ``until``.

        A batch's own rows start between the newest start before it, less the lateness, and the
        newest after it.  With these bounds, what is read doesn't grow with the history.
        """
        return spark.read.schema(f"{self.schema}, batch_id long").parquet(self.rows.path).where(
            (F.col("batch_id") < batch_id) & F.col("start_hour").between(since // HOUR, until // HOUR)).drop("batch_id")

    def between(self, spark: SparkSession, since: int, until: int) -> DataFrame:
        """Stored rows that start from ``since`` to before ``until``."""
        if since >= until:
            return spark.createDataFrame([], self.schema)
        start = F.unix_micros("start_time")
        hours = F.col("start_hour").between(since // HOUR, until // HOUR)
        return spark.read.schema(self.schema).parquet(self.rows.path).where(
            hours & (start >= since) & (start < until)).select(
            *self.columns, "row_hash", "row_key", "start_hour")
