"""Log tailing as a stream: every new entry is shown once.

The file source remembers which files it has read in the checkpoint, which replaces a
last-seen timestamp: entries sharing a second, entries without a timestamp and entries
arriving out of time order are all delivered exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.functions.frames import join_null_safe
from spanlens.operators.logs import log_search
from spanlens.session import stored
from spanlens.sources.logs import LOG_ENTRY, entries_of_batch
from spanlens.sources.tables import SCHEMAS
from spanlens.streaming.sinks import Changelog

# Default poll period of the log tail, in seconds.
POLL_SECONDS = 5


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["app_logs"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_logs(spark: SparkSession, source: str, table: str, checkpoint: str, query: str | None = None,
                run: str = "once", seconds: float | None = None, poll_seconds: int = POLL_SECONDS,
                files_per_batch: int | None = None):
    """Tail the log files below ``source`` into ``table``, formatted as log lines.

    ``run`` is 'once' (process what is there and stop), 'for' (poll every
    ``poll_seconds`` for ``seconds``) or 'forever' (poll until stopped; the query handle is
    returned).  Restarting with the same checkpoint continues where the last run ended.
    """
    log = Changelog(table)
    lines = log_search(read_log_stream(spark, source, files_per_batch), query)
    return _run(lines, "log_tail", checkpoint, log.write, run, seconds, poll_seconds)


def _run(rows: DataFrame, name: str, checkpoint: str, handler: Callable[[DataFrame, int], None], run: str,
         seconds: float | None, poll_seconds: int):
    writer = (rows.writeStream.queryName(name).outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    if run == "once":
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    q = writer.trigger(processingTime=f"{int(poll_seconds)} seconds").start()
    if run == "for":
        q.awaitTermination(seconds)
        q.stop()
    elif run != "forever":
        raise ValueError("run must be 'once', 'for' or 'forever'")
    return q


def stream_polled_logs(spark: SparkSession, polls: str, table: str, checkpoint: str, run: str = "once",
                       seconds: float | None = None, poll_seconds: int = POLL_SECONDS,
                       files_per_batch: int | None = None):
    """Tail a log whose polls land below ``polls`` as JSON files and overlap.

    Each poll lists the entries of some time up to then, so an entry comes in several of them.
    Equal entries within one poll are separate ones.  So an entry belongs in the table as often
    as the poll with most of it says, and each batch appends what the table has too few of.
    How polls fall into batches, and restarts between them, change nothing.  A poll that is no
    list adds nothing.  ``run`` is as for ``stream_logs``.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    entries = entries_of_batch(reader.load(polls).select("value", F.col("_metadata.file_path").alias("poll")), "poll")
    log = Changelog(table)
    entry = LOG_ENTRY.fieldNames()

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        found = stored(batch.groupBy("poll", *entry).agg(F.count("*").alias("n")).groupBy(*entry).agg(
            F.max("n").alias("n")), "polled-entries")
        if batch_id > 0:
            first = found.agg(F.min("timestamp")).first()[0]
            known = log.before(session, batch_id, LOG_ENTRY).where(
                F.col("timestamp").isNull() | (F.col("timestamp") >= F.lit(first))).groupBy(*entry).agg(
                F.count("*").alias("known"))
            found = join_null_safe(found, known, entry, "left").withColumn(
                "n", F.col("n") - F.coalesce("known", F.lit(0)))
        new = found.where(F.col("n") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
        log.write(new.select(*entry), batch_id)

    return _run(entries, "polled_logs", checkpoint, handle, run, seconds, poll_seconds)
