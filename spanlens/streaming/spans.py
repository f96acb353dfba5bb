"""Reading arriving span files as a stream, and loading them into the clean span table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.operators.spans import SPAN_COLUMNS, bad_reason, span_hash, span_key, without_repeats
from spanlens.functions.timerange import utc_date
from spanlens.session import path_exists
from spanlens.sources.tables import SCHEMAS
from spanlens.streaming.sinks import Changelog


def read_span_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["spans"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_batches(df: DataFrame, name: str, checkpoint: str, handler, trigger: dict | None, mode: str = "append"):
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _with_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"row_hash": span_hash(), "row_key": span_key()})


def _new_rows(rows: DataFrame, log: Changelog, batch_id: int) -> DataFrame:
    """Distinct rows that no earlier batch stored; repeats have the same time of arrival."""
    known = None
    if path_exists(rows.sparkSession, log.path):
        arrivals = rows.agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
        same_time = F.col("ingested_at").isNull() | F.col("ingested_at").between(F.col("first"), F.col("last"))
        known = _with_keys(log.before(rows.sparkSession, batch_id, rows.schema).join(
            F.broadcast(arrivals), same_time, "left_semi"))
    return without_repeats(_with_keys(rows), known).drop("row_hash", "row_key")


def stream_ingest_spans(spark: SparkSession, source: str, table: str, quarantine: str,
                        checkpoint: str, trigger: dict | None = None, files_per_batch: int | None = None):
    """Load arriving span files into the clean span table, bad rows to quarantine.

    A batch's rows are compared with those of earlier batches that arrived in the same time, so
    rows are kept and repeats dropped however late they arrive, without stream state.  Each
    batch's good rows go to ``{table}/batch_id=n/start_date=...``; a batch that runs again
    replaces its own.
    """
    stream = read_span_stream(spark, source, files_per_batch)
    good_log = Changelog(table, partition_by=["start_date"])
    bad_log = Changelog(quarantine)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", bad_reason())
        good = tagged.where(F.col("reason").isNull()).drop("reason").withColumn(
            "start_date", utc_date(F.col("start_time")))
        good_log.write(_new_rows(good, good_log, batch_id), batch_id)
        bad_log.write(_new_rows(tagged.where(F.col("reason").isNotNull()), bad_log, batch_id), batch_id)

    return run_batches(stream, "ingest_spans", checkpoint, handle, trigger)


def read_clean_spans(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*SPAN_COLUMNS, "start_date")
