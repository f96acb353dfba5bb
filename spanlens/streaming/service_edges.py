"""Service dependency counts kept up to date from the span stream.

A child can arrive long after its parent, or before it.  So each batch pairs its new rows with
each other and with all rows stored before, in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.streaming.on_time import OnTimeSpans
from spanlens.streaming.sinks import Changelog
from spanlens.streaming.spans import read_span_stream, run_batches

LINK_COLUMNS = ["trace_id", "span_id", "parent_span_id", "service_name", "start_time"]
EDGE_SCHEMA = "source_service string, target_service string, call_count long"


def added_calls(new: DataFrame, old: DataFrame) -> DataFrame:
    """Calls per (source_service, target_service) that ``new`` span rows add to those of ``old``.

    Both hold distinct rows, none of them in both.  Parents and children are counted per span id
    before they are joined, so an id repeated many times costs one row a side.  With a span id's
    counts of parents p and children c, the new calls are p * c now less p * c before.  A row
    that names itself as its parent is no call of its own.
    """
    touched = new.select("trace_id").distinct()
    rows = new.withColumn("old", F.lit(0)).unionByName(
        old.join(touched, "trace_id", "left_semi").withColumn("old", F.lit(1))).where(F.col("service_name").isNotNull())

    def side(link: str, service: str, name: str) -> DataFrame:
        linked = rows.where(F.col(link).isNotNull()).select(
            "trace_id", F.col(link).alias("link"), F.col("service_name").alias(service), "old")
        return linked.repartition("trace_id", "link").groupBy("trace_id", "link", service).agg(
            F.count("*").alias(name), F.sum("old").alias(f"{name}_before"))

    pairs = side("span_id", "source_service", "parents").join(
        side("parent_span_id", "target_service", "children"), ["trace_id", "link"]).select(
        "source_service", "target_service", (F.col("parents") * F.col("children")
                                             - F.col("parents_before") * F.col("children_before")).alias("calls"))
    own_parents = new.where((F.col("span_id") == F.col("parent_span_id")) & F.col("service_name").isNotNull()).select(
        F.col("service_name").alias("source_service"), F.col("service_name").alias("target_service"),
        F.lit(-1).cast("long").alias("calls"))
    return pairs.union(own_parents).groupBy("source_service", "target_service").agg(
        F.sum("calls").alias("call_count")).where(F.col("call_count") > 0)


def stream_service_edges(spark: SparkSession, source: str, store: str, table: str, checkpoint: str,
                         trigger: dict | None = None, files_per_batch: int | None = None):
    """Adds each batch's calls to the edge table; ``store`` keeps the spans' links.

    The table has a row per pair of services, so each batch writes it anew, as the version that
    ``current_edges`` reads.  A batch reads the stored links of its traces: let it gather some
    minutes of spans where the history is long.
    """
    spans, log = OnTimeSpans(store, LINK_COLUMNS), Changelog(table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        spans.add(batch, batch_id)
        edges = added_calls(spans.of_batch(session, batch_id), spans.before(session, batch_id))
        if batch_id > 0:
            edges = edges.unionByName(log.of_batch(session, batch_id - 1, EDGE_SCHEMA))
        log.write(edges.groupBy("source_service", "target_service").agg(
            F.sum("call_count").alias("call_count")), batch_id)

    return run_batches(read_span_stream(spark, source, files_per_batch), "service_edges", checkpoint, handle, trigger)


def current_edges(spark: SparkSession, table: str) -> DataFrame:
    """The edge table after the last batch."""
    versions = spark.read.schema(f"{EDGE_SCHEMA}, batch_id long").parquet(table)
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
