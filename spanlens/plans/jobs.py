"""Jobs that write derived tables.

Writes replace only what a run owns: partitioned tables use dynamic partition overwrite,
so re-running a job for one day or one ``as_of`` replaces exactly those partitions and
leaves the others.  Spans are appended, less the rows that the table has already.  Results
that read the table they replace are first written to the shared scratch folder.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.functions.timerange import to_instant, ts_lit, utc_date
from spanlens.operators.health import HEALTH_COLUMNS, multi_range_health
from spanlens.operators.logs import with_log_date
from spanlens.operators.metrics import minute_rollup
from spanlens.operators.spans import ASSEMBLED_COLUMNS, assemble_traces, clean_spans, derive_service_edges, merge_late_spans, rows_not_in
from spanlens.operators.records import typed_records
from spanlens.operators.traces import OVERVIEW_COLUMNS, trace_overview
from spanlens.session import path_exists, stored

# Default number of partitions of tables that are stored by trace id.
TRACE_PARTS = 64

HISTORY_COLUMNS = ["as_of", "time_range"] + HEALTH_COLUMNS


def _write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def materialize_service_health(traces: DataFrame, as_of, path: str,
                               ranges=("15m", "1h", "24h")) -> DataFrame:
    """Compute health for every range at ``as_of`` and store it in the history table.

    The table is partitioned by ``as_of_key`` (the instant as text); re-running for one
    ``as_of`` replaces that partition only, also when there are no rows any more.
    """
    at = to_instant(as_of)
    h = multi_range_health(traces, at, ranges).select(
        F.lit(at).cast("timestamp").alias("as_of"), *[c for c in ["time_range"] + HEALTH_COLUMNS])
    h.write.mode("overwrite").parquet(f"{path}/as_of_key={at.strftime('%Y%m%dT%H%M%S.%fZ')}")
    return read_history(df_session(traces), path)


def df_session(df: DataFrame):
    return df.sparkSession


def read_history(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def write_minute_rollup(traces: DataFrame, path: str, day: date | None = None) -> DataFrame:
    """Store per (service, minute) summaries with KLL sketches, partitioned by UTC date.

    With ``day`` only that day's traces are read, and only its rows are replaced, also when
    there are none any more.
    """
    if day is not None:
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        traces = traces.where((F.col("trace_start") >= ts_lit(start)) & (F.col("trace_start") < ts_lit(start + timedelta(days=1))))
        minute_rollup(traces, with_sketch=True).write.mode("overwrite").parquet(f"{path}/minute_date={day.isoformat()}")
        return traces.sparkSession.read.parquet(path)
    roll = minute_rollup(traces, with_sketch=True).withColumn("minute_date", utc_date(F.col("minute")))
    _write_partitions(roll, path, ["minute_date"])
    return traces.sparkSession.read.parquet(path)


def ingest_spans(spans: DataFrame, path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Add span deliveries to the clean span table, partitioned by start_date; bad rows aside.

    Only rows that the tables don't hold yet are appended.  So earlier deliveries for the same
    day stay, and a re-run, also after a stop during the write, adds just what is missing.
    """
    good, bad = clean_spans(spans)
    spark = spans.sparkSession
    if path_exists(spark, path):
        good = rows_not_in(good, spark.read.schema(good.schema).parquet(path))
    good.write.mode("append").partitionBy("start_date").parquet(path)
    if path_exists(spark, quarantine_path):
        bad = bad.subtract(spark.read.schema(bad.schema).parquet(quarantine_path))
    bad.write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(path), spark.read.parquet(quarantine_path)


def write_assembled_traces(spans: DataFrame, path: str, parts: int = TRACE_PARTS) -> DataFrame:
    """Assemble all traces and write them as the table that ``merge_late_spans_into`` updates."""
    return write_trace_table(assemble_traces(spans), path, parts)


def _trace_part(trace_id: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(trace_id), F.lit(parts)).cast("int")


def _by_trace_part(df: DataFrame, parts: int) -> DataFrame:
    """``df`` with its partition columns; each partition's rows are in one task, so in one file."""
    return df.withColumns({"trace_parts": F.lit(parts), "trace_part": _trace_part(F.col("trace_id"), parts)}
                          ).repartition(parts, "trace_part")


def _part_count(spark: SparkSession, path: str) -> int:
    """The number of partitions that a table was written with."""
    return spark.read.parquet(path).select("trace_parts").first()["trace_parts"]


def write_trace_table(traces: DataFrame, path: str, parts: int = TRACE_PARTS) -> DataFrame:
    """Write assembled traces in ``parts`` partitions by a hash of the trace id.

    A late span can move a trace's start to another day but never to another partition.  Each
    partition is one file: choose ``parts`` so that those have some hundred megabytes.
    """
    (_by_trace_part(traces.select(*ASSEMBLED_COLUMNS), parts)
     .write.mode("overwrite").partitionBy("trace_parts", "trace_part").parquet(path))
    return traces.sparkSession.read.parquet(path).select(*ASSEMBLED_COLUMNS)


def write_trace_lookup(traces: DataFrame, spans: DataFrame, path: str, zone: str = "UTC",
                       parts: int = TRACE_PARTS) -> DataFrame:
    """Store ``trace_overview`` of all traces so that ``look_up_trace`` reads little of it.

    A trace's id gives its partition.  Files are sorted by id and have a Bloom filter of the ids.
    """
    overview = _by_trace_part(trace_overview(traces, spans, zone), parts).sortWithinPartitions("trace_part", "trace_id")
    (overview.write.mode("overwrite").option("parquet.bloom.filter.enabled#trace_id", "true")
     .partitionBy("trace_parts", "trace_part").parquet(path))
    return traces.sparkSession.read.parquet(path).select(*OVERVIEW_COLUMNS)


def look_up_trace(spark: SparkSession, path: str, trace_id: str) -> DataFrame:
    """The row of one trace in a table of ``write_trace_lookup``; no row for an unknown id."""
    table = spark.read.parquet(path)
    part = _trace_part(F.lit(trace_id), _part_count(spark, path))
    return table.where((F.col("trace_part") == part) & (F.col("trace_id") == F.lit(trace_id))).select(*OVERVIEW_COLUMNS)


def merge_late_spans_into(path: str, spans: DataFrame, cutoff) -> DataFrame:
    """Upsert spans ingested after ``cutoff`` into the assembled table stored at ``path``.

    Only the partitions holding a touched trace are rewritten, from a copy in the scratch
    folder, since they are computed from the files being replaced.  A second run with the same
    cutoff rebuilds the same rows.
    """
    spark = spans.sparkSession
    table = spark.read.parquet(path)
    parts = _part_count(spark, path)
    late = spans.where(F.col("ingested_at") > F.lit(to_instant(cutoff)).cast("timestamp"))
    touched = late.select(_trace_part(F.col("trace_id"), parts).alias("trace_part")).distinct()
    old = table.join(F.broadcast(touched), "trace_part", "left_semi")
    merged = stored(merge_late_spans(old.select(*ASSEMBLED_COLUMNS), spans, cutoff), "merged-traces")
    _write_partitions(_by_trace_part(merged, parts), path, ["trace_parts", "trace_part"])
    return spark.read.parquet(path).select(*ASSEMBLED_COLUMNS)


def write_service_edges(spans: DataFrame, path: str) -> DataFrame:
    """Derive the dependency edge table from span links and overwrite it."""
    derive_service_edges(spans).write.mode("overwrite").parquet(path)
    return spans.sparkSession.read.parquet(path)


def rebuild_from_spans(spans: DataFrame, root: str, as_of, r: str = "24h") -> DataFrame:
    """Rebuild all tables below ``root`` from raw span deliveries and return the service list.

    Writes clean spans, bad spans with their reason, assembled traces, dependency edges, the
    minute rollup and the health history.  Clean spans gain what is missing and the others are
    replaced, so a run after a stop, or with more deliveries, gives the tables of one full run.
    The list has each service's health over ``r`` and its numbers of other callers and callees.
    """
    clean, _ = ingest_spans(spans, f"{root}/spans", f"{root}/spans_quarantine")
    traces = write_assembled_traces(clean, f"{root}/traces")
    edges = write_service_edges(clean, f"{root}/service_calls")
    write_minute_rollup(traces, f"{root}/minute_rollup")
    history = materialize_service_health(traces, as_of, f"{root}/health_history", sorted({"15m", "1h", "24h", r}))
    found = history.where((F.col("as_of") == F.lit(to_instant(as_of))) & (F.col("time_range") == r))
    found = found.select(*HEALTH_COLUMNS)
    others = edges.where(F.col("source_service") != F.col("target_service"))
    for end, name in (("target_service", "callers"), ("source_service", "callees")):
        counts = others.groupBy(F.col(end).alias("service_name")).agg(F.count(F.lit(1)).alias(name))
        found = found.join(counts, "service_name", "left").fillna(0, [name])
    return found


def append_logs(logs: DataFrame, path: str) -> DataFrame:
    """Append log entries to the log table partitioned by log_date."""
    with_log_date(logs).write.mode("append").partitionBy("log_date").parquet(path)
    return logs.sparkSession.read.parquet(path)


def upsert_records(records: DataFrame, path: str) -> DataFrame:
    """Upsert typed records into the record table by trace_id.

    New ids are added and existing ids replaced.  Each run writes a whole new version beside
    the old one, which stays readable until the new one is complete; a run that stopped leaves
    an unfinished version that is never read.  A re-run with the same input gives the same table.
    """
    spark = records.sparkSession
    merged = typed_records(records)
    version = 0
    while path_exists(spark, f"{path}/version-{version:06d}/_SUCCESS"):
        version += 1
    if version:
        current = spark.read.parquet(f"{path}/version-{version - 1:06d}")
        merged = current.join(merged.select("trace_id"), "trace_id", "left_anti").unionByName(merged)
    merged.write.mode("overwrite").parquet(f"{path}/version-{version:06d}")
    return spark.read.parquet(f"{path}/version-{version:06d}")


def write_evaluation_dataset(cases: DataFrame, path: str) -> DataFrame:
    """Store ``evaluation_dataset`` in place of what an earlier run stored."""
    cases.write.mode("overwrite").partitionBy("experiment_id").parquet(path)
    return cases.sparkSession.read.schema(cases.schema).parquet(path).select(*cases.columns)


def write_snapshot(snapshot: DataFrame, path: str) -> DataFrame:
    """Store a dashboard snapshot as files that need no other table."""
    snapshot.write.mode("overwrite").parquet(path)
    return snapshot.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV files with a header (RFC 4180 quoting), replacing earlier output.

    Text keeps its leading and trailing spaces.
    """
    (df.write.mode("overwrite").option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""').csv(path))
    return df
