"""Declared schemas of the observability tables and readers for them.

Tables are stored one per Parquet folder or file named after the table below a root
path (``{root}/{name}.parquet``).  Reading with the declared schema keeps types stable
whatever a writer inferred, and lets file sources used by streams start without a
schema-inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPAN_DETAIL = T.StructType([
    T.StructField("service_name", T.StringType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("is_error", T.BooleanType()),
])

RECORD_SPAN = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("span_type", T.StringType()),
    T.StructField("start_time_ns", T.LongType()),
    T.StructField("end_time_ns", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "spans": T.StructType([
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("parent_span_id", T.StringType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("is_error", T.BooleanType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("attributes", T.StringType()),
    ]),
    "traces": T.StructType([
        T.StructField("trace_id", T.StringType()),
        T.StructField("trace_start", T.TimestampType()),
        T.StructField("span_details", T.ArrayType(SPAN_DETAIL)),
        T.StructField("services_involved", T.ArrayType(T.StringType())),
        T.StructField("total_trace_duration_ms", T.DoubleType()),
        T.StructField("span_count", T.LongType()),
    ]),
    "service_calls": T.StructType([
        T.StructField("source_service", T.StringType()),
        T.StructField("target_service", T.StringType()),
        T.StructField("call_count", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("collector", T.StringType()),
    ]),
    "app_logs": T.StructType([
        T.StructField("timestamp", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("message", T.StringType()),
    ]),
    "trace_records": T.StructType([
        T.StructField("trace_id", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("execution_time_ms", T.LongType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("request", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("spans", T.ArrayType(RECORD_SPAN)),
    ]),
    "assessments": T.StructType([
        T.StructField("assessment_id", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("rationale", T.StringType()),
        T.StructField("created_ms", T.LongType()),
    ]),
    "expectations": T.StructType([
        T.StructField("expectation_id", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("accepted_responses", T.ArrayType(T.StringType())),
        T.StructField("source", T.StringType()),
        T.StructField("created_ms", T.LongType()),
    ]),
    "alert_rules": T.StructType([
        T.StructField("rule_id", T.LongType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("comparator", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema (when it has one)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables below one root path: ``Tables(spark, root).spans``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
