"""How often large span tables are shuffled, and the ranges that durations are counted in."""

from pyspark.sql import functions as F

from spanlens.operators.spans import derive_service_edges
from spanlens.sources.tables import SCHEMAS
from spanlens.streaming.metric_tables import _duration_part


def test_edges_shuffle_spans_once_as_parents_and_once_as_children(spark, capsys):
    derive_service_edges(spark.createDataFrame([], SCHEMAS["spans"]).union(
        spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["spans"]]))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(trace_id") == 2


def test_duration_ranges_are_in_the_order_of_their_durations(spark):
    values = [float("-inf"), -250.0, -0.5, 0.0, 0.001, 1.0, 1.5, 99.9, 1e9, 1e300, float("inf"), float("nan")]
    rows = spark.createDataFrame([(v,) for v in values], "duration_ms double").coalesce(1)
    parts = [r.part for r in rows.select(_duration_part("duration_ms").alias("part")).collect()]
    assert parts == sorted(parts) and parts[-1] > parts[-2] and len(set(parts)) > 7
