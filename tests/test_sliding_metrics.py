"""Metrics of windows that overlap, against each window worked out on its own."""

import pytest
from pyspark.sql import functions as F

from spanlens.operators.metrics import grouped_metrics, sliding_metrics

COLUMNS = ["service_name", "end", "request_count", "error_count", "max_duration_ms", "avg_duration_ms", "p50", "p95", "p99"]


@pytest.mark.parametrize("broadcast_parts", [0, 1000])
def test_windows_equal_those_worked_out_alone(spark, broadcast_parts):
    rows = spark.range(900).select(
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("service_name"),
        (F.col("id") % 11 - 4).alias("pane"), (F.col("id") % 7 == 0).alias("is_error"),
        F.when(F.col("id") % 11 != 5, F.when(F.col("id") % 5 > 0, (F.col("id") * 37 % 1009) / 8)).alias("duration_ms"))
    even = lambda end: end % 2 == 0
    alone = rows.withColumn("end", F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + 3))).where(even(F.col("end")))
    found, expected = ({tuple(r)[:2]: tuple(r)[2:] for r in df.select(*COLUMNS).collect()} for df in (
        sliding_metrics(rows, 3, even, broadcast_parts), grouped_metrics(alone, ["service_name", "end"])))
    assert found.keys() == expected.keys() and len(found) > 15
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def test_rows_are_not_copied_into_every_window(spark, capsys):
    rows = spark.createDataFrame([("a", i // 100, False, float(i)) for i in range(1000)],
                                 "service_name string, pane long, is_error boolean, duration_ms double")
    sliding_metrics(rows, 4, lambda end: end >= 0).explain()
    plan = capsys.readouterr().out
    assert "explode(windows" in plan and "explode(sequence" not in plan
