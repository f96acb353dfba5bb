"""Loading arriving spans leaves rows that have no equal where they are."""

from pyspark.sql import functions as F

from spanlens.functions.timerange import utc_date
from spanlens.operators.spans import SPAN_COLUMNS
from spanlens.session import scratch_path
from spanlens.streaming.sinks import Changelog
from spanlens.streaming.spans import _new_rows
from tests.test_repeated_spans import _ids, _spans


def test_loading_spans_shuffles_only_those_with_an_equal(spark, capsys):
    log = Changelog(scratch_path(spark, "clean"), partition_by=["start_date"])
    dated = lambda places: _spans(spark, places).withColumn("start_date", utc_date(F.col("start_time")))
    log.write(_new_rows(dated([1, 2, 2]), log, 0), 0)
    new = _new_rows(dated([2, 3]), log, 1)
    assert _ids(new) == ["s3"] and new.columns == [*SPAN_COLUMNS, "start_date"]
    new.explain()
    assert "LeftAnti, BuildRight" in capsys.readouterr().out
