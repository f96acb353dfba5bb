"""Streams store each span once and read it back without a shuffle."""

from spanlens.session import scratch_path
from spanlens.streaming.metric_tables import minute_metrics
from spanlens.streaming.on_time import ALWAYS, HOUR, NEVER, OnTimeSpans
from tests.test_repeated_spans import _spans


def test_stored_spans_are_distinct_across_batches_and_read_without_a_shuffle(spark, capsys):
    store = OnTimeSpans(scratch_path(spark, "on-time"))
    store.add(_spans(spark, [1, 2, 2]), 0)
    store.add(_spans(spark, [2, 3]), 1)
    rows = store.between(spark, ALWAYS, NEVER)
    assert rows.count() == 3
    rows.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_a_batch_reads_stored_spans_of_its_own_hours_only(spark, capsys):
    store = OnTimeSpans(scratch_path(spark, "on-time"))
    _, newest = store.add(_spans(spark, [0, 1, 70, 130]), 0)
    near = store.before(spark, 1, newest - HOUR, newest)
    assert near.count() == 2
    near.explain()
    assert "start_hour" in capsys.readouterr().out.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_minute_metrics_shuffle_spans_once(spark, capsys):
    minute_metrics(_spans(spark, [0, 1, 1])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
