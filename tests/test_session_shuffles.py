"""Sessions are found and assembled with one shuffle of their spans."""

from spanlens.streaming.trace_sessions import SPAN_PARTS, assembled_sessions, grouped_sessions
from tests.test_repeated_spans import _spans


def test_sessions_are_assembled_with_one_shuffle(spark, capsys):
    found = assembled_sessions(grouped_sessions(_spans(spark, [0, 1, 9]).select(*SPAN_PARTS)))
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(row["span_count"] for row in found.collect()) == [1, 2]
