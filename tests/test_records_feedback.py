"""Recorded traces and feedback on hand-made rows (payloads made up for the test)."""

import json

import pandas as pd

from spanlens.operators.feedback import (evaluation_dataset, experiment_feedback, feedback_summary, mean_score,
                                         negative_feedback_cases, score, score_responses, word_overlap)
from spanlens.plans.jobs import write_evaluation_dataset
from spanlens.operators.records import (record_span_durations, trace_record_search, trace_record_span_preview,
                                        trace_records_by_tag, typed_records)
from spanlens.sources.tables import SCHEMAS


def _records(spark):
    rows = [
        ("tr-1", "e1", "OK", 1000, 1500, {"environment": "prod", "model": "m"},
         '{"messages":[{"content":"hi"}]}', '{"choices":[{"message":{"content":"yo"}}]}',
         [("a", "LLM", 0, 2_000_000), ("b", "TOOL", 5, None), ("c", "X", 1, 2), ("d", "Y", 1, 3)]),
        ("tr-2", "e1", "ERROR", 2000, None, None, '{"messages":[{"cont', None, None),
        ("tr-3", "e2", "OK", 3000, 900, {"environment": "prod"}, "[1,2]", "", []),
    ]
    return spark.createDataFrame(rows, SCHEMAS["trace_records"])


def test_typed_and_search(spark):
    recs = _records(spark)
    t = {r.trace_id: r for r in typed_records(recs).collect()}
    assert t["tr-1"].request_valid and t["tr-1"].request_text == "hi" and t["tr-1"].response_text == "yo"
    assert not t["tr-2"].request_valid and t["tr-2"].request_text is None and t["tr-2"].environment is None
    assert not t["tr-3"].request_valid and t["tr-3"].span_count == 0 and t["tr-2"].span_count is None
    s = trace_record_search(recs, ["e1"], 5).collect()
    assert [r.trace_id for r in s] == ["tr-2", "tr-1"] and s[1].request_preview.endswith("...")
    assert trace_record_search(recs, ["e2"], 5).collect()[0].response_preview is None
    hit = trace_records_by_tag(recs, [("tags.environment", "=", "prod"), ("status", "=", "OK"),
                                      ("execution_time_ms", ">", 1000)]).collect()
    assert [r.trace_id for r in hit] == ["tr-1"]
    prev = trace_record_span_preview(recs).collect()
    assert [(r.pos, r.name) for r in prev] == [(1, "a"), (2, "b"), (3, "c")]
    durs = {(r.trace_id, r.pos): r.duration_ms for r in record_span_durations(recs).collect()}
    assert durs[("tr-1", 1)] == 2.0 and durs[("tr-1", 2)] is None


def test_feedback(spark):
    recs = _records(spark)
    rows = [("a-1", "tr-1", "user_rating", 2.0, "HUMAN", "u", "bad", 1),
            ("a-1", "tr-1", "user_rating", 2.0, "HUMAN", "u", "bad", 1),
            ("a-2", "tr-2", "user_rating", None, "HUMAN", "u", None, 2),
            ("a-3", "gone", "user_rating", 1.0, "HUMAN", "u", "x", 3),
            ("a-4", "tr-3", "relevance", 0.5, "LLM_JUDGE", "j", None, 4)]
    a = spark.createDataFrame(rows, SCHEMAS["assessments"])
    s = {(r.source, r.name): r for r in feedback_summary(a).collect()}
    assert s[("HUMAN", "user_rating")].assessments == 3 and s[("HUMAN", "user_rating")].with_value == 2
    cases = negative_feedback_cases(a, recs).collect()
    assert [(r.assessment_id, r.experiment_id) for r in cases] == [("a-1", "e1")]
    m = mean_score(a, "relevance").collect()[0]
    assert m.metric == "relevance" and m.mean == 0.5 and m.scored == 1
    assert mean_score(a, "nothing").collect()[0].mean is None
    e = {(r.experiment_id, r.name): r for r in experiment_feedback(a, recs).collect()}
    assert e[("e1", "user_rating")].assessments == 2 and e[("e1", "user_rating")].records == 2
    sc = score(spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "p double, t double"),
               lambda p, t: (p == t).astype(float), "p", "t", "exact").collect()[0]
    assert sc.mean == 0.5 and sc.scored == 2


def _answered(trace, experiment, question, response):
    request = json.dumps({"messages": [{"content": question}]})
    reply = json.dumps({"choices": [{"message": {"content": response}}]})
    return (trace, experiment, "OK", 1, 1, None, request, reply, None)


def _expected_responses(spark):
    # Chat turns made up for the test.
    records = [_answered("r1", "e1", "Which port?", "Port 80 is open"), _answered("r2", "e1", "Which port?", "none"),
               _answered("r3", "e2", "Which port?", "80"), _answered("r4", "e1", "Why?", ""),
               _answered("r5", "e1", "Fine?", "yes"), ("r6", "e1", "OK", 1, 1, None, "cut {", None, None)]
    accepted = [("x1", "r1", ["80", None, "port 80"], "HUMAN", 1), ("x1", "r1", ["80", None, "port 80"], "HUMAN", 1),
                ("x2", "r2", ["Port 80", "80"], "EXPERT", 1), ("x3", "gone", ["a"], "HUMAN", 1),
                ("x4", "r4", [" "], "HUMAN", 1), ("x5", "r5", [], "HUMAN", 1), ("x6", "r5", None, "HUMAN", 1),
                ("x7", "r6", ["b"], "HUMAN", 1)]
    ratings = [("a1", "r2", "user_rating", 4.0, "HUMAN", "u", None, 1), ("a2", "r3", "user_rating", 2.0, "HUMAN", "u", None, 1),
               ("a2", "r3", "user_rating", 2.0, "HUMAN", "u", None, 1), ("a3", "r3", "user_rating", None, "HUMAN", "u", None, 1),
               ("a4", "r5", "user_rating", 3.0, "HUMAN", "u", None, 1), ("a5", "r5", "relevance", 0.1, "CODE", "c", None, 1)]
    return (spark.createDataFrame(records, SCHEMAS["trace_records"]), spark.createDataFrame(ratings, SCHEMAS["assessments"]),
            spark.createDataFrame(accepted, SCHEMAS["expectations"]))


def test_evaluation_dataset(spark, tmp_path):
    records, ratings, accepted = _expected_responses(spark)
    for _ in range(2):
        stored = write_evaluation_dataset(evaluation_dataset(records, ratings, accepted), str(tmp_path / "cases"))
    assert sorted(map(tuple, stored.collect()), key=str) == [
        ("e1", "Which port?", 2, 4.0, ["80", "Port 80", "port 80"]), ("e1", "Why?", 1, None, [" "]),
        ("e2", "Which port?", 1, 2.0, [])]


def test_responses_count_with_their_best_score(spark):
    records, _, accepted = _expected_responses(spark)
    got = score_responses(records, accepted, word_overlap, "overlap").first()
    # r1: {port, 80, is, open} against {port, 80}; r2: nothing shared; r4: no words on either side.
    assert (got.metric, got.scored) == ("overlap", 3) and abs(got["mean"] - (4 / 6) / 3) < 1e-12
    exact = score_responses(records, accepted, lambda p, t: (p == t).astype("float64"), "exact").first()
    assert (exact["mean"], exact.scored) == (0.0, 3)
    assert score_responses(records, accepted.limit(0), word_overlap, "overlap").first()["mean"] is None
    assert word_overlap(pd.Series(["A  b", "", "É"]), pd.Series(["a c", "x", "é"])).tolist() == [0.5, 0.0, 1.0]
