"""Log search and tail formatting on hand-made rows (made up for the test)."""

from spanlens.operators.logs import error_log_patterns, log_high_water_mark, log_search, log_tail_since, with_log_date


def _logs(spark):
    rows = [(3661, "APP", "Error: disk 100% full"), (3661, "SYSTEM", "ok"), (0, None, None),
            (None, "scheduler-long-name", "ERROR_X"), (90061, "db", "error 50_%"), (90061, "db", "error 50_%")]
    return spark.createDataFrame(rows, "timestamp bigint, source string, message string")


def test_search_format(spark):
    got = log_search(_logs(spark), "error").collect()
    assert len(got) == 4
    first = [r for r in got if r.timestamp == 3661][0]
    assert first.line == "[01:01:01] APP: Error: disk 100% full"
    long = [r for r in got if r.source == "scheduler-long-name"][0]
    assert long.time_text == " " * 8 and long.source_label == "schedu"
    assert len(log_search(_logs(spark), "0_%").collect()) == 2
    assert len(log_search(_logs(spark), "").collect()) == 6
    none = [r for r in log_search(_logs(spark), None).collect() if r.timestamp == 0][0]
    assert none.source_label == "UNKNOW" and none.line == "[        ] UNKNOW: "


def test_tail_and_high_water(spark):
    logs = _logs(spark)
    assert len(log_tail_since(logs, 3661, "").collect()) == 2
    hw = log_high_water_mark(logs, 3661, "").collect()[0]
    assert hw.high_water_mark == 90061 and hw.new_rows == 2
    hw0 = log_high_water_mark(logs, 0, "zzz").collect()[0]
    assert hw0.high_water_mark == 0 and hw0.new_rows == 0
    dates = {r.timestamp: r.log_date for r in with_log_date(logs).collect()}
    assert dates[0] is None and str(dates[90061]) == "1970-01-02"


def test_error_patterns(spark):
    # Log entries made up for the test.
    rows = [(10, "Traceback error\n  line 7\nKeyError: id42 in shard-9\n  \n"), (20, "x\nkeyerror: ID7 in Shard-1"),
            (30, "ERROR 5 of 9  left"), (5, "error 1 of b2  left"), (40, "all fine"), (0, "error 3"), (None, "error 3"),
            (50, "ERRORÉ\t7 x"), (50, None), (60, "error " + "a" * 100_000)]
    logs = spark.createDataFrame([(t, "APP", m) for t, m in rows], "timestamp bigint, source string, message string")
    got = {r.pattern: tuple(r)[1:] for r in error_log_patterns(logs, 20).collect()}
    assert got == {"keyerror: # in #": (1, 1, 10, 20, False), "error # of #  left": (1, 1, 5, 30, False),
                   "# x": (0, 1, 50, 50, True), "error " + "a" * 100_000: (0, 1, 60, 60, True)}
