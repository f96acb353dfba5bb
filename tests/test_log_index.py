"""Searching stored logs through their index, on log entries made up for the test."""

import time
from pathlib import Path

import pytest

from spanlens.operators.logs import log_search
from spanlens.plans import jobs, log_index
from spanlens.sources.tables import SCHEMAS

DAY = 86_400
ENTRIES = [(DAY, "APP", "Payment FAILED for order 17"), (DAY + 1, "APP", None), (2 * DAY, "SYSTEM", "all quiet"),
           (2 * DAY, "SYSTEM", "all quiet"), (3 * DAY, None, "Größe 😀😀 100%_done"), (3 * DAY, "db", ""), (None, "db", "ab")]


@pytest.fixture
def stored_logs(spark, tmp_path):
    logs, index = str(tmp_path / "logs"), str(tmp_path / "index")
    jobs.append_logs(spark.createDataFrame(ENTRIES, SCHEMAS["app_logs"]).coalesce(1), logs)
    log_index.index_log_files(spark, logs, index)
    return logs, index


def lines(df):
    return sorted(r.line for r in df.collect())


@pytest.mark.parametrize("text", ["failed", "QUIET", "größe 😀", "😀😀 ", "100%_", "ab", "", None, "no such text", "order 17 for"])
def test_same_rows_as_a_search_of_all_entries(spark, stored_logs, text):
    whole = log_search(spark.createDataFrame(ENTRIES, SCHEMAS["app_logs"]), text)
    assert lines(log_index.indexed_log_search(spark, *stored_logs, text)) == lines(whole)


def test_files_without_the_text_are_not_read(spark, stored_logs):
    logs, index = stored_logs
    # Every file but the one with the searched text is deliberately broken, so reading it would fail.
    others = [p for p in Path(logs).rglob("*.parquet") if "1970-01-02" not in str(p)]
    assert len(others) == 3
    for path in others:
        path.write_bytes(b"x" * path.stat().st_size)
        path.with_name(f".{path.name}.crc").unlink()
    assert len(lines(log_index.indexed_log_search(spark, logs, index, "failed"))) == 1
    with pytest.raises(Exception, match="(?i)parquet|read"):
        log_index.indexed_log_search(spark, logs, index, "").collect()


def test_entries_after_the_last_indexing_are_found_and_indexed_once(spark, stored_logs):
    logs, index = stored_logs
    jobs.append_logs(spark.createDataFrame([(DAY, "APP", "second failed payment")], SCHEMAS["app_logs"]), logs)
    assert len(lines(log_index.indexed_log_search(spark, logs, index, "failed"))) == 2
    size = log_index.index_log_files(spark, logs, index).count()
    assert log_index.index_log_files(spark, logs, index).count() == size
    assert len(lines(log_index.indexed_log_search(spark, logs, index, "failed"))) == 2
    assert lines(log_index.indexed_log_search(spark, logs, index, "quiet second")) == []


def test_time_to_index_a_long_entry_grows_with_its_length(spark, tmp_path):
    logs, index = str(tmp_path / "logs"), str(tmp_path / "index")
    text = " ".join(str(n) for n in range(12_000))
    jobs.append_logs(spark.createDataFrame([(DAY, "APP", text)], SCHEMAS["app_logs"]), logs)
    began = time.monotonic()
    grams = log_index.index_log_files(spark, logs, index)
    assert grams.count() == 1 + len({text[i:i + 3] for i in range(len(text) - 2)})
    assert time.monotonic() - began < 20
