"""Overlapping polls of a log give each entry once, whatever the batches and restarts."""

import json
import os
from collections import Counter

from spanlens.streaming.logs import stream_polled_logs
from spanlens.streaming.sinks import Changelog

# Made-up log entries; equal ones are separate entries.
LOG = [(t, s, m) for t in range(1000, 2200, 70) for s, m in (("APP", f"error {t % 3}\n  at é"), (None, " A b ")) for _ in range(1 + t % 2)]
LOG += [(1500, "APP", "twice")] * 2 + [(1499, None, None)]
UNDATED = [(None, "APP", "no time"), (0, None, "zero"), (0, None, "zero")]


def _write(folder, number):
    end = 1200 + 300 * number
    entries = [e for e in LOG if end - 600 <= e[0] < end] + (UNDATED if number == 0 else [])
    text = json.dumps([dict(zip(("timestamp", "source", "message"), e, strict=True)) for e in entries])
    with open(os.path.join(folder, f"poll-{number}.json"), "w") as file:
        file.write(text if number != 9 else '{"status": "busy"}')


def test_every_entry_once(spark, tmp_path):
    for size in (1, 3, 20):
        polls, table, checkpoint = (str(tmp_path / f"{name}-{size}") for name in ("polls", "table", "checkpoint"))
        os.mkdir(polls)
        for numbers in ((0, 1), (2, 9), (3, 4, 5)):
            for number in numbers:
                _write(polls, number)
            stream_polled_logs(spark, polls, table, checkpoint, files_per_batch=size)
        got = Counter(tuple(r) for r in Changelog(table).all_rows(spark).drop("batch_id").collect())
        assert got == Counter(LOG + UNDATED)
