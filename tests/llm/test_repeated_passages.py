"""Removal of repeated passages against a direct comparison of all windows of made-up texts."""

import random

import numpy as np

from spanlens.llm.repeated_passages import remove_repeated_passages
from spanlens.llm.word_windows import local_minima, window_hashes, word_hashes


def expected(rows, window):
    starts = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) + 1 - window):
            key = tuple(words[i:i + window])
            if doc_id is not None:
                starts[key] = min(doc_id, starts.get(key, doc_id))
    result = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) + 1 - window):
            first = starts.get(tuple(words[i:i + window]))
            if doc_id is not None and first is not None and first < doc_id:
                gone |= set(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        result.append((doc_id, len(words), len(gone), kept))
    return sorted(result, key=repr)


def made_up_rows(rng, window):
    vocabulary = [f"w{i}" for i in range(300)]
    passages = [rng.choices(vocabulary, k=k) for k in (window - 1, window, window + 1, 3 * window, 120)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "Ä" * 50), (4, "again " * 400), (5, "again " * 300)]
    for i in range(6, 60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choices(vocabulary, k=rng.randint(0, 40)) + rng.choice(passages)
        rows.append((i, " ".join(words)))
    rows += [(100 + i, rows[20 + i][1]) for i in range(8)]
    rows += [(200, rows[30][1] + " end"), (200, rows[31][1]), (None, rows[32][1]), (None, rows[33][1])]
    rng.shuffle(rows)
    return rows


def test_equal_to_comparing_all_windows(spark):
    for window in (8, 50):
        rows = made_up_rows(random.Random(window), window)
        docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
        got = [tuple(r) for r in remove_repeated_passages(docs, window=window).collect()]
        assert sorted(got, key=repr) == expected(rows, window)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0


def test_window_hashes_depend_on_the_words_alone():
    hashes = word_hashes([b"a", b"b", b"c", b"a", b"b", b"c", b"b"])
    found = window_hashes(hashes, 3)
    assert found[0] == found[3] and len(set(found.tolist())) == 4
    assert len(window_hashes(hashes, 8)) == 0


def test_local_minima_are_the_first_smallest_of_each_span():
    hashes = np.random.default_rng(0).integers(0, 50, 400).astype(np.uint64)
    for i, at in enumerate(local_minima(hashes, 9).tolist()):
        span = hashes[i:i + 9].tolist()
        assert at - i == span.index(min(span))
