"""Word runs and draws against plain loops, and odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from spanlens.llm.target_resampling import followed_by, resample_towards, run_buckets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_runs(text, buckets, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                   for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected_draw(rows, target, buckets, percent, min_words):
    found = [(i, *plain_runs(text, buckets, 2)) for i, text in rows]
    source = Counter(b for _, _, runs in found for b in runs)
    wanted = Counter(b for text in target for b in plain_runs(text, buckets, 2)[1])
    n, m = source.total() + buckets, wanted.total() + buckets
    scored = []
    for i, words, runs in found:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((source[b] + 1) * m))) for b in runs]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32)))
        scored.append((i, len(words), len(runs), weight, weight + noise))
    fit = sorted((r for r in scored if r[1] >= min_words),
                 key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = fit[:percent * len(fit) // 100]
    return scored, [(r[0], r[4]) for r in drawn]


def test_run_buckets():
    texts = ["The cat, the CAT sat", None, "", " -- ", "one", "naïve Ünï\u0085x漢字 a_b", "x" * 70_000 + " y " + "z" * 300]
    n_words, text_of, found = run_buckets(texts, 10_000, 3)
    for i, text in enumerate(texts):
        words, runs = plain_runs(text, 10_000, 3)
        assert n_words[i] == len(words)
        assert Counter(found[text_of == i].tolist()) == Counter(runs)


def test_crc_of_joined_strings():
    pairs = [(b"", b"a"), (b"ab", b""), (b"left", b"right" * 50), (bytes(range(256)), b"\0\0")]
    found = followed_by(np.array([zlib.crc32(a) for a, _ in pairs], dtype=np.uint32),
                        np.array([zlib.crc32(b) for _, b in pairs], dtype=np.uint32),
                        np.array([len(b) for _, b in pairs]))
    assert found.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_draw_and_odd_rows(spark):
    choose = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(choose.choices(words, k=choose.randrange(1, 12)))) for i in range(300)]
    rows += [(5, rows[5][1])] * 3 + [(None, "w1 w2 w3 w4"), (None, "w7 w7 w7"), (900, None), (901, ""), (902, "!?")]
    target = [" ".join(choose.choices(words[:10], k=8)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, score int, rank string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample_towards(docs, wanted, drawn_percent=40, min_words=3, buckets=500).collect()
    scored, drawn = expected_draw(rows, target, 500, 40, 3)
    assert Counter((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in got) == Counter(scored)
    ranked = sorted((r for r in got if r["rank"] is not None), key=lambda r: r["rank"])
    assert [(r.doc_id, r.score) for r in ranked] == drawn
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample_towards(docs.limit(0), docs).count() == 0
    assert resample_towards(docs, docs.limit(0), drawn_percent=100, min_words=1).first()["rank"] == 1
