"""Quality measures against plain Python, and host verdicts on small made-up tables."""

import random
from collections import Counter

from spanlens.llm.host_quality import judge_documents


def expected(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(s) for s in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_equal_plain_counts(spark):
    rng = random.Random(11)
    texts = [None, "", " \t ", "a", "a b", "a b c", "a b c a b c", "é漢 😀 |#|\n\nx\n x\nx\n \n", "x " * 5000,
             "\x1cz\x85 q r\x0b\x0cs"]
    for size in (5, 40, 3000):
        texts += [" ".join(rng.choices([f"w{i}" for i in range(size)], k=200)) for _ in range(8)]
    rows = [(i, t, None if i % 7 == 0 else "h", 1) for i, t in enumerate(texts)] + [(1, "twice", "h", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host int")
    got = judge_documents(docs).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted((r[0], *expected(r[1])) for r in rows)
    assert judge_documents(docs.limit(0)).count() == 0


def test_a_host_far_above_a_low_mean_is_judged(spark):
    rng = random.Random(13)

    def text(signs):
        return " ".join(f"w{rng.randint(0, 10**6)}" + "###" * signs for _ in range(60))

    rows = [(i, text(i % 50 == 0), f"h{i % 40}.example") for i in range(2000)]
    rows += [(5000 + i, text(i % 3 == 0), "odd.example") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in judge_documents(docs).collect()}
    assert all(kept[5000 + i] == (i % 3 > 0) for i in range(90))
    assert sum(not kept[i] for i in range(2000)) <= 10 and all(kept[i] for i in range(2000) if i % 50)


def test_hosts_that_fail_often_lose_their_suspect_documents_alone(spark):
    rng = random.Random(12)

    def text(signs):
        return " ".join(f"w{rng.randint(0, 10**6)}" + "###" * signs for _ in range(80))

    rows = [(i, text(i % 10 > 0), "bad.example") for i in range(200)]
    rows += [(1000 + i, text(i % 10 == 0), f"good{i % 5}.example") for i in range(400)]
    rows += [(2000, text(True), "new.example"), (2001, text(True), None), (None, text(False), "bad.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in judge_documents(docs).collect()}
    assert all(kept[i] == (i % 10 == 0) for i in range(200))
    assert all(kept[i] for i in kept if i is None or 1000 <= i < 2000) and kept[2001]
