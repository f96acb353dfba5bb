"""Held-out accuracy, the regression, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from spanlens.llm.compression_quality import (DictionarySizes, document_scores, fit_logistic, learn_quality,
                                              score_quality)


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    got = document_scores(spark, folder).join(labels, "doc_id").where("held_out").groupBy("quality").agg(
        F.count("*").alias("n"), F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    right = {r.quality: r.right for r in got}
    assert sum(r.n for r in got) > 500
    assert right[1] > 0.98 and right[0] > 0.85


def test_regression_finds_the_slope():
    random = np.random.default_rng(2)
    measures = random.normal(size=(20_000, 2)) * [3, 0.1] + [5, -2]
    chance = 1 / (1 + np.exp(-(0.8 * measures[:, 0] - 6 * measures[:, 1] - 15)))
    labels = (random.random(20_000) < chance).astype(float)
    slope, steep, offset = fit_logistic(measures, labels)
    assert abs(slope - 0.8) < 0.05 and abs(steep + 6) < 0.6 and abs(offset + 15) < 1.5


def test_whole_texts_count():
    sizes = DictionarySizes(b"", b"")
    short, long = sizes.measures(["abc " * 300, "abc " * 300 + "".join(chr(33 + i * i % 90) for i in range(5000))])
    assert long[1] > short[1] and short[0] == long[0] == 0


def test_odd_rows(spark):
    # Made-up texts: plain sentences are good, shouted signs are bad.
    good = [(i, f"the house number {i} stands near the old garden wall and the river {i * 7}", 1) for i in range(60)]
    bad = [(100 + i, f"BUY!! NOW!! {i}!! $$$ CLICK!! HERE!! ### WIN!! {i * 3}!!", 0) for i in range(60)]
    odd = [(300, None, 1), (301, "", None), (302, "x", 7), (None, good[3][1], None), (3, good[3][1], 1),
           (303, "漢字 " * 9000, None)]
    docs = spark.createDataFrame([(*r, 5) for r in good + bad + odd], "doc_id long, text string, quality int, score int")
    got = score_quality(docs, learn_quality(docs)).collect()
    assert len(got) == len(good + bad + odd) and all(0 <= r.score <= 1 for r in got)
    found = {}
    for r in got:
        found.setdefault(r.doc_id, r)
    assert sum(found[i].predicted for i, _, _ in good) > 55 and sum(found[i].predicted for i, _, _ in bad) < 5
    assert found[300].score == found[301].score and found[None].score == found[3].score
    unlearnt = learn_quality(docs.limit(0))
    assert {r.score for r in score_quality(docs, unlearnt).collect()} == {0.5}
    assert score_quality(docs.limit(0), unlearnt).count() == 0
