"""The forward algorithm against all segmentations, held-out accuracy, and odd rows."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from spanlens.llm.language_id import (RARE_CHARACTER, LanguageModel, WordScorer, document_languages,
                                      identify_language, learn_languages)


def all_segmentations(text, chances):
    if not text:
        return 1.0
    return sum((chances.get(text[:k], RARE_CHARACTER if k == 1 else 0)) * all_segmentations(text[k:], chances)
               for k in range(1, len(text) + 1))


def test_forward_sums_all_segmentations():
    pieces = ("▁", "▁a", "a", "b", "ab", "ba", "aba", "▁ab")
    chances = np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 3).T
    scorer = WordScorer(LanguageModel(("x", "y", "z"), pieces, chances))
    words = ["a", "b", "abab", "babba", "acb", "漢", "ababababab"]
    got = scorer.forward(words)
    for word, row in zip(words, got, strict=True):
        for language in range(3):
            expected = all_segmentations("▁" + word, dict(zip(pieces, chances[:, language], strict=True)))
            assert math.isclose(row[language], math.log(expected), rel_tol=1e-9)


def test_long_words_count_in_full():
    pieces = ("▁", "▁a", "a", "b", "ab", "ba", "aba", "bbabb")
    chances = np.random.default_rng(7).dirichlet(np.ones(len(pieces)), 2).T
    scorer = WordScorer(LanguageModel(("x", "y"), pieces, chances))
    random = np.random.default_rng(8)
    words = ["".join(random.choice(list("ab漢"), n)) for n in (33, 900, 47, 47, 33, 2, 5000)] + ["𐌰" * 400]
    got = scorer.forward(words)
    for word, row in zip(words, got, strict=True):
        for language in range(2):
            known = dict(zip(pieces, chances[:, language], strict=True))
            last, shift = [1.0], 0.0
            text = "▁" + word
            for stop in range(1, len(text) + 1):
                total = sum(last[-n] * known.get(text[stop - n:stop], RARE_CHARACTER if n == 1 else 0)
                            for n in range(1, min(5, stop) + 1))
                shift += math.log(total)
                last = [value / total for value in last[-5:]] + [1.0]
            assert math.isclose(row[language], shift, rel_tol=1e-9)


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    got = document_languages(spark, sf001).join(truth, "doc_id").where("held_out")
    right, total = got.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right / total > 0.97


def test_odd_rows(spark):
    rows = [(1, "the house and the garden", "en", 9), (2, "das Haus und der Garten", "de", 9),
            (3, None, "en", 9), (4, "12 34 !!", None, 9), (5, "", "de", 9), (None, "und der", None, 9),
            (6, "x" * 5000, None, 9), (1, "the house", "en", 9),
            (7, "the house and the garden " + "𐌰𐌱" * 40, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = identify_language(docs, learn_languages(docs)).collect()
    found = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert len(got) == 9 and found[7][0] == found[1][0] == "en" and found[2][0] == found[None][0] == "de"
    assert found[3] == found[4] == found[5] == ("und", 0.0)
    assert all(0 <= r.score <= 1 for r in got)
    nothing = learn_languages(docs.where("lang is null"))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}
    assert identify_language(docs.limit(0), nothing).count() == 0
