"""License notices in texts: fingerprints of known wordings pick candidates, alignment decides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.alignment import Alignment, local_alignment
from spanlens.llm.license_texts import NOTICES
from spanlens.llm.word_windows import HashIndex, local_minima, plain_words, window_hashes, word_hashes

GRAM_WORDS = 3
WINNOW_SPAN = 3
MIN_COVERAGE = 0.8
BAND = 8


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the fingerprints of a word sequence: a minimum of every span.

    A text that shares five words in a row with it shares a fingerprint.
    """
    grams = window_hashes(words, GRAM_WORDS)
    at = np.unique(local_minima(grams, min(WINNOW_SPAN, max(len(grams), 1))))
    return at, grams[at]


class LicenseIndex:
    """Known wordings by fingerprint: hash to (wording, place)."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        self.wordings = [(name, word_hashes(plain_words(text)))
                         for name, texts in notices.items() for text in texts]
        self.known = [frozenset(words.tolist()) for _, words in self.wordings]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.wordings):
            for place, gram in zip(*(a.tolist() for a in winnowed(words)), strict=True):
                self.places.setdefault(gram, []).append((number, place))
        self.filter = HashIndex(np.array(list(self.places), dtype=np.uint64))

    def find(self, text: str | None, min_coverage: float) -> list[tuple[str, float, int, int]]:
        """(license, coverage, first word, end) of each notice, best first where they overlap."""
        words = word_hashes(plain_words(text))
        grams = window_hashes(words, GRAM_WORDS)
        diagonals: dict[tuple[int, int], int] = {}
        for at in self.filter.find(grams).tolist():
            for number, place in self.places[int(grams[at])]:
                near = (at - place) // BAND
                for known in (near - 1, near, near + 1):
                    if (number, known) in diagonals:
                        break
                else:
                    diagonals[number, near] = at - place
        found = []
        for (number, _), diagonal in diagonals.items():
            name, wording = self.wordings[number]
            first = max(0, diagonal - 2 * BAND)
            part = words[first:max(0, diagonal + len(wording) + 2 * BAND)]
            # A score can't exceed the number of words that the wording has too.
            if sum(map(self.known[number].__contains__, part.tolist())) < min_coverage * len(wording):
                continue
            match: Alignment = local_alignment(wording, part, diagonal - first, 2 * BAND)
            if match.score >= min_coverage * len(wording):
                found.append((match.score, name, match.score / len(wording), first + match.start, first + match.end))
        chosen: list[tuple[str, float, int, int]] = []
        taken: list[tuple[int, int]] = []
        for _, name, coverage, start, end in sorted(found, key=lambda f: (-f[0], -f[2], f[3], f[1])):
            if all(end <= a or start >= b for a, b in taken):
                taken.append((start, end))
                chosen.append((name, coverage, start, end))
        return sorted(chosen, key=lambda f: f[2])


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  notices: Mapping[str, Sequence[str]] = NOTICES,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """License notices in each text: ``license``, ``coverage``, ``start_word``, ``end_word``.

    Case and punctuation don't count; words are numbered as they stand without punctuation.
    ``coverage`` is the share of a known wording that the text matches, less changed, missing
    and extra words.  Of overlapping notices the one that matches more words counts.

    One row per notice; a text without one, a null or an empty text gives none.  A null id is
    kept; repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenseIndex(notices))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *notice) for doc_id, text in zip(batch["id"], batch["text"], strict=True)
                    for notice in shared.value.find(text, min_coverage)]
            yield pd.DataFrame(rows, columns=["id", "license", "coverage", "start_word", "end_word"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(
        scan, f"id {id_type}, license string, coverage double, start_word long, end_word long"
    ).withColumnRenamed("id", id_column)


def license_notices(spark, root: str) -> DataFrame:
    """License notices in every text of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
