"""Text quality by compression: which of two dictionaries, of good or of bad texts, helps more."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.llm.columns import held_out
from spanlens.llm.worker import kept
from spanlens.session import stored

TEXTS_PER_LABEL = 4_000
PIECES_PER_LABEL = 12_000
PIECE_BYTES = 1_000
DICTIONARY_BYTES = 112_640
LEVEL = 3
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """A dictionary each of bad and good text, and how sizes turn into a score.

    ``weights`` are those of a logistic regression on ``measures``.
    """

    bad: bytes
    good: bytes
    weights: tuple[float, float, float, float]


def pieces_of(text: str | None) -> list[bytes]:
    """The text's UTF-8 bytes in pieces, so that a dictionary helps throughout a long text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


class DictionarySizes:
    """Compressed sizes of texts under both dictionaries."""

    def __init__(self, bad: bytes, good: bytes):
        self.compressors = [self._compressor(d) for d in (bad, good)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
        if not content:
            return zstandard.ZstdCompressor(**options)
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=dictionary, **options)

    def measures(self, texts: Sequence[str | None]) -> np.ndarray:
        """Per text: the normalised difference of its two sizes, and how far it compresses.

        The latter, as a logarithm and its square, tells texts that repeat themselves: both
        dictionaries leave so little of those that the difference alone says nothing.
        """
        rows = []
        for text in texts:
            pieces = pieces_of(text)
            bad, good = (sum(len(c.compress(p)) for p in pieces) for c in self.compressors)
            length = sum(map(len, pieces))
            rate = math.log((bad + good) / (2 * length)) if length else 0.0
            rows.append(((bad - good) / max(bad + good, 1), rate, rate * rate))
        return np.array(rows, dtype=np.float64).reshape(-1, 3)


def _dictionary(pieces: list[bytes]) -> bytes:
    """A dictionary trained on the pieces; of too few to train on, the pieces themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def fit_logistic(measures: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> tuple[float, ...]:
    """Weights and, last, the offset of a logistic regression with a small penalty on size."""
    spread = measures.std(axis=0) if len(measures) else np.ones(measures.shape[1])
    spread = np.where(spread > 0, spread, 1.0)
    centre = measures.mean(axis=0) if len(measures) else np.zeros(measures.shape[1])
    inputs = np.column_stack([(measures - centre) / spread, np.ones(len(measures))])
    weights = np.zeros(inputs.shape[1])

    def loss(at: np.ndarray) -> float:
        margins = inputs @ at
        return float(np.logaddexp(0, margins).sum() - labels @ margins + penalty / 2 * at @ at)

    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -500, 500)))
        slope = inputs.T @ (labels - chance) - penalty * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
        if np.abs(step).max() <= 1e-9:
            break
    scaled = weights[:-1] / spread
    return (*scaled.tolist(), float(weights[-1] - scaled @ centre))


def learn_quality(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", texts_per_label: int = TEXTS_PER_LABEL) -> QualityModel:
    """Learns from ``labelled`` texts, with label 1 for good and 0 for bad ones.

    Takes ``texts_per_label`` texts of each label, by a hash of the id, and all where there are
    fewer.  Half of them give the dictionaries, of at most ``PIECES_PER_LABEL`` distinct pieces
    of a thousand bytes each; the others calibrate the score.  Rows without a text or with
    another label are left out.  Without any row each score is 0.5.
    """
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(label_column).isin(0, 1)).select(
        F.xxhash64(id_column).alias("draw"), F.col(label_column).cast("int").alias("label"),
        F.col(text_column).alias("text"))
    # The hashes are drawn first, without the texts, and bound what is read again with them.
    last = {label: rows.where(F.col("label") == label).select("draw").orderBy("draw").limit(
        texts_per_label).agg(F.max("draw")).first()[0] for label in (0, 1)}
    drawn = F.lit(False)
    for label, bound in last.items():
        if bound is not None:
            drawn = drawn | ((F.col("label") == label) & (F.col("draw") <= bound))
    sample = stored(rows.where(drawn), "quality-sample")
    for_dictionary = F.pmod(F.xxhash64("draw"), F.lit(2)) == 0

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"], strict=True):
                yield pd.DataFrame({"label": label, "piece": pieces_of(text)})

    pieces = sample.where(for_dictionary).select("label", "text").mapInPandas(
        cut, "label int, piece binary").distinct()
    bad, good = ([bytes(r.piece) for r in pieces.where(F.col("label") == label).orderBy(
        F.xxhash64("piece"), "piece").limit(PIECES_PER_LABEL).collect()] for label in (0, 1))
    dictionaries = _dictionary(bad), _dictionary(good)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(list(DictionarySizes(*dictionaries).measures(texts.tolist())))

    found = sample.where(~for_dictionary).select("label", measure("text").alias("measures")).collect()
    measures = np.array([r.measures for r in found], dtype=np.float64).reshape(-1, 3)
    return QualityModel(*dictionaries, fit_logistic(measures, np.array([r.label for r in found], dtype=np.float64)))


def quality_of(docs: DataFrame, model: QualityModel, text_column: str = "text") -> Column:
    """The score of a text, from 0 to 1: the chance that its label would be 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        model = shared.value
        sizes = kept(("quality", id(model)), lambda: DictionarySizes(model.bad, model.good))
        margins = sizes.measures(texts.tolist()) @ np.array(model.weights[:-1]) + model.weights[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(margins, -500, 500))))

    return run(F.col(text_column))


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                  text_column: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Each row's id with its ``score`` and ``predicted``, 1 from ``min_score`` on, else 0.

    Null texts count as empty; all empty texts get the same score.  Repeated rows and null ids
    stay; only the text counts.  An empty table gives an empty result.
    """
    return docs.select(F.col(id_column), quality_of(docs, model, text_column).alias("score")).withColumn(
        "predicted", (F.col("score") >= min_score).cast("int"))


def document_scores(spark, root: str) -> DataFrame:
    """Quality score of every text in ``documents``, learnt from the ``labels`` not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    model = learn_quality(docs.where(~held_out()).select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
