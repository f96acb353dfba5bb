"""Draws the documents that most resemble a target collection, by weights of hashed word runs.

The distinct words of a portion of texts form an Aho-Corasick dictionary.  Each word carries its
CRC-32 and its length, and the CRC of a run of words follows from those of its words alone, so no
run is ever put together as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlens.llm.word_windows import portions
from spanlens.session import stored

BUCKETS = 10_000
LONGEST_RUN = 2
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

# Lower-cases A-Z and turns every other ASCII character than letters and digits into a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SPACE_CRC = zlib.crc32(b" ")


class WordDictionary:
    """Finds words between spaces and gives the CRC-32 and length of each."""

    def __init__(self, words: Iterable[bytes]):
        self.automaton = ahocorasick.Automaton()
        for word in words:
            self.automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
        self.automaton.make_automaton()

    def payloads(self, text: bytes) -> np.ndarray:
        """``length << 32 | crc`` of each dictionary word of the text, in order."""
        if not len(self.automaton):
            return np.empty(0, dtype=np.int64)
        found = self.automaton.iter(f" {text.decode('latin-1')} ")
        return np.fromiter(map(itemgetter(1), found), np.int64)


@lru_cache(maxsize=4096)
def _shift_table(length: int) -> np.ndarray:
    """What each value of each of a CRC's four bytes turns into when ``length`` bytes follow."""
    zeros = bytes(length)
    nothing = zlib.crc32(zeros, 0)
    table = np.zeros((4, 256), dtype=np.uint32)
    for bit in range(32):
        place = 1 << bit % 8
        table[bit // 8, place:2 * place] = table[bit // 8, :place] ^ np.uint32(zlib.crc32(zeros, 1 << bit) ^ nothing)
    return table


def followed_by(crcs: np.ndarray, next_crcs: np.ndarray, next_lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte string with another one after it, from their CRCs alone."""
    lengths, which = np.unique(next_lengths, return_inverse=True)
    if not len(lengths):
        return next_crcs
    tables = np.stack([_shift_table(int(n)) for n in lengths])
    shifted = next_crcs.copy()
    for byte in range(4):
        shifted ^= tables[which, byte, (crcs >> np.uint32(8 * byte)) & np.uint32(255)]
    return shifted


def run_buckets(texts: Sequence[str | None], buckets: int = BUCKETS,
                longest_run: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and for each run of 1 to ``longest_run`` words its text and its bucket."""
    plain = [(text or "").encode("utf-8", "surrogatepass").translate(_PLAIN) for text in texts]
    dictionary = WordDictionary({word for text in plain for word in text.split()})
    found = [dictionary.payloads(text) for text in plain]
    n_words = np.fromiter(map(len, found), np.int64, len(found))
    payloads = np.concatenate([np.empty(0, np.int64), *found])
    text_of = np.repeat(np.arange(len(texts)), n_words)
    lengths = payloads >> 32
    crcs = (payloads & 0xFFFFFFFF).astype(np.uint32)
    spaced = followed_by(np.full(len(crcs), _SPACE_CRC, dtype=np.uint32), crcs, lengths)
    runs, owners, begins = [crcs], [text_of], crcs
    for length in range(2, longest_run + 1):
        begins = followed_by(begins[:-1], spaced[length - 1:], lengths[length - 1:] + 1)
        inside = text_of[:len(begins)] == text_of[length - 1:]
        runs.append(begins[inside])
        owners.append(text_of[:len(begins)][inside])
    return n_words, np.concatenate(owners), np.concatenate(runs).astype(np.int64) % buckets


def hashed_texts(texts: DataFrame, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> DataFrame:
    """``id``, ``n_words`` and ``runs`` of each ``id`` and ``text``.

    ``runs`` packs the buckets of the text's word runs as the smallest unsigned integers that
    hold them.  The table is stored, so that texts are only scanned once.
    """
    packed = np.min_scalar_type(buckets - 1)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for portion in portions(batch["text"].tolist()):
                ids = batch["id"].iloc[done:done + len(portion)]
                done += len(portion)
                n_words, text_of, found = run_buckets(portion, buckets, longest_run)
                found = found[np.argsort(text_of, kind="stable")].astype(packed)
                stops = np.cumsum(np.bincount(text_of, minlength=len(portion)))[:-1]
                yield pd.DataFrame({"id": ids.array, "n_words": n_words,
                                    "runs": [part.tobytes() for part in np.split(found, stops)]})

    id_type = texts.schema["id"].dataType.simpleString()
    return stored(texts.select("id", "text").mapInPandas(
        scan, f"id {id_type}, n_words long, runs binary"), "hashed-texts")


def _unpacked(runs: pd.Series, buckets: int) -> np.ndarray:
    return np.frombuffer(b"".join(runs), dtype=np.min_scalar_type(buckets - 1))


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; each task adds up its own first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch["runs"], buckets), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    counts = np.zeros(buckets, dtype=np.int64)
    for row in hashed.select("runs").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much commoner each bucket is in the target, rounded down."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _noise(id_column: str, seed: int) -> Column:
    """1000 times a draw from the Gumbel distribution, fixed by the row's id and the seed."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))


def resample_towards(docs: DataFrame, target: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text", target_text_column: str = "text",
                     drawn_percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
                     buckets: int = BUCKETS, longest_run: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """Each row's id with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    A text's weight is the mean gain of its word runs: how much commoner their buckets are in
    ``target`` than in ``docs``.  The score adds Gumbel noise, so that taking the highest scores
    draws without replacement in proportion to the exponential of the weights.  Of the texts
    with at least ``min_words`` words, ``drawn_percent`` in a hundred are drawn; ``rank`` counts
    them from 1 on, ties by id, and is null for the others.

    A null, empty or blank text has no words, weight 0 and is never drawn, unless ``min_words``
    is 0.  A null id is scored as an empty one and comes first among ties.  Repeated rows each
    count and can each be drawn.  Other columns are ignored.  With an empty target every bucket
    counts as equally common in it; an empty ``docs`` gives an empty result.
    """
    hashed = hashed_texts(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
                          buckets, longest_run)
    wanted = hashed_texts(target.select(F.lit(None).cast("long").alias("id"), F.col(target_text_column).alias("text")),
                          buckets, longest_run)
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets)))

    @F.pandas_udf("n_features long, weight long")
    def weigh(runs: pd.Series) -> pd.DataFrame:
        found = gains.value[_unpacked(runs, buckets)]
        n_features = runs.map(len).to_numpy(np.int64) // np.min_scalar_type(buckets - 1).itemsize
        stops = np.cumsum(n_features)
        sums = np.append(0, np.cumsum(found))
        total = sums[stops] - sums[stops - n_features]
        return pd.DataFrame({"n_features": n_features, "weight": total // np.maximum(n_features, 1)})

    scored = stored(hashed.select("id", "n_words", weigh("runs").alias("found")).select(
        "id", "n_words", "found.*").withColumn("score", F.col("weight") + _noise("id", seed)), "resampling-scores")
    return _ranked(scored, min_words, drawn_percent).withColumnRenamed("id", id_column)


def _ranked(scored: DataFrame, min_words: int, drawn_percent: int) -> DataFrame:
    """``scored`` with ``rank``.

    Scores are whole numbers within some ten thousands of zero.  So a small table says how many
    rows have a higher score, and only rows of equal score have to be sorted among themselves.
    """
    fit = F.col("n_words") >= min_words
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    by_score = stored(scored.where(fit).groupBy("score").agg(F.count("*").alias("n")), "resampling-counts")
    n_drawn = drawn_percent * (by_score.agg(F.sum("n")).first()[0] or 0) // 100
    reached = by_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before")).where(
        F.col("before") < n_drawn)
    placed = scored.join(F.broadcast(reached), "score", "left")
    candidate = fit & F.col("before").isNotNull()
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    columns = ["id", "n_words", "n_features", "weight", "score"]
    drawn = placed.where(candidate).withColumn("rank", rank).select(
        *columns, F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank"))
    return drawn.union(placed.where(~candidate).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark, root: str) -> DataFrame:
    """Draws a quarter of the ``documents`` of 20 words or more, towards ``benchmark`` texts."""
    found = resample_towards(spark.read.parquet(f"{root}/documents.parquet"),
                             spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
