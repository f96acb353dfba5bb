"""Removal of passages that an earlier document already has, found by level-wise doubling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.word_windows import local_minima, split_words, window_hashes, word_hashes
from spanlens.session import stored


def level_lengths(window: int) -> tuple[int, int, int]:
    """Window lengths of the three levels; each is at most twice the one before."""
    return -(-window // 4), -(-window // 2), window


def _seeds(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each full window the place of its seed, and the short and middle hashes there.

    Equal windows hold equal seeds.  The middle hash is 0 where the text ends too early.
    """
    short, middle, _ = level_lengths(window)
    seeds = window_hashes(hashes, short)
    at = local_minima(seeds, window - short + 1)
    longer = window_hashes(hashes, middle)
    doubled = np.where(at < len(longer), longer[np.minimum(at, len(longer) - 1)], np.uint64(0))
    return at, seeds[at], doubled


def candidate_windows(hashes: np.ndarray, window: int, short_found: np.ndarray,
                      middle_found: np.ndarray) -> np.ndarray:
    """Starts of the full windows whose seed is repeated, and what doubles it if inside."""
    at, seeds, doubled = _seeds(hashes, window)
    inside = at + level_lengths(window)[1] <= np.arange(len(at)) + window
    return np.flatnonzero(np.isin(seeds, short_found) & (~inside | np.isin(doubled, middle_found)))


def _whole(hashes: np.ndarray) -> int:
    """One hash for all words of a text."""
    return int(window_hashes(hashes, len(hashes))[0].view(np.int64))


def _salted(rows: DataFrame) -> DataFrame:
    """``rows`` with a number from 0 to 63 that splits the rows of a very common key."""
    return rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(64)).cast("int"))


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Keys that rows of more than one document hold, with the smallest id as ``first``.

    A key has one row for each salt that it occurs with, so joins on key and salt don't bring
    all rows of a common key to one task.
    """
    found = rows.groupBy(*keys).agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                    F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
    salts = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("salts", i) == 1)
    return found.where(F.col("first") < F.col("last")).select(*keys, "first", F.explode(salts).alias("salt"))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text", window: int = 50) -> DataFrame:
    """Each row's id with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in ``window`` consecutive words that also stand in a document with
    a smaller id; windows are judged on the input.  ``kept_text`` joins the other words by one
    space.  Seeds (a quarter of the window, chosen by content so that each full window holds
    one) repeated in two documents are doubled; where the doubled ones are repeated too, the
    full windows are compared.  Whole copies of an earlier text are settled by one hash and
    bring no windows of their own.

    A null, empty or blank text has no words.  Rows without an id keep all their words and
    lend none.  Repeated rows, and rows that share an id, don't count as earlier than each
    other.  Other columns are ignored; an empty table gives an empty result.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row_id, text in zip(batch["id"], batch["text"], strict=True):
                hashes = word_hashes(split_words(text))
                if len(hashes) >= window:
                    _, seeds, doubled = _seeds(hashes, window)
                    pairs = np.unique(np.stack([seeds, doubled]), axis=1).view(np.int64)
                    rows.append((row_id, len(hashes), _whole(hashes), pairs[0], pairs[1]))
            yield pd.DataFrame(rows, columns=["id", "n_words", "whole", "short", "middle"])

    def full_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        half = level_lengths(window)[1]
        for batch in batches:
            for row_id, text, short, middle in zip(*(batch[c] for c in batch), strict=True):
                hashes = word_hashes(split_words(text))
                at = candidate_windows(hashes, window, np.asarray(short, np.int64).view(np.uint64),
                                       np.asarray(middle, np.int64).view(np.uint64))
                if len(at):
                    yield pd.DataFrame({
                        "id": row_id, "full": window_hashes(hashes, window)[at].view(np.int64),
                        "half": window_hashes(hashes, half)[at].view(np.int64)})

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def strip(texts: pd.Series, copies: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, copy, found in zip(texts, copies, repeated, strict=True):
            kept = words = split_words(text)
            if len(words) >= window and (copy is not None or found is not None):
                single = word_hashes(words)
                hashes = window_hashes(single, window)
                if copy is not None and _whole(single) in copy:
                    found = hashes.view(np.int64)
                at = np.flatnonzero(np.isin(hashes.view(np.int64), [] if found is None else found))
                change = np.zeros(len(words) + 1, dtype=np.int64)
                change[at] += 1
                change[at + window] -= 1
                kept = [w for w, n in zip(words, np.cumsum(change).tolist(), strict=False) if not n]
            rows.append((len(words), len(words) - len(kept),
                         b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    named = texts.where(F.col("id").isNotNull())
    id_type = texts.schema["id"].dataType.simpleString()
    described = stored(named.mapInPandas(
        describe, f"id {id_type}, n_words long, whole long, short array<long>, middle array<long>"),
        "passages-seeds")
    firsts = stored(described.groupBy("whole", "n_words").agg(F.min("id").alias("first")),
                    "passages-texts")
    labelled = described.join(firsts, ["whole", "n_words"])
    copies = labelled.where(F.col("id") > F.col("first")).groupBy("id").agg(
        F.collect_set("whole").alias("copy"))

    seeds = _salted(labelled.where(F.col("id") == F.col("first")).select(
        "id", F.explode(F.arrays_zip("short", "middle")).alias("s")).select("id", "s.short", "s.middle"))
    repeated = stored(seeds.join(_shared(seeds, "short").drop("first"), ["short", "salt"]), "passages-short")
    doubled = _shared(repeated.where(F.col("middle") != 0), "middle")
    alive = repeated.join(doubled, ["middle", "salt"], "left").groupBy("id").agg(
        F.collect_set("short").alias("short"),
        F.collect_set(F.when(F.col("first").isNotNull(), F.col("middle"))).alias("middle"))
    windows = _salted(stored(named.join(alive, "id").mapInPandas(
        full_windows, f"id {id_type}, full long, half long"), "passages-windows"))
    found = (windows.join(_shared(windows, "full", "half"), ["full", "half", "salt"])
             .where(F.col("first") < F.col("id"))
             .groupBy("id").agg(F.collect_set("full").alias("found")))

    answers = copies.join(found, "id", "full")
    return texts.join(answers, "id", "left").select(
        F.col("id").alias(id_column), strip("text", "copy", "found").alias("s")).select(id_column, "s.*")


def repeated_passages(spark, root: str) -> DataFrame:
    """Words of ``documents`` left after passages of 50 words that an earlier document has."""
    found = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2("kept_text", 256).alias("kept_sha256"))
