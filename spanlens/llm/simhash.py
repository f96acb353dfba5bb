"""Near-duplicate texts by SimHash fingerprints, matched through the binary Golay code."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.components import connected_components
from spanlens.session import stored

MAX_DISTANCE = 3

WORD_BITS = 23
INDEX_BITS = 12
GENERATOR = 0b110001110101


def text_fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of the ASCII-lower-cased word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial: 0 for codewords."""
    rest = words.copy()
    for shift in range(WORD_BITS - INDEX_BITS, -1, -1):
        return_bit = (rest >> (shift + WORD_BITS - INDEX_BITS)) & 1
        rest ^= return_bit * (GENERATOR << shift)
    return rest


@lru_cache(maxsize=1)
def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome: the pattern of at most 3 flipped bits, and the 5 patterns of 4 (or -1).

    The code is perfect, so every word lies within 3 bits of exactly one codeword.  A word
    at exactly 3 bits also has 5 codewords at 4 bits; a nearer word has none there.
    """
    def patterns(weight: int) -> np.ndarray:
        return np.array([sum(1 << b for b in bits)
                         for bits in combinations(range(WORD_BITS), weight)], dtype=np.int64)

    size = 1 << (WORD_BITS - INDEX_BITS)
    near = np.zeros(size, dtype=np.int64)
    for weight in range(1, 4):
        found = patterns(weight)
        near[_syndrome(found)] = found
    far = np.full((size, 5), -1, dtype=np.int64)
    filled = np.zeros(size, dtype=np.int64)
    found = patterns(4)
    for pattern, syndrome in zip(found, _syndrome(found), strict=True):
        far[syndrome, filled[syndrome]] = pattern
        filled[syndrome] += 1
    return near, far


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the codeword nearest to each word, and those of codewords 4 bits away."""
    near, far = _error_patterns()
    syndromes = _syndrome(words)
    own = (words ^ near[syndromes]) >> (WORD_BITS - INDEX_BITS)
    others = np.where(far[syndromes] >= 0,
                      (words[:, None] ^ far[syndromes]) >> (WORD_BITS - INDEX_BITS), -1)
    return own, others


def match_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys by which fingerprints at most 3 bits apart meet: (row, key, asks).

    Of the four 16-bit segments at least one holds no error.  The other 48 bits form two
    words, of which one holds at most one error; 23 of its 24 bits are decoded.  Two words
    one bit apart share their nearest codeword, or each has the other's at 4 bits.  So each
    fingerprint stands under its own codeword and asks there (``asks`` is false) and under
    those 4 bits away with a larger index (``asks`` is true).
    """
    bits = prints.astype(np.uint64)
    rows, keys, asks = [], [], []
    everyone = np.arange(len(bits))
    for segment in range(4):
        shift = np.uint64(16 * segment)
        exact = ((bits >> shift) & np.uint64(0xFFFF)).astype(np.int64)
        low = bits & ((np.uint64(1) << shift) - np.uint64(1))
        high = (bits >> shift) >> np.uint64(16)
        rest = (low | (high << shift)).astype(np.int64)
        for half in range(2):
            own, others = codeword_indices((rest >> (24 * half)) & ((1 << WORD_BITS) - 1))
            table = ((2 * segment + half) << 16 | exact) << INDEX_BITS
            rows.append(everyone)
            keys.append(table | own)
            asks.append(np.zeros(len(bits), dtype=bool))
            row, column = np.nonzero(others > own[:, None])
            rows.append(row)
            keys.append(table[row] | others[row, column])
            asks.append(np.ones(len(row), dtype=bool))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(asks)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(dtype=np.int64)
        for start in range(0, len(prints), 50_000):
            part = prints[start:start + 50_000]
            rows, keys, asks = match_keys(part.view(np.uint64))
            yield pd.DataFrame({"key": keys, "fingerprint": part[rows], "asks": asks})


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of different values of ``fingerprint`` at most ``max_distance`` bits apart.

    ``prints`` holds each fingerprint once.  The distance is tested inside the join, so only
    true links leave it, and a crowded key is split over tasks as any skewed join.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance is at most {MAX_DISTANCE}")
    keyed = stored(prints.select("fingerprint").mapInPandas(
        _keyed, "key long, fingerprint long, asks boolean"), "simhash-keys")
    left = keyed.select("key", F.col("fingerprint").alias("a"), F.col("asks").alias("a_asks"))
    right = keyed.where(~F.col("asks")).select("key", F.col("fingerprint").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return (left.join(right, (left["key"] == right["key"]) & close
                      & (F.col("a_asks") | (F.col("a") < F.col("b"))))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's id with its ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints at most ``max_distance`` bits apart are linked; ``component_id`` is the
    smallest id that links reach, the row's own included.  A null, empty or blank text has
    fingerprint 0 and is linked like any other.  Repeated rows and repeated ids stay, one
    output row each.  A null id is kept and never the smallest; a group of null ids alone has
    a null component.  Other columns are ignored; an empty table gives an empty result.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    rows = stored(docs.select(F.col(id_column).alias("id"),
                              fingerprint(F.col(text_column)).alias("fingerprint")),
                  "simhash-fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")),
                    "simhash-distinct")
    members = connected_components(fingerprint_links(prints, max_distance))
    labelled = prints.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = labelled.join(smallest, "component").select("fingerprint", "component_id")
    groups = stored(prints.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")),
        "simhash-groups")
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def simhash_near_duplicates(spark, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: 3-word shingles, at most 3 bits."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
