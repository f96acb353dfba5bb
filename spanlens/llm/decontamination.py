"""Documents that hold benchmark items, whole or edited."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.alignment import Alignment, local_alignment
from spanlens.llm.word_windows import HashIndex, plain_words, window_hashes, word_hashes

MIN_WORDS = 4
MIN_SIMILARITY = 0.5
SHARED_PAIRS = 3
BLOCK_CHARACTERS = 50_000_000
REMEMBERED_PASSAGES = 1000


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The numbers from each start to its stop (exclusive), one range after the other."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ItemIndex:
    """Benchmark items by pairs of neighbouring words.

    A passage with score s (equal words less edits) has at most one more run of equal words than
    edits, so at least s - 1 pairs of neighbours are the item's too.  An item of n pairs that
    needs p of them can miss n - p at most: any n - p + 3 of its pairs hold three that the
    passage has.  So it is enough to look up that many, the ones fewest items have.
    """

    def __init__(self, texts: list[str], min_similarity: float, min_words: int):
        words = [word_hashes(plain_words(text)) for text in texts]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        self.words = np.concatenate([*words, np.empty(0, np.uint64)])
        self.bounds = np.append(0, np.cumsum(sizes))
        self.least = np.maximum(np.ceil(min_similarity * sizes - 1e-9).astype(np.int64), max(min_words, SHARED_PAIRS + 1))
        self.spans = 2 * sizes - self.least
        pairs = [window_hashes(w, 2) for w in words]
        owners = np.repeat(np.arange(len(words)), [len(p) for p in pairs])
        pairs = np.concatenate([*pairs, np.empty(0, np.uint64)])
        _, at, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        order = np.lexsort((counts[at], owners))
        firsts = np.searchsorted(owners, np.arange(len(words)))
        needed = np.where(sizes >= self.least, sizes - self.least + SHARED_PAIRS, 0)
        chosen = order[_ranges(firsts, firsts + needed)]
        listed = np.unique(np.rec.fromarrays([pairs[chosen], owners[chosen]], names="pair,item"))
        self.items = listed["item"].copy()
        self.pairs, starts = np.unique(listed["pair"], return_index=True)
        self.starts = np.append(starts, len(listed))
        self.filter = HashIndex(self.pairs)
        #: Items too short to align, by the bytes of their word hashes.
        self.short: dict[bytes, list[int]] = {}
        for number in np.flatnonzero((sizes > 0) & (sizes < self.least)):
            self.short.setdefault(words[number].tobytes(), []).append(int(number))

    def item(self, number: int) -> np.ndarray:
        """The word hashes of an item."""
        return self.words[self.bounds[number]:self.bounds[number + 1]]

    def passages(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, first word, end) of each stretch that may hold a copy of the item."""
        pairs = window_hashes(words, 2)
        at = self.filter.find(pairs)
        if len(at) < SHARED_PAIRS:
            return
        known = np.searchsorted(self.pairs, pairs[at])
        items = self.items[_ranges(self.starts[known], self.starts[known + 1])]
        at = np.repeat(at, self.starts[known + 1] - self.starts[known])
        order = np.argsort(items, kind="stable")
        items, at = items[order], at[order]
        last = SHARED_PAIRS - 1
        near = np.flatnonzero((items[last:] == items[:-last]) & (at[last:] - at[:-last] < self.spans[items[last:]]))
        if not len(near):
            return
        apart = (np.diff(items[near]) != 0) | (np.diff(at[near]) > 2 * self.spans[items[near[1:]]])
        for group in np.split(near, np.flatnonzero(apart) + 1):
            number = int(items[group[0]])
            span = int(self.spans[number])
            first, end = max(0, int(at[group[0]]) - span), int(at[group[-1] + last]) + 2 + span
            shared = np.cumsum(np.append(0, np.isin(pairs[first:end], window_hashes(self.item(number), 2))))
            if (shared[span:] - shared[:-span]).max(initial=shared[-1] if len(shared) <= span else 0) \
                    >= self.least[number] - 1:
                yield number, first, min(end, len(words))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                            text_column: str = "text", item_column: str = "item_id",
                            item_text_column: str = "text", min_words: int = MIN_WORDS,
                            min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Case and punctuation don't count.  Smith-Waterman alignment compares an item with every
    passage that shares enough pairs of neighbouring words with it to reach the limit, however
    common they are: ``similarity`` is its score (equal words less changed, missing and extra
    ones) per word of the item, ``start_word`` and ``end_word`` bound the passage.  An item held
    several times counts once, by its best passage.  A score under ``min_words`` (4 at least)
    never counts.  Shorter items, whose few words stand in many texts, only match a text that has
    no other words.

    Items go through the documents in blocks of bounded size.  Null texts match nothing; rows
    with a null id are reported under it; repeated rows give one result.  An empty table on
    either side gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("item_text")).where(
        F.col("item_text").isNotNull() & F.col("item_id").isNotNull())
    item_type = items.schema["item_id"].dataType.simpleString()
    id_type = texts.schema["id"].dataType.simpleString()

    def search(rows: list) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(
            ([r.item_id for r in rows], ItemIndex([r.item_text for r in rows], min_similarity, min_words)))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, index = shared.value

            @lru_cache(REMEMBERED_PASSAGES)
            def aligned(number: int, passage: bytes) -> Alignment:
                return local_alignment(index.item(number), np.frombuffer(passage, np.uint64))

            for batch in batches:
                found = []
                for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                    words = word_hashes(plain_words(text))
                    found += [(doc_id, ids[number], 1.0, 0, len(words))
                              for number in index.short.get(words.tobytes(), ())]
                    for number, first, end in index.passages(words):
                        match = aligned(number, words[first:end].tobytes())
                        if match.score >= index.least[number]:
                            found.append((doc_id, ids[number], match.score / len(index.item(number)),
                                          first + match.start, first + match.end))
                yield pd.DataFrame(found, columns=["id", "item_id", "similarity", "start_word", "end_word"])

        return texts.mapInPandas(
            find, f"id {id_type}, item_id {item_type}, similarity double, start_word long, end_word long")

    characters = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    blocks = characters // BLOCK_CHARACTERS + 1
    found = reduce(DataFrame.union, [
        search(items.where(F.pmod(F.xxhash64("item_text"), F.lit(blocks)) == block).collect())
        for block in range(blocks)])
    best = F.max_by(F.struct("similarity", "start_word", "end_word"), F.struct("similarity", -F.col("start_word")))
    return found.groupBy("id", "item_id").agg(best.alias("best")).select(
        F.col("id").alias(id_column), F.col("item_id").alias(item_column), "best.*")


def benchmark_contamination(spark, root: str) -> DataFrame:
    """Benchmark items found in ``documents``: one row per document and item."""
    return find_benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"),
                                   spark.read.parquet(f"{root}/benchmark.parquet"))
