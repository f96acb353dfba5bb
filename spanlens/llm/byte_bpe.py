"""Byte-level BPE: texts to token ids and back, by replaying all merges over distinct words."""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.llm.word_windows import portions
from spanlens.llm.worker import kept
from spanlens.session import stored

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's split pattern: contractions, then letters, digits or other signs, each with
# a space before it, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_WORDS = 200_000
PORTION_CHARACTERS = 1_000_000
# Words of up to so many bytes take merges of so many neighbouring ranks in one go.
SHORT_WORD = 64
RANKS_TOGETHER = 512

_split = regex.compile(PATTERN).findall
_space_run = re.compile(r" \s").search
_before_words = re.compile(r"(?= \S)").split


def read_ranks(data: bytes) -> list[bytes]:
    """The byte string of each token, in id order, from a rank file's content."""
    pairs = [line.split() for line in data.splitlines() if line]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class MergeReplay:
    """Encodes many words at once by applying every merge in rank order."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        #: Stands beside a word's first and last token, and merges with nothing.
        self.edge = len(tokens)
        pairs = sorted((self.ids[t[:k]] * (self.edge + 1) + self.ids[t[k:]], i)
                       for i, t in enumerate(tokens) for k in range(1, len(t))
                       if t[:k] in self.ids and t[k:] in self.ids)
        self.pairs = np.array([p for p, _ in pairs] + [1 << 62], dtype=np.int64)
        self.merged = np.array([i for _, i in pairs] + [-1], dtype=np.int64)
        parts = np.stack(np.divmod(self.pairs[:-1], self.edge + 1))
        sooner = self.merged[:-1] < parts
        #: Tokens that can join a neighbour into a token of lower rank than their own.
        self.turns_back = np.zeros(len(tokens), dtype=bool)
        self.turns_back[parts[sooner]] = True
        self.byte_pairs = self._ranks(self.single[:, None], self.single)
        self.packed = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair of tokens merges into, or -1."""
        keys = left * (self.edge + 1) + right
        at = self.pairs.searchsorted(keys)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as packed 32-bit integers.

        An index from token pair to the places where it stands gives the places that a merge
        changes; each merge then only touches their neighbours and puts their new pairs into
        the index.  The lowest rank comes first, and of equal pairs in a word the left one.
        Words don't depend on each other, so short ones take their merges of neighbouring
        ranks in one go, each word its first.
        """
        coded = {word: self.packed[word] for word in words if word in self.packed}
        todo = [word for word in words if word and word not in coded]
        for part, together in (([word for word in todo if len(word) <= SHORT_WORD], RANKS_TOGETHER),
                               ([word for word in todo if len(word) > SHORT_WORD], 1)):
            if part:
                coded.update(zip(part, self._merge(part, together), strict=True))
        return [coded.get(word, b"") for word in words]

    def _merge(self, todo: list[bytes], together: int) -> list[bytes]:
        """``encode`` for words that are no token themselves.

        The index groups places by ``together`` neighbouring ranks.  Of a group's places, each
        word merges the first one and keeps the others for later.
        """
        data = np.frombuffer(b"".join(todo), dtype=np.uint8)
        lengths = np.fromiter(map(len, todo), np.int64, len(todo))
        ends = np.cumsum(lengths)
        size = len(data)
        token = np.append(self.single[data], self.edge)
        after = np.append(np.arange(1, size + 1), size)
        after[ends - 1] = size
        before = np.arange(-1, size)
        before[ends - lengths] = size
        word = np.repeat(np.arange(len(todo)), lengths)
        pair = np.full(size + 1, -1)
        pair[:size - 1] = self.byte_pairs[data[:-1], data[1:]]
        pair[ends - 1] = -1

        places: dict[int, list[np.ndarray]] = {}
        groups: list[int] = []

        def put(group: int, at: np.ndarray) -> None:
            if group not in places:
                places[group] = []
                heapq.heappush(groups, group)
            places[group].append(at)

        def note(at: np.ndarray) -> None:
            at = at[pair[at] >= 0]
            if not len(at):
                return
            found = pair[at] // together
            order = np.argsort(found)
            at, found = at[order], found[order]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(at)]
            for group, start, stop in zip(found[cuts[:-1]].tolist(), cuts, cuts[1:], strict=False):
                put(group, at[start:stop])

        note(np.arange(size))
        while groups:
            group = heapq.heappop(groups)
            at = np.sort(np.concatenate(places.pop(group)))
            at = at[(pair[at] // together == group) & np.append(True, at[1:] != at[:-1])]
            if not len(at):
                continue
            first = np.append(True, word[at[1:]] != word[at[:-1]])
            if not first.all():
                if together > 1 or self.turns_back[group]:
                    # A word's places stand together; its lowest rank comes first, then the left one.
                    order = np.argsort(word[at] * self.edge + pair[at], kind="stable")
                    later = at[order[~first]]
                    at = at[order[first]]
                    put(group, later)
                else:
                    overlaps = np.append(False, after[at[:-1]] == at[1:])
                    index = np.arange(len(at))
                    start = np.maximum.accumulate(np.where(overlaps, 0, index))
                    at = at[(index - start) % 2 == 0]
            gone = after[at]
            following = after[gone]
            token[at] = pair[at]
            token[gone] = -1
            pair[gone] = -1
            after[at] = following
            before[following] = at
            changed = np.concatenate([at, before[at]])
            pair[changed] = self._ranks(token[changed], token[after[changed]])
            note(changed)

        left = token[:size] >= 0
        packed = token[:size][left].astype("<i4").tobytes()
        stops = (np.cumsum(left)[ends - 1] * 4).tolist()
        return [packed[start:stop] for start, stop in zip([0, *stops], stops, strict=False)]


class TextEncoder:
    """Encodes texts; remembers the ids of words between spaces, up to a bound."""

    def __init__(self, ranks: bytes):
        self.replay = MergeReplay(read_ranks(ranks))
        self.cache: dict[str, bytes] = {}
        self.met_again: set[str] = set()

    @staticmethod
    def _chunks(text: str) -> tuple[str, list[str]]:
        """The text up to its first word after a space, and the rest without those spaces.

        No split match crosses a space before a word, so each part can be split on its own.
        """
        if _space_run(text) or text.endswith(" "):
            first, *rest = _before_words(text)
            if first == "" and rest:
                return "", [r[1:] for r in rest]
            return first, [r[1:] for r in rest]
        first, *rest = text.split(" ")
        return first, rest

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The token ids of each text, 32-bit; none for a null or empty one."""
        chunked = [self._chunks(text or "") for text in texts]
        words = set().union(*[rest for _, rest in chunked])
        new = {word for word in words if word not in self.cache}
        self.met_again |= words - new
        if len(self.cache) > CACHED_WORDS:  # most words never come again
            if len(self.met_again) > 0.8 * CACHED_WORDS:
                self.met_again = words - new
            self.cache = {word: self.cache[word] for word in self.met_again}
        parts = {first: _split(first) for first in {first for first, _ in chunked}}
        coded = self._learn(new, {piece for found in parts.values() for piece in found})
        get = self.cache.__getitem__
        begins = {first: b"".join([coded[p] for p in found]) for first, found in parts.items()}
        return [np.frombuffer(begins[first] + b"".join(map(get, rest)), dtype="<i4")
                for first, rest in chunked]

    def _pieces(self, pieces: set[str]) -> dict[str, bytes]:
        listed = list(pieces)
        return dict(zip(listed, self.replay.encode(
            [piece.encode("utf-8", "surrogatepass") for piece in listed]), strict=True))

    def _learn(self, words: set[str], others: set[str]) -> dict[str, bytes]:
        """Puts the ids of new words, each with the space before it, into the cache.

        Gives the ids of all their pieces, and of the pieces in ``others``.
        They are split in one go: only a word's first piece starts with a space, except in
        words that end in a run of spaces, which are split one by one.
        """
        spaced = [word for word in words if " " in word]
        words.difference_update(spaced)
        plain = list(words)
        pieces = _split(" " + " ".join(plain)) if plain else []
        starts = [i for i, piece in enumerate(pieces) if piece[0] == " "]
        single = {word: _split(" " + word) for word in spaced}
        coded = self._pieces(others.union(pieces, *single.values()))
        ids = [coded[piece] for piece in pieces]
        for word, start, stop in zip(plain, starts, [*starts[1:], len(ids)], strict=False):
            self.cache[word] = ids[start] if stop == start + 1 else b"".join(ids[start:stop])
        for word, found in single.items():
            self.cache[word] = b"".join([coded[p] for p in found])
        return coded


@lru_cache(maxsize=2)
def _tokens(ranks: bytes) -> pa.Array:
    return pa.array(read_ranks(ranks), pa.large_binary())


def _joined(tokens: pa.Array, ids: np.ndarray) -> bytes:
    """The bytes of the tokens with these ids: an Arrow array holds its values end to end."""
    if not len(ids):
        return b""
    _, offsets, data = tokens.take(pa.array(ids, pa.int32())).buffers()
    return data[:int(np.frombuffer(offsets, np.int64, len(ids) + 1)[-1])].to_pybytes()


def shared_ranks(spark: SparkSession, tokenizer_dir: str | None):
    """The rank file's content (under 1 MB), read by the driver and broadcast."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Each row's id with ``token_ids``, an array of the text's token ids.

    Special tokens' names are ordinary text.  A null or empty text gives an empty array.
    Repeated rows and null ids stay; other columns are ignored; an empty table gives an empty
    result.  ``tokenizer_dir`` (default: ``TOKENIZER_DIR``) holds the rank file.
    """
    ranks = shared_ranks(docs.sparkSession, tokenizer_dir)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept(("byte-bpe", ranks.value), lambda: TextEncoder(ranks.value))
        for batch in batches:
            done = 0
            for texts in portions(batch["text"].tolist(), PORTION_CHARACTERS):
                ids = batch["id"].iloc[done:done + len(texts)]
                done += len(texts)
                yield pd.DataFrame({"id": ids.array, "token_ids": encoder.encode(texts)})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(run, f"id {id_type}, token_ids array<int>").withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, ids_column: str = "token_ids",
                  tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that the token ids stand for.

    An empty array gives no bytes, a null one null.
    """
    ranks = shared_ranks(encoded.sparkSession, tokenizer_dir)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        tokens = _tokens(ranks.value)
        return ids.map(lambda found: None if found is None else _joined(tokens, found))

    return encoded.withColumn("decoded", decode(ids_column))


def byte_bpe_round_trip(spark, root: str) -> DataFrame:
    """Token count and digests of the ids and decoded bytes of every text in ``documents``."""
    encoded = stored(encode_texts(spark.read.parquet(f"{root}/documents.parquet")), "token-ids")
    return decode_tokens(encoded).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
