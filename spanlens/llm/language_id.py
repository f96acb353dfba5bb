"""Language identification by unigram pieces, summed over every way to cut a word into them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.llm.columns import held_out
from spanlens.llm.word_windows import portions
from spanlens.llm.worker import for_task

PIECES_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"
WORD_START = "▁"
SIGNS = ".,;:!?\"'()[]{}<>*#$%&|/\\-_+=~0123456789"

TEXTS_PER_LANGUAGE = 2_000
SMOOTHING = 0.1
RARE_CHARACTER = 1e-9
# Words up to this length are scored together by length.  Their chances stay within doubles.
SHORT_WORD = 32
CACHED_WORDS = 100_000
CACHED_CHARACTERS = 2_000_000
PORTION_CHARACTERS = 1_000_000

FACTOR = np.uint64(0x9E3779B97F4A7C15)
TABLE_BITS = 18


def _clean(word: str) -> str:
    return word.strip(SIGNS)


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities by language: ``probabilities[piece, language]``."""

    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    probabilities: np.ndarray


class PieceTable:
    """Finds pieces by the hash of their characters, for many substrings at once."""

    def __init__(self, pieces: tuple[str, ...]):
        self.longest = max(map(len, pieces), default=1)
        hashes = []
        for piece in pieces:
            value = 0
            for character in piece:
                value = (value * int(FACTOR) + ord(character)) % (1 << 64)
            hashes.append(value)
        self.hashes = np.array([*hashes, 0], dtype=np.uint64)
        self.tables: list[tuple[np.uint64, np.ndarray]] = []
        left = np.arange(len(pieces))
        shift = 64 - TABLE_BITS
        while len(left):
            slots = ((self.hashes[left] * FACTOR) >> np.uint64(shift)) & np.uint64((1 << TABLE_BITS) - 1)
            _, first = np.unique(slots, return_index=True)
            table = np.full(1 << TABLE_BITS, len(pieces), dtype=np.int32)
            table[slots[first]] = left[first]
            self.tables.append((np.uint64(shift), table))
            left = np.delete(left, first)
            shift -= 7

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, or the number of pieces where there is none."""
        spread = hashes * FACTOR
        found = np.full(len(hashes), len(self.hashes) - 1, dtype=np.int32)
        for shift, table in self.tables:
            at = table[(spread >> shift) & np.uint64((1 << TABLE_BITS) - 1)]
            np.copyto(found, at, where=self.hashes[at] == hashes)
        return found


class WordScorer:
    """Log-probabilities of words by language; remembers them up to a bound."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = PieceTable(model.pieces)
        none = np.zeros((1, len(model.languages)))
        self.probabilities = np.concatenate([model.probabilities, none])
        self.cache: dict[str, int] = {}
        self.scores = np.zeros((1, len(model.languages)), dtype=np.float32)
        self.characters = 0

    def forget(self) -> None:
        self.cache.clear()
        self.scores = self.scores[:1]
        self.characters = 0

    def forward(self, words: list[str]) -> np.ndarray:
        """log P(word | language), the sum over all segmentations, by the forward algorithm."""
        result = np.zeros((len(words), len(self.model.languages)))
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) <= SHORT_WORD:
                by_length.setdefault(len(word), []).append(i)
        long = sorted((i for i, word in enumerate(words) if len(word) > SHORT_WORD), key=lambda i: -len(words[i]))
        if long and self.model.languages:
            result[long] = self._forward_long([words[i] for i in long])
        for length, rows in by_length.items():
            if length:
                for start in range(0, len(rows), 20_000):
                    part = rows[start:start + 20_000]
                    result[part] = self._forward([words[i] for i in part], length)
        return result

    def _forward(self, words: list[str], length: int) -> np.ndarray:
        text = "".join([WORD_START + w for w in words]).encode("utf-32-le", "surrogatepass")
        letters = np.frombuffer(text, dtype="<u4").reshape(len(words), length + 1).T.astype(np.uint64)
        reached = [np.ones((len(words), len(self.model.languages)))]
        for stop in range(1, length + 2):
            total = np.zeros_like(reached[0])
            hashes = np.zeros(len(words), dtype=np.uint64)
            power = 1
            for start in range(stop - 1, max(-1, stop - 1 - self.table.longest), -1):
                hashes += letters[start] * np.uint64(power)
                power = power * int(FACTOR) % (1 << 64)
                piece = self.table.find(hashes)
                known = np.flatnonzero(piece < len(self.model.pieces))
                total[known] += reached[start][known] * self.probabilities[piece[known]]
                if start == stop - 1 and len(known) < len(words):
                    unknown = np.flatnonzero(piece == len(self.model.pieces))
                    total[unknown] += reached[start][unknown] * RARE_CHARACTER
            reached.append(total)
        return np.log(reached[-1])

    def _forward_long(self, words: list[str]) -> np.ndarray:
        """``forward`` for words of any length, the longest first.

        The chances of the last few places are scaled up again and again, and the logarithms of
        the factors added to the result, so that they never vanish.
        """
        longest, languages = self.table.longest, len(self.model.languages)
        stops = np.array([len(word) + 1 for word in words])
        result = np.zeros((len(words), languages))
        reached = np.zeros((longest, len(words), languages))
        reached[-1] = 1
        factor = np.zeros((len(words), languages))
        begin = 0
        while begin < stops[0]:
            active = int((stops > begin).sum())
            width = min(int(stops[0]) - begin, max(1, 50_000 // (active * languages)))
            reached, factor = reached[:, :active], factor[:active]
            chances = self._piece_chances(words[:active], begin, width)
            reached = np.concatenate([reached, np.empty((width, active, languages))])
            for step in range(width):
                now = longest + step
                np.einsum("lwk,lwk->wk", reached[step:now], chances[:, step], out=reached[now])
                if step % 8 == 7 or step == width - 1:
                    peak = reached[now].copy()
                    reached[step + 1:now + 1] /= peak
                    factor += np.log(peak)
                first, last = np.searchsorted(-stops, [-(begin + step + 1), -(begin + step)])
                if first < last:
                    result[first:last] = np.log(reached[now, first:last]) + factor[first:last]
            reached = reached[-longest:]
            begin += width
        return result

    def _piece_chances(self, words: list[str], begin: int, width: int) -> np.ndarray:
        """[length, stop, word, language]: the chance of the piece of each length, longest first,
        that ends at each of ``width`` stops."""
        longest, none = self.table.longest, len(self.model.pieces)
        before = longest - 1
        text = "".join([(WORD_START + word)[max(0, begin - before):begin + width].rjust(
            before + min(width, len(word) + 1 - begin), "\0").ljust(before + width, "\0") for word in words])
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(
            len(words), before + width).T.astype(np.uint64)
        hashes = np.zeros((width, len(words)), dtype=np.uint64)
        chances = np.empty((longest, width, len(words), len(self.model.languages)))
        power = 1
        for length in range(1, longest + 1):
            hashes += letters[longest - length:longest - length + width] * np.uint64(power)
            power = power * int(FACTOR) % (1 << 64)
            piece = self.table.find(hashes.ravel()).reshape(hashes.shape)
            chances[longest - length] = self.probabilities[piece]
            if length == 1:
                chances[longest - 1][piece == none] = RARE_CHARACTER
        return chances

    def score(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability."""
        languages, chances = [], []
        for portion in portions(texts, PORTION_CHARACTERS):
            found = self._score(portion)
            languages += found[0]
            chances += found[1]
        return languages, chances

    def _score(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        split = [(text or "").lower().split() for text in texts]
        if len(self.cache) > CACHED_WORDS or self.characters > CACHED_CHARACTERS:
            self.forget()
        new = {word for words in split for word in words if word not in self.cache}
        clean: dict[str, int] = {}
        for i, word in enumerate(new):
            self.cache[word] = len(self.scores) + i
            self.characters += len(word)
        at = [clean.setdefault(_clean(word), len(clean)) for word in new]
        self.scores = np.concatenate([self.scores, self.forward(list(clean))[at].astype(np.float32)])
        languages, chances = [], []
        get = self.cache.__getitem__
        for text, words in zip(texts, split, strict=True):
            if not self.model.languages or not any(map(str.isalpha, text or "")):
                languages.append(UNKNOWN)
                chances.append(0.0)
                continue
            at = np.fromiter(map(get, words), np.int64, len(words))
            total = self.scores[at].sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            languages.append(self.model.languages[best])
            chances.append(float(1 / np.exp(total - total[best]).sum()))
        return languages, chances


def _model_file(tokenizer_dir: str | None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        return file.read()


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                    texts_per_language: int = TEXTS_PER_LANGUAGE,
                    tokenizer_dir: str | None = None) -> LanguageModel:
    """Piece probabilities of each language that ``labelled`` names.

    Counts the vocabulary's pieces in about ``texts_per_language`` texts of each language,
    taken by a hash of the text; all of them where there are fewer.  Rows with a null text or
    language are left out.  Only the counts, at most one per piece and language, reach the
    driver.  Without labelled rows the model has no language.
    """
    spark = labelled.sparkSession
    data = _model_file(tokenizer_dir)
    model = spark.sparkContext.broadcast(data)
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    shares = {r.lang: min(1.0, texts_per_language / r.n)
              for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    processor = _processor(data)
    chosen = [i for i in range(processor.get_piece_size())
              if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    pieces = tuple(processor.id_to_piece(i) for i in chosen)
    if not shares:
        return LanguageModel((), pieces, np.zeros((len(pieces), 0)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _processor(model.value)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                cleaned = [" ".join(map(_clean, text.lower().split())) for text in texts]
                ids = np.fromiter((i for found in encoder.encode(cleaned, num_threads=1) for i in found), np.int64)
                counts = np.bincount(ids)
                seen = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "piece": seen, "n": counts[seen]})

    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counted = sample.mapInPandas(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(
        F.sum("n").alias("n")).collect()
    languages = tuple(sorted(shares))
    table = np.full((processor.get_piece_size(), len(languages)), SMOOTHING)
    column = {lang: i for i, lang in enumerate(languages)}
    for r in counted:
        table[r.piece, column[r.lang]] += r.n
    table = table[chosen]
    return LanguageModel(languages, pieces, table / table.sum(axis=0))


def language_of(spark: SparkSession, model: LanguageModel):
    """A function of a text column that gives a struct of ``lang_pred`` and ``score``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        with for_task(("language", id(model)), lambda: WordScorer(model)) as scorer:
            for texts in batches:
                languages, scores = scorer.score(texts.tolist())
                yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return run


def identify_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Each row's id with ``lang_pred`` and ``score``, the language's posterior probability.

    A null text, one without a letter, and any text under a model without languages give
    ``und`` and 0.  Repeated rows and null ids stay; only the text counts.
    """
    found = language_of(docs.sparkSession, model)(F.col(text_column))
    return docs.select(F.col(id_column), found.alias("found")).select(id_column, "found.*")


def document_languages(spark, root: str) -> DataFrame:
    """Language of every text in ``documents``, learnt from the labels not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify_language(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
