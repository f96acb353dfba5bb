"""Encoding against the tiktoken library, and round trips, on small made-up texts."""

import os
import random

import pytest
import tiktoken

from spanlens.llm.byte_bpe import (PATTERN, RANKS_FILE, MergeReplay, TextEncoder, decode_tokens,
                                   encode_texts, read_ranks)

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b \n c", "\n\n x", "x \n", "don't we'll",
       "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 20, "ababababab" * 30, "1234567 12,5", "Ärger été 漢字 😀 á",
       "<|endoftext|> here", "tab\tand hard  space", "tail  ", "!!! ??? ...", " 　 x", "\x1c \x1dy"]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(ranks):
    tokens = {t: i for i, t in enumerate(read_ranks(ranks))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})


def texts():
    rng = random.Random(5)
    letters = "etaoin shrdlu  ETA\n.,'0123éß漢"
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(400)]


def test_ids_equal_the_librarys(ranks, library):
    encoder = TextEncoder(ranks)
    for _ in range(2):
        got = encoder.encode(texts())
        assert [g.tolist() for g in got] == [library.encode_ordinary(t or "") for t in texts()]


def test_merges_of_lower_rank_that_appear_late_come_first():
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"bc", b"ab", b"bcab"]
    made_up = tiktoken.Encoding("own", pat_str=r"[\s\S]+", special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    rng = random.Random(2)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 12))).encode() for _ in range(500)]
    for word, got in zip(words, MergeReplay(tokens).encode(words), strict=True):
        ids = [int.from_bytes(got[i:i + 4], "little") for i in range(0, len(got), 4)]
        assert ids == made_up.encode_ordinary(word.decode())


def test_long_words_merge_like_short_ones():
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"bc", b"ab", b"bcab", b"aa", b"cabca"]
    made_up = tiktoken.Encoding("own", pat_str=r"[\s\S]+", special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    rng = random.Random(3)
    words = ["".join(rng.choices("abc", k=rng.randint(40, 200))).encode() for _ in range(100)]
    for word, got in zip(words, MergeReplay(tokens).encode(words), strict=True):
        ids = [int.from_bytes(got[i:i + 4], "little") for i in range(0, len(got), 4)]
        assert ids == made_up.encode_ordinary(word.decode())


def test_many_words_share_the_steps_of_the_replay(ranks, monkeypatch):
    replay = MergeReplay(read_ranks(ranks))
    steps = []
    look_up = replay._ranks
    monkeypatch.setattr(replay, "_ranks", lambda left, right: steps.append(len(left)) or look_up(left, right))
    rng = random.Random(4)
    replay.encode(["".join(rng.choices("etaoinshrdlu", k=10)).encode() for _ in range(5000)])
    assert len(steps) < 500


def test_a_full_cache_keeps_words_that_come_again(ranks, monkeypatch):
    monkeypatch.setattr("spanlens.llm.byte_bpe.CACHED_WORDS", 2)
    encoder = TextEncoder(ranks)
    encoder.encode(["x known1 zqxv rare"])
    asked = []
    encode = encoder.replay.encode
    monkeypatch.setattr(encoder.replay, "encode", lambda words: asked.extend(words) or encode(words))
    encoder.encode(["x zqxv other"])
    assert b" zqxv" not in asked and b" other" in asked
    assert set(encoder.cache) == {"zqxv", "other"}


def test_round_trip_of_a_table(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(1, "twice", "x"), (1, "twice", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = decode_tokens(encode_texts(docs)).collect()
    assert sorted((r.doc_id or -1, bytes(r.decoded)) for r in got) == sorted(
        (i or -1, (t or "").encode()) for i, t, _ in rows)
    assert decode_tokens(encode_texts(docs.limit(0))).count() == 0
