"""Fingerprints, Golay keys, links and groups against brute force on small made-up texts."""

import random

import numpy as np
import pytest
import xxhash

from spanlens.llm.components import connected_components
from spanlens.llm.simhash import fingerprint_links, match_keys, near_duplicate_groups


def expected_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_groups(prints):
    """Smallest id reachable over fingerprints at most 3 bits apart, by trying every pair."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b]
                    changed = True
    return group


def test_fingerprints_up_to_three_bits_apart_share_a_key():
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(3000)]
    other = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 3))) for b in base]
    rows, keys, asks = match_keys(np.array(base + other, dtype=np.uint64))
    own, all_keys = [set() for _ in range(6000)], [set() for _ in range(6000)]
    for row, key, ask in zip(rows.tolist(), keys.tolist(), asks.tolist(), strict=True):
        all_keys[row].add(key)
        if not ask:
            own[row].add(key)
    for i in range(3000):
        assert all_keys[i] & own[3000 + i] or own[i] & all_keys[3000 + i]


def test_links_equal_all_close_pairs(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        prints |= {p ^ sum(1 << k for k in rng.sample(range(64), d)) for d in (1, 3, 4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = {(r.a, r.b) for r in fingerprint_links(
        spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed
                   if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_groups_with_odd_rows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    long_text = " ".join(rng.choices(vocabulary, k=4000))
    texts = [None, "", " \t\n", "One", "one", "one two", "Ärger über ÄRGER", long_text,
             long_text.upper(), long_text + " more", long_text.replace("w7 ", "x ", 2)]
    texts += [" ".join(rng.choices(vocabulary, k=30)) for _ in range(20)] * 2
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    prints = {i: expected_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == expected_groups(prints)


def test_repeated_and_null_ids_stay_and_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "x y z")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_distance_beyond_the_code_is_refused(spark):
    with pytest.raises(ValueError):
        fingerprint_links(spark.createDataFrame([(1,)], "fingerprint long"), 4)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)] + [(3, 39), (3, 3), (None, 3)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 3 for i in [3, *range(7, 40)]}
