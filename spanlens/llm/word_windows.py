"""Hashes of word windows, computed for a whole text at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15
SPREAD = np.uint64(0xD6E8FEB86659FD93)

_powers: dict[int, np.ndarray] = {}


def portions(texts: Sequence[str | None], characters: int = 3_000_000) -> Iterator[Sequence[str | None]]:
    """Runs of texts of about so many characters in all, to bound what their words take."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def split_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text, parted by ASCII white space; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").split()


_PUNCTUATION = bytes.maketrans(bytes(b for b in range(128) if not chr(b).isalnum()),
                               b" " * sum(not chr(b).isalnum() for b in range(128)))


def plain_words(text: str | None) -> list[bytes]:
    """The lower-case words of a text without ASCII punctuation; none for null."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _power_table(base: int, count: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, 4096), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if count <= 1 << 20:
            _powers[base] = table
    return table[:count]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` consecutive words; none if there are fewer."""
    count = len(hashes) + 1 - length
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _power_table(BASE, len(hashes)), out=sums[1:])
    found = (sums[length:] - sums[:count]) * _power_table(pow(BASE, -1, 1 << 64), count)
    found ^= found >> np.uint64(32)
    found *= SPREAD
    return found ^ (found >> np.uint64(32))


def local_minima(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` neighbouring hashes, the position of its first minimum.

    Equal runs choose the same place wherever they stand.
    """
    if len(hashes) < span:
        return np.empty(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, span)
    return views.argmin(axis=1) + np.arange(len(views))


class HashIndex:
    """A fixed set of 64-bit hashes that long arrays are looked up in.

    A small table of bits rules out nearly all hashes that are not in the set.
    """

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        bits = max(12, min(26, int(len(self.hashes)).bit_length() + 6))
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, dtype=bool)
        self.table[self.hashes >> self.shift] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` whose hash is in the set, ascending."""
        if not len(self.hashes):
            return np.empty(0, dtype=np.int64)
        maybe = np.flatnonzero(self.table[hashes >> self.shift])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        return maybe[self.hashes[at] == hashes[maybe]]
