"""Local alignment of word sequences, given as arrays of word hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Alignment:
    """``score`` counts 1 per equal word, less 1 per changed, missing or extra one.

    ``start`` and ``end`` (exclusive) bound the aligned part of the longer text.
    """

    score: int
    start: int
    end: int


def _best_end(pattern: np.ndarray, text: np.ndarray, allowed: np.ndarray | None) -> tuple[int, int]:
    """The best local score and the last word of ``text`` in the first alignment that has it."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    best, end = 0, 0
    for i, word in enumerate(pattern):
        diagonal = row[:-1] + np.where(text == word, 1, -1)
        found = np.maximum(np.maximum(diagonal, row[1:] - 1), 0)
        if allowed is not None:
            found[np.abs(steps[1:] - 1 - i - allowed[0]) > allowed[1]] = 0
        row = np.maximum.accumulate(np.append(0, found) + steps) - steps
        if allowed is not None:
            row[1:][np.abs(steps[1:] - 1 - i - allowed[0]) > allowed[1]] = 0
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def local_alignment(pattern: np.ndarray, text: np.ndarray, diagonal: int | None = None,
                    band: int = 8) -> Alignment:
    """Smith-Waterman: the best match of any part of ``pattern`` with any part of ``text``.

    With ``diagonal`` (a text position less the pattern position it matches) only cells at most
    ``band`` words off it count.  The start comes from aligning the reversed sequences.
    """
    if not len(pattern) or not len(text):
        return Alignment(0, 0, 0)
    allowed = None if diagonal is None else np.array([diagonal, band])
    score, end = _best_end(pattern, text, allowed)
    if not score:
        return Alignment(0, 0, 0)
    back = None if diagonal is None else np.array([end - len(pattern) - diagonal, band])
    _, length = _best_end(pattern[::-1], text[:end][::-1], back)
    return Alignment(score, end - length, end)
