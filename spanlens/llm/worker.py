"""What a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Protocol, TypeVar

import pyarrow as pa


class Forgetful(Protocol):
    def forget(self) -> None:
        """Drops what was remembered of single words."""


Kept = TypeVar("Kept")
Remembering = TypeVar("Remembering", bound=Forgetful)

_kept: dict[object, object] = {}


def kept(key: object, build: Callable[[], Kept]) -> Kept:
    """The object built for ``key``, the same for later tasks in this worker.

    Only the last one is kept: workers outlive a query, and whatever runs next needs the memory.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


@contextmanager
def for_task(key: object, build: Callable[[], Remembering]) -> Iterator[Remembering]:
    """``kept`` for one task: at its end the words it met are forgotten, and only tables stay.

    An executor has several workers, idle ones among them, and their memory adds up.
    """
    tool = kept(key, build)
    try:
        yield tool
    finally:
        tool.forget()
        pa.default_memory_pool().release_unused()
