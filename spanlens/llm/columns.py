"""Helpers for long column expressions over arrays and text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text, parted by ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE + "+"), "")


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of all ids whose labels are kept from the model."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
