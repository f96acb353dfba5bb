"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (``<=>``).

    Group keys such as a null service name form their own group; joining two per-group
    tables back together must keep that group, which a plain ``=`` would drop.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def conform(df: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Select and cast to a fixed output schema given as (name, Spark SQL type) pairs."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in schema])
