"""Exact and approximate grouped percentiles that stay bounded under skew.

``percentile`` (the built-in exact aggregate) keeps a value -> count map for every group
and merges all of a group's maps in one task.  A hot service holding a large share of
all spans would need that whole map in one executor.  The exact functions here work out
continuous percentiles (linear interpolation between the two nearest ranks, as
``PERCENTILE_CONT``) from sorted values instead:

* ``exact_percentiles`` is for few groups of any size.  A first scan takes the caller's
  aggregates and a mergeable sketch per group, which narrows each fraction down to a value
  interval.  A second scan, with the intervals broadcast, counts single values inside them
  and only whole ranges between them, so the rows themselves are never shuffled.
* ``exact_percentiles_of_small_groups`` is for many groups, such as the minutes of each
  service: it sorts every group's rows, which spills too, instead of reading them twice.

``approx_percentiles`` is the single-pass sketch for callers that accept a rank error.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spanlens.functions.frames import join_null_safe
from spanlens.session import stored

DEFAULT_ACCURACY = 10_000
# Intervals are broadcast up to this many groups (some 100 bytes each); beyond it Spark
# chooses the join by the sizes that it sees.
BROADCAST_GROUPS = 50_000
# Values of one group that one task may have to sort.  Larger groups are first cut into ranges.
SORTED_VALUES = 5_000_000
RANGES = 64


def default_names(probs: Sequence[float]) -> list[str]:
    return [f"p{round(p * 100):d}" for p in probs]


def _from_counts(counted: DataFrame, keys: list[str], probs: Sequence[float],
                 names: Sequence[str], large: bool = False) -> DataFrame:
    """Percentiles per group from rows that count a value, or all values of a range.

    ``__first`` and ``__last`` are a row's smallest and largest value, ``__c`` its count.
    Ranges don't overlap, and a wanted rank inside one is its first or last.  ``large`` groups
    are ranked by ``_ranked_in_parts``, with the same result.
    """
    if large:
        ranked = _ranked_in_parts(counted, keys, probs)
    else:
        group = Window.partitionBy(*keys)
        ranked = counted.withColumn("__end", F.sum("__c").over(_upto(group, "__first"))).withColumn(
            "__n", F.sum("__c").over(group))
    return _values_at_ranks(ranked, keys, probs, names)


def _values_at_ranks(ranked: DataFrame, keys: Sequence[str], probs: Sequence[float],
                     names: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Percentiles from counted rows with ``__end``, the rank of their last value, and ``__n``.

    ``extra_aggs`` are computed over the same rows.
    """
    ranked = ranked.withColumn("__start", F.col("__end") - F.col("__c") + 1)

    def value_at(rank: Column) -> Column:
        return F.max(F.when(rank == F.col("__end"), F.col("__last"))
                     .when(rank.between(F.col("__start"), F.col("__end")), F.col("__first")))

    found = []
    for i, p in enumerate(probs):
        position = F.lit(1.0) + F.lit(p) * (F.col("__n") - 1)
        found += [value_at(F.floor(position)).alias(f"__lo{i}"),
                  value_at(F.ceil(position)).alias(f"__hi{i}"),
                  F.max(position - F.floor(position)).alias(f"__part{i}")]
    return ranked.groupBy(*keys).agg(*extra_aggs, *found).withColumns({
        name: F.col(f"__lo{i}") + F.col(f"__part{i}") * (F.col(f"__hi{i}") - F.col(f"__lo{i}"))
        for i, name in enumerate(names)}).drop(*[f"__{c}{i}" for c in ("lo", "hi", "part") for i in range(len(probs))])


def _upto(group: WindowSpec, order: str) -> WindowSpec:
    return group.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _ranked_in_parts(counted: DataFrame, keys: list[str], probs: Sequence[float]) -> DataFrame:
    """The rows of ``counted`` near the wanted ranks, with ``__end`` and ``__n``.

    A sketch cuts each group's values into parts of about equal size.  Counts per part tell
    which of them hold a wanted rank, and only those are sorted, each by a task of its own.
    """
    counted = stored(counted, "value-counts")
    steps = [i / RANGES for i in range(1, RANGES)]
    cuts = counted.groupBy(*keys).agg(F.percentile_approx("__first", steps, 10 * RANGES).alias("__cuts"))
    parted = join_null_safe(counted, cuts, keys).withColumn(
        "__part", F.size(F.filter("__cuts", lambda cut: cut < F.col("__first")))).drop("__cuts")
    wanted = parts_at_ranks(parted.groupBy(*keys, "__part").agg(F.sum("__c").alias("__size")), keys, probs)
    return _ranked_within_parts(join_null_safe(parted, wanted, [*keys, "__part"]), keys)


def value_part(value: str) -> Column:
    """The number of the range of values that this one is in; ranges are about 5 % wide."""
    v = F.col(value)
    size = F.least(F.floor(F.log1p(F.abs(v)) * 20), F.lit(1 << 40))
    return F.when(F.isnan(v), F.lit(1 << 41)).otherwise(F.signum(v).cast("long") * size)


def parts_at_ranks(sizes: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """The parts of each group's values that hold a wanted rank.

    ``sizes`` has the number of values, ``__size``, of each group and ``__part``; parts are in the
    order of their values.  The result has the group's size, ``__n``, and the number of values
    ``__before`` the part.
    """
    group = Window.partitionBy(*keys)
    parts = sizes.withColumn("__stop", F.sum("__size").over(_upto(group, "__part"))).withColumn(
        "__n", F.sum("__size").over(group))
    before = F.col("__stop") - F.col("__size")
    ranks = [r(F.lit(1.0) + F.lit(p) * (F.col("__n") - 1)) for p in probs for r in (F.floor, F.ceil)]
    return parts.where(reduce(or_, [(r > before) & (r <= F.col("__stop")) for r in ranks])).select(
        *keys, "__part", "__n", before.alias("__before"))


def _ranked_within_parts(near: DataFrame, keys: Sequence[str]) -> DataFrame:
    part = Window.partitionBy(*keys, "__part")
    return near.withColumn("__end", F.col("__before") + F.sum("__c").over(_upto(part, "__first")))


def percentiles_of_parts(near: DataFrame, keys: Sequence[str], value: str, count: str,
                         probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact continuous percentiles per group from how often each value occurs in its ``parts_at_ranks``."""
    counted = near.select(*keys, "__part", "__n", "__before", F.col(value).alias("__first"),
                          F.col(value).alias("__last"), F.col(count).alias("__c"))
    return _values_at_ranks(_ranked_within_parts(counted, keys), keys, probs, names)


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: Sequence[float], names: Sequence[str] | None = None,
                      extra_aggs: Sequence[Column] = (),
                      accuracy: int = DEFAULT_ACCURACY,
                      broadcast_groups: int = BROADCAST_GROUPS,
                      sorted_values: int = SORTED_VALUES) -> DataFrame:
    """Exact continuous percentiles of non-null ``value`` per group of ``keys``.

    Returns one row per group of ``df`` (every group, also those without a non-null
    value; exactly one row without keys): the keys, the ``extra_aggs`` (computed over all
    of the group's rows in the sketch pass, so callers get their counts and sums without
    another scan), ``n`` (the number of non-null values) and one double column per
    fraction, null when n = 0.  The sketch pass runs when this function is called.  Where a
    group may have more than ``sorted_values`` values inside the intervals, no task sorts all
    of them.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    names = list(names or default_names(probs))
    src = df.withColumn("__v", F.col(value).cast("double"))
    v = F.col("__v")

    # The sketch is off by about n / accuracy ranks.  Ten times that on each side leaves a
    # wanted rank at most one place outside its interval, where a range's end holds it.
    slack = 10.0 / accuracy
    ends = [e for p in probs for e in (max(0.0, p - slack), min(1.0, p + slack))]
    groups = stored(src.groupBy(*keys).agg(
        *extra_aggs, F.count(v).alias("n"), F.percentile_approx(v, ends, accuracy).alias("__q")),
        "percentile-intervals")
    intervals = groups.where(F.col("n") > 0).select(*keys, "__q")
    size = groups.agg(F.count(F.lit(1)).alias("groups"), F.max("n").alias("largest")).first()
    few = size["groups"] <= broadcast_groups
    large = (size["largest"] or 0) * min(1.0, 2 * slack * len(probs)) > sorted_values
    if few:
        intervals = F.broadcast(intervals)

    joined = join_null_safe(src.select(*keys, "__v").where(v.isNotNull()), intervals, keys)
    bounds = [(F.col("__q")[2 * i], F.col("__q")[2 * i + 1]) for i in range(len(probs))]
    inside = reduce(or_, [v.between(low, high) for low, high in bounds])
    passed = reduce(add, [(v > high).cast("int") for _, high in bounds])
    counted = (joined.select(*keys, "__v", F.when(inside, v).alias("__x"), passed.alias("__passed"))
               .groupBy(*keys, "__x", "__passed")
               .agg(F.count(F.lit(1)).alias("__c"), F.min("__v").alias("__first"),
                    F.max("__v").alias("__last")))
    found = _from_counts(counted, keys, probs, names, large)
    return join_null_safe(groups.drop("__q"), F.broadcast(found) if few else found, keys, "left")


def exact_percentiles_of_small_groups(df: DataFrame, keys: Sequence[str], value: str,
                                      probs: Sequence[float], names: Sequence[str] | None = None,
                                      extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """The same result as ``exact_percentiles``, for many groups that are each a small share.

    Rows are shuffled and sorted once, and everything is worked out from them in that order.
    """
    keys, probs = list(keys), [float(p) for p in probs]
    group = Window.partitionBy(*keys).orderBy(F.col("__first").asc_nulls_last())
    ranked = df.withColumn("__first", F.col(value).cast("double")).withColumns({
        "__end": F.row_number().over(group),
        "__n": F.count("__first").over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    ranked = ranked.withColumns({"__last": F.col("__first"), "__c": F.lit(1)})
    return _values_at_ranks(ranked, keys, probs, list(names or default_names(probs)),
                            [*extra_aggs, F.count("__first").alias("n")])


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                       probs: Sequence[float], names: Sequence[str] | None = None,
                       accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Single-pass sketch percentiles (rank error at most ``n / accuracy``) per group."""
    keys = list(keys)
    names = list(names or default_names(probs))
    q = F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy)
    agg = (df.where(F.col(value).isNotNull()).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n"), q.alias("__q")))
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])
