"""Exact grouped percentiles equal numpy's linear-interpolation percentiles."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from spanlens.functions.quantiles import (approx_percentiles, exact_percentiles,
                                          exact_percentiles_of_small_groups)

PROBS = [0.0, 0.5, 0.95, 0.99, 1.0]


def _frame(spark, seed=7, n=30_000):
    rng = np.random.default_rng(seed)
    keys = rng.choice(["hot", "b", None, "flat", "empty"], size=n, p=[0.7, 0.15, 0.05, 0.05, 0.05])
    vals = np.round(rng.exponential(40, size=n), 1)
    vals[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"k": keys, "v": vals})
    pdf.loc[pdf.k == "flat", "v"] = 3.0
    pdf.loc[pdf.k == "empty", "v"] = np.nan
    sdf = spark.createDataFrame(pdf).withColumn("v", F.nanvl("v", F.lit(None)))
    return pdf, sdf


def _check(pdf, got):
    assert len(got) == 5
    for _, r in got.iterrows():
        sub = pdf[(pdf.k == r.k) if r.k is not None else pdf.k.isna()].v.dropna().to_numpy()
        assert r.n == len(sub)
        if len(sub) == 0:
            assert pd.isna(r.p50)
            continue
        exp = np.quantile(sub, PROBS)
        assert np.allclose([r.p0, r.p50, r.p95, r.p99, r.p100], exp, rtol=1e-12, atol=0)


def test_exact_at_any_sketch_accuracy(spark):
    pdf, sdf = _frame(spark)
    for accuracy in (300, 2_000, 10_000):
        _check(pdf, exact_percentiles(sdf, ["k"], "v", PROBS, accuracy=accuracy).toPandas())


def test_exact_without_broadcast_and_by_counting_all_values(spark):
    pdf, sdf = _frame(spark)
    _check(pdf, exact_percentiles(sdf, ["k"], "v", PROBS, broadcast_groups=0).toPandas())
    _check(pdf, exact_percentiles_of_small_groups(sdf, ["k"], "v", PROBS).toPandas())


def test_large_groups_are_ranked_in_parts(spark):
    pdf, sdf = _frame(spark)
    _check(pdf, exact_percentiles(sdf, ["k"], "v", PROBS, accuracy=300, sorted_values=0).toPandas())
    whole = exact_percentiles(sdf, [], "v", PROBS, sorted_values=0).first()
    assert np.allclose([whole.p0, whole.p50, whole.p95], np.quantile(pdf.v.dropna(), [0, 0.5, 0.95]), rtol=1e-12)


def test_every_group_size_up_to_sixty(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame([(n, float(v)) for n in range(1, 61) for v in rng.integers(0, 40, n)],
                       columns=["k", "v"])
    sdf = spark.createDataFrame(pdf)
    probs = [0.05, 0.5, 0.51, 0.95, 0.99]
    for found in (exact_percentiles, exact_percentiles_of_small_groups):
        got = found(sdf, ["k"], "v", probs).toPandas().set_index("k")
        for n, group in pdf.groupby("k"):
            assert np.allclose(got.loc[n, ["p5", "p50", "p51", "p95", "p99"]].astype(float),
                               np.quantile(group.v, probs), rtol=1e-12)


def test_rows_are_not_shuffled_by_group(spark):
    _, sdf = _frame(spark)
    plan = exact_percentiles(sdf, ["k"], "v", PROBS)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_extra_aggregates_and_global(spark):
    pdf, sdf = _frame(spark)
    got = exact_percentiles(sdf, [], "v", [0.5], extra_aggs=[F.count(F.lit(1)).alias("rows")]).toPandas()
    assert got.rows[0] == len(pdf)
    assert np.isclose(got.p50[0], np.quantile(pdf.v.dropna(), 0.5))
    empty = exact_percentiles(sdf.where("k = 'none'"), [], "v", [0.5],
                              extra_aggs=[F.count(F.lit(1)).alias("rows")]).toPandas()
    assert len(empty) == 1 and empty.rows[0] == 0 and empty.n[0] == 0 and pd.isna(empty.p50[0])


def test_approx_rank_error(spark):
    pdf, sdf = _frame(spark)
    got = approx_percentiles(sdf, ["k"], "v", [0.5, 0.95]).toPandas()
    for _, r in got.iterrows():
        sub = np.sort(pdf[(pdf.k == r.k) if r.k is not None else pdf.k.isna()].v.dropna().to_numpy())
        n = len(sub)
        for p, val in ((0.5, r.p50), (0.95, r.p95)):
            below = np.sum(sub < val)
            upto = np.sum(sub <= val)
            assert below <= (p + 0.01) * n and upto >= (p - 0.01) * n
