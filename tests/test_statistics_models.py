"""Statistics and model operators against brute-force answers on small built rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cargolens.operators import statistics as S


def _frame(spark, **cols):
    pdf = pd.DataFrame(cols)
    return spark.createDataFrame(pdf)


def test_moments_match_numpy(spark):
    x = np.array([1.0, 2.0, 2.0, 3.0, 10.0, 4.0])
    m = S.moments(_frame(spark, x=x), "x")
    c = x - x.mean()
    assert m["mean"] == pytest.approx(x.mean())
    assert m["median"] == pytest.approx(np.median(x))
    assert m["std"] == pytest.approx(x.std(ddof=1))
    assert m["skewness"] == pytest.approx((c ** 3).mean() / (c ** 2).mean() ** 1.5)
    assert m["kurtosis"] == pytest.approx((c ** 4).mean() / (c ** 2).mean() ** 2 - 3)


def test_constant_column_gives_null_shape_statistics(spark):
    m = S.moments(_frame(spark, x=[5.0, 5.0, 5.0]), "x")
    assert m["std"] == 0.0 and m["skewness"] is None and m["kurtosis"] is None


def test_histogram_edges_and_empty_bins(spark):
    df = _frame(spark, x=[0.0, 1.0, 2.9, 3.0])
    h = {r.bin: r for r in S.histogram(df, "x", "g", bins=3).collect()}
    assert [h[i]["count"] for i in (1, 2, 3)] == [1, 1, 2]   # the maximum falls in the last bin
    assert h[1].bin_start == 0.0 and h[3].bin_end == 3.0
    same = {r.bin: r["count"] for r in S.histogram(_frame(spark, x=[2.0, 2.0]), "x", "g", 3).collect()}
    assert same == {1: 2, 2: 0, 3: 0}


def test_density_integrates_to_one(spark):
    rng = np.random.default_rng(0)
    d = S.gaussian_density(_frame(spark, x=rng.normal(10, 2, 3000)), "x", "g").orderBy("point").toPandas()
    assert len(d) == 200 and (d.density >= 0).all()
    area = np.trapezoid(d.density, d.x)
    assert area == pytest.approx(1.0, abs=0.01)


def test_sample_is_reproducible_and_sized(spark):
    df = spark.range(20000).withColumn("v", F.col("id") % 7)
    a = S.simple_random_sample(df, 0.3, 42)
    n = a.count()
    assert abs(n - 6000) <= 4 * math.sqrt(0.21 * 20000) + 1
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in S.simple_random_sample(df, 0.3, 42).collect())
    assert S.simple_random_sample(df, 0.3, 7).exceptAll(a).count() > 0


def test_bootstrap_means_shape(spark):
    rng = np.random.default_rng(5)
    df = _frame(spark, x=rng.exponential(100.0, 5000))
    means = S.bootstrap_means(df, "x", replicates=500, size=30, seed=1).toPandas()
    assert sorted(means.replicate) == list(range(1, 501))
    assert means.sample_mean.mean() == pytest.approx(100.0, rel=5 * (100 / math.sqrt(15000)) / 100 + 0.02)


def test_t_tests_and_z_test(spark):
    x = [4.0, 5.5, 6.0, 5.0, 7.0, 6.5]
    t1 = S.t_test_one_sample(spark, _frame(spark, x=x), "x", 5.0).collect()[0]
    arr = np.array(x)
    t = (arr.mean() - 5) / (arr.std(ddof=1) / math.sqrt(len(arr)))
    assert t1.t == pytest.approx(t)
    # Brute force: integrate the Student t density (5 dof) beyond |t|.
    grid = np.linspace(abs(t), 400, 2_000_001)
    dens = math.gamma(3) / (math.sqrt(5 * math.pi) * math.gamma(2.5)) * (1 + grid ** 2 / 5) ** -3
    assert t1.p_two_sided == pytest.approx(2 * np.trapezoid(dens, grid), abs=1e-6)
    assert t1.p_greater == pytest.approx(np.trapezoid(dens, grid), abs=1e-6)
    df = _frame(spark, v=[1.0, 2.0, 3.0, 4.0, 5.0, 6.0], u=[90.0, 90.0, 90.0, 50.0, 50.0, None])
    t2 = S.t_test_two_sample(spark, df, "v", "u", 85.0).collect()[0]
    assert (t2.n_high, t2.n_low) == (3, 2)
    pooled = (2 * 1.0 + 1 * 0.5) / 3
    assert t2.t == pytest.approx((2.0 - 4.5) / math.sqrt(pooled * (1 / 3 + 1 / 2)))
    empty = S.t_test_two_sample(spark, df.where("u < 60"), "v", "u", 85.0).collect()[0]
    assert empty.t is None and empty.decision == "fail to reject"
    z = S.z_test_upper(spark, _frame(spark, c=[5100.0, 5200.0, 4900.0, None]), "c", 5000.0).collect()[0]
    assert z.n == 4 and z.p_value == pytest.approx(1 - 0.5 * math.erfc(-z.z / math.sqrt(2)))


def test_chi_square_with_yates_on_2x2(spark):
    rows = [("Low", 0)] * 20 + [("Low", 1)] * 10 + [("High", 0)] * 5 + [("High", 1)] * 15
    df = spark.createDataFrame(rows, "c string, f int")
    out = S.chi_square_independence(spark, df, F.col("c"), "f").collect()
    obs = np.array([[5, 15], [20, 10]], dtype=float)
    exp = obs.sum(1)[:, None] * obs.sum(0)[None, :] / obs.sum()
    chi = (((np.abs(obs - exp) - 0.5) ** 2) / exp).sum()
    assert out[0].chi_square == pytest.approx(chi) and out[0].dof == 1
    assert sum(r.observed for r in out) == 50
