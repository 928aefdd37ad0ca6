"""Distributed building blocks against brute-force answers on small built rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from cargolens.functions.quantiles import exact_quantiles
from cargolens.functions.ranking import cumulative_sums, rank_by, top_k


def test_exact_quantiles_match_numpy_with_groups_ties_and_nulls(spark):
    rng = np.random.default_rng(7)
    n = 20000
    x = np.concatenate([rng.lognormal(2, 1.5, n - 4000), np.zeros(3000), np.full(1000, 7.0)])
    rng.shuffle(x)
    g = rng.choice(["a", "b", None], n)
    y = np.where(rng.random(n) < 0.1, np.nan, rng.integers(0, 4, n).astype(float))
    pdf = pd.DataFrame({"g": g, "x": x, "y": y})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, x double, y double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    # A small collect limit forces the sketch-and-narrow passes.
    got = exact_quantiles(df, ["x", "y"], probs, ["g"], collect_limit=500)
    for (gv, c), e in got.items():
        sel = pdf[(pdf.g.isna() if gv is None else pdf.g == gv)][c].dropna().to_numpy()
        assert e["n"] == len(sel)
        for p in probs:
            assert e[p] == pytest.approx(np.quantile(sel, p), rel=1e-12, abs=1e-12)


def test_exact_quantiles_single_value_and_empty_column(spark):
    df = spark.createDataFrame([(1.5, None), (1.5, None)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.25, 0.5])
    assert got[("a",)][0.25] == 1.5 and got[("a",)][0.5] == 1.5
    assert ("b",) not in got


def test_rank_by_matches_sql_rank_with_nulls_last(spark):
    rng = np.random.default_rng(3)
    vals = [(int(a) if a >= 0 else None, int(b)) for a, b in zip(rng.integers(-1, 5, 300), rng.integers(0, 3, 300))]
    df = spark.createDataFrame(vals, "a int, b int")

    def key(t):
        return (t[0] is None, -(t[0] or 0), t[1])

    got = [((r.a, r.b), r.r) for r in rank_by(df, [("a", True), ("b", False)], "r").collect()]
    got = sorted(got, key=lambda t: (key(t[0]), t[1]))
    expect = sorted((((a, b), 1 + sum(1 for o in vals if key(o) < key((a, b)))) for a, b in vals),
                    key=lambda t: (key(t[0]), t[1]))
    assert got == expect


def test_cumulative_sums_running_totals(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(1, 501)], "k int, v int")
    got = {r.k: (r.cum_v, r.pos) for r in cumulative_sums(df, [("k", True)], ["v"], "pos").collect()}
    running = 0
    for pos, k in enumerate(range(500, 0, -1), start=1):
        running += k % 3
        assert got[k] == (running, pos)


def test_top_k_total_order(spark):
    df = spark.createDataFrame([(f"w{i}", float(i % 4)) for i in range(20)], "w string, s double")
    got = [(r.rank, r.w) for r in top_k(df, [("s", True), ("w", False)], 3).orderBy("rank").collect()]
    assert got == [(1, "w11"), (2, "w15"), (3, "w19")]
