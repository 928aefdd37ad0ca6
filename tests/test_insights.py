"""Trends, bands, factor shares and relations against plain calculations, on stored and on made-up rows."""

from __future__ import annotations

import math
from itertools import combinations, permutations
from statistics import NormalDist, fmean, median, stdev

import datetime as dt

import numpy as np
import pytest
from cargolens.functions.quantiles import exact_quantiles
from cargolens.operators import patterns, relations, stock_history, trends, warehouse_choices
from cargolens.plans import insight_jobs
from cargolens.plans.incremental_jobs import monthly_stockout_trend
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def odd(test_data_dir):
    return f"{test_data_dir}/odd"


def close(a, b, digits=1e-6):
    return a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-7, abs_tol=digits))


def plain_trend(points):
    """Mann-Kendall and Theil-Sen over (month, value) points."""
    pairs = [(b - a, (b - a) / (n - m)) for (m, a), (n, b) in combinations(sorted(points), 2)]
    s = sum((d > 0) - (d < 0) for d, _ in pairs)
    n, values = len(points), [v for _, v in points]
    v = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in map(values.count, set(values)))) / 18
    z = (s - (s > 0) + (s < 0)) / math.sqrt(v) if v else None
    p = 2 * NormalDist().cdf(-abs(z)) if v else None
    return n, s, z, p, median(x for _, x in pairs) if pairs else None


def test_service_trends(spark, odd):
    points = {}
    for r in monthly_stockout_trend(spark, odd).collect():
        for measure in trends.MEASURES:
            if r[measure] is not None:
                points.setdefault((r.Warehouse_ID, measure), []).append((r.month_start.year * 12 + r.month_start.month, r[measure]))
    found = insight_jobs.service_trends(spark, odd).collect()
    assert {(r.Warehouse_ID, r.measure) for r in found} == set(points) and len(found) == len(points)
    for r in found:
        n, s, z, p, slope = plain_trend(points[r.Warehouse_ID, r.measure])
        assert (r.months, r.s) == (n, s) and close(r.z, z) and close(r.p_value, p) and close(r.slope, slope)
        assert r.trend == ("none" if p is None or p >= 0.05 else "rising" if s > 0 else "falling")


def test_a_reversed_series_turns_its_trend(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 11)]
    rows = [(w, m, float(v), None, 1.0) for w, values in (("up", range(10)), ("down", range(10, 0, -1))) for m, v in zip(months, values)]
    made = spark.createDataFrame(rows, "Warehouse_ID string, month_start date, on_time_rate double, damage_rate double, avg_stockout_days double")
    found = {(r.Warehouse_ID, r.measure): (r.s, r.slope, r.trend) for r in trends.service_trends(made).collect()}
    assert found == {("up", "on_time_rate"): (45, 1.0, "rising"), ("down", "on_time_rate"): (-45, -1.0, "falling"),
                     ("up", "avg_stockout_days"): (0, 0.0, "none"), ("down", "avg_stockout_days"): (0, 0.0, "none")}


def plain_bands(points):
    """Least squared distance over all ways to cut sorted (utilisation, cost) points into at most four bands."""
    points, n = sorted(points), len(points)
    cuts = [i for i in range(1, n) if points[i - 1][0] < points[i][0]]
    for k in (4, 3, 2, 1):
        splits = []
        for chosen in combinations(cuts, k - 1):
            bands = [points[a:b] for a, b in zip([0, *chosen], [*chosen, n])]
            if min(map(len, bands)) * 10 >= n:
                splits.append((sum(sum((c - fmean(x for _, x in band)) ** 2 for _, c in band) for band in bands), bands))
        if splits:
            return min(splits, key=lambda split: split[0])[1]
    return []


@pytest.mark.parametrize("levels", [1, 2, 9, 25])
def test_utilisation_bands(spark, levels):
    draw = np.random.default_rng(levels)
    points = [(float(draw.integers(levels)), float(draw.normal(5000, 40))) for _ in range(30)]
    daily = spark.createDataFrame([(f"W{i}", *p) for i, p in enumerate(points)] + [("idle", 1.0, 9e9), ("W0x", None, 5.0)],
                                  "Warehouse_ID string, Warehouse_Utilization_Pct double, total_daily_logistics_cost double")
    sent = spark.createDataFrame([(f"W{i}", dt.date(2024, 1, 1)) for i in range(30)] + [("idle", None)], "Warehouse_ID string, Dispatch_Date date")
    found = warehouse_choices.utilisation_bands(spark, daily, sent).collect()
    expected = plain_bands(points)
    assert [(r.min_utilisation, r.max_utilisation, r.warehouses) for r in found] == [(b[0][0], b[-1][0], len(b)) for b in expected]
    means = [fmean(c for _, c in b) for b in expected]
    assert all(close(r.avg_cost_per_shipment, m) for r, m in zip(found, means))
    assert [r.best for r in found] == [m == min(means) for m in means]


def test_factor_shares_add_up_when_factors_overlap(spark):
    draw = np.random.default_rng(4)
    a, b = draw.normal(size=(2, 300))
    table = np.column_stack([a, a + b / 3, 2 * a - 1, np.full(300, 0.1), b, 3 * a + b + draw.normal(size=300)])
    made = spark.createDataFrame([tuple(map(float, row)) for row in table] + [(None, 0.0, 0.0, 0.0, 0.0, 9e9)], "a double, b double, c double, d double, e double, y double")

    def r2(columns):
        x = np.column_stack([np.ones(300), table[:, list(columns)]])
        rest = table[:, 5] - x @ np.linalg.lstsq(x, table[:, 5], rcond=1e-9)[0]
        return 1 - rest.var() / table[:, 5].var()

    shares = dict.fromkeys(range(5), 0.0)
    for order in permutations(range(5)):
        for k, factor in enumerate(order):
            shares[factor] += (r2(order[:k + 1]) - r2(order[:k])) / 120
    found = relations.factor_shares(spark, made, dict(zip("abcde", "ABCDE")), "y").collect()
    for i, r in enumerate(found):
        assert r.factor == "ABCDE"[i] and close(r.share, shares[i]) and close(r.alone_r2, r2([i])) and close(r.r2, r2(range(5)))
    constant = relations.factor_shares(spark, made.withColumn("y", F.lit(0.1)), {"a": "A", "b": "B"}, "y").collect()
    assert [tuple(r) for r in constant] == [("A", None, None, None), ("B", None, None, None)]


def test_cost_factor_shares(spark, odd):
    found = insight_jobs.cost_factor_shares(spark, odd).collect()
    assert len(found) == 5 and close(sum(r.share for r in found), found[0].r2) and min(r.share for r in found) > -1e-9


def plain_ranks(values):
    return [sum(w < v for w in values) + (values.count(v) + 1) / 2 for v in values]


def test_warehouse_rank_correlations(spark, odd):
    found = insight_jobs.warehouse_rank_correlations(spark, odd).collect()
    assert len(found) == 11 and all(r.rho is None or -1 <= r.rho <= 1 for r in found)


def test_normality(spark):
    draw = np.random.default_rng(3)
    columns = {"bell": draw.normal(50, 4, 400).round(1), "skewed": draw.exponential(size=400), "same": np.full(400, 0.1)}
    made = spark.createDataFrame([tuple(map(float, row)) for row in zip(*columns.values())], ", ".join(f"{c} double" for c in columns)).repartition(13)
    few = made.limit(4).select(F.col("bell").alias("few"))
    found = {r.column_name: r for r in relations.normality_check(spark, [("t", made, list(columns)), ("u", few, ["few"])]).collect()}
    for name in ("bell", "skewed"):
        values = sorted(map(float, columns[name]))
        fit = NormalDist(fmean(values), stdev(values))
        gaps = [abs(fit.cdf(v) - sum(cut(w, v) for w in values) / 400) for v in set(values) for cut in (float.__le__, float.__lt__)]
        assert close(found[name].distance, max(gaps)) and close(found[name].score, max(gaps) * (20 - 0.01 + 0.85 / 20), 1e-4)
    assert (found["bell"].normal, found["skewed"].normal) == (True, False)
    assert all(tuple(found[name])[3:] == (None, None, None) for name in ("same", "few"))


def test_normality_of_a_data_folder(spark, odd):
    assert insight_jobs.normality_check(spark, odd).count() == 6


def test_patterns_with_fewer_shipments_only_add_rows(spark, odd):
    some, more = ({tuple(r) for r in insight_jobs.bad_delivery_patterns(spark, odd, n).collect()} for n in (60, 30))
    assert some < more


def test_no_rows(spark):
    empty = lambda columns: spark.createDataFrame([], columns)
    changes = empty("change_id long, record_id long, change_type string, Warehouse_ID string, Category string, Stock_On_Hand int, "
                    "Reorder_Level int, Stockout_Days int, changed_at timestamp")
    sent = empty("Warehouse_ID string, Destination_Region string, Carrier_Name string, Delivery_Mode string, Dispatch_Date date, "
                 "Delivery_Accuracy_Flag int, Damage_Flag int, Shipment_Status int")
    plants = empty("Warehouse_ID string, Warehouse_Utilization_Pct double, Warehouse_Capacity_Units int, Current_Inventory_Units int")
    assert stock_history.stockout_at_dispatch(sent, changes).count() == 0
    assert stock_history.time_below_reorder(changes).count() == 0
    assert patterns.bad_delivery_patterns(sent).count() == 0
    assert warehouse_choices.volume_moves(plants).count() == 0


def test_quantiles_leave_the_values_in_place(spark, monkeypatch):
    """Only the brackets are broadcast; the values are neither broadcast nor shuffled before they are summed."""
    from cargolens.functions import quantiles

    plans, join = [], quantiles._join

    def watched(values, *rest):
        plans.append(join(values, *rest))
        return plans[-1]

    monkeypatch.setattr(quantiles, "_join", watched)
    exact_quantiles(spark.range(5000).withColumn("v", F.sqrt("id")), ["id", "v"], [0.5], collect_limit=100)
    assert plans
    for plan in plans:
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in text and "BuildRight" in text and "hashpartitioning" not in text
