"""Profiles, box statistics and model reports recomputed with pandas and numpy from the clean tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from cargolens.operators.profiling import box_statistics
from cargolens.plans import analysis_jobs, cleaning_jobs, delivery_jobs


@pytest.fixture(scope="module")
def data(test_data_dir):
    return f"{test_data_dir}/odd"


@pytest.fixture(scope="module")
def clean(spark, data):
    names = ("shipments", "stock_levels", "plants")
    return {n: t.toPandas() for n, t in zip(names, cleaning_jobs.clean_tables(spark, data))}


def box(values):
    x = values.dropna().to_numpy(float)
    q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75])
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = x[(x >= low) & (x <= high)]
    return (len(x), x.min(), q1, median, q3, x.max(), x[x >= low].min(), x[x <= high].max(), len(x) - len(inside))


def test_table_profile_of_the_clean_tables(spark, data, clean):
    rows = [r for r in cleaning_jobs.table_profile(spark, data).collect() if r.stage == "clean"]
    assert {(r.table_name, r.column_name): (r.row_count, r.null_count) for r in rows} == {
        (name, c): (len(table), table[c].isna().sum()) for name, table in clean.items() for c in table}


def test_box_stats_after_capping(spark, data, clean):
    rows = [r for r in cleaning_jobs.box_stats(spark, data).collect()]
    assert len(rows) == 22
    for r in rows:
        if r.stage == "after":
            assert tuple(r)[3:] == pytest.approx(box(clean[r.table_name][r.column_name]))


def test_boxes_of_values_before_and_after_capping(spark):
    """Made-up groups; in the one of four values a capped value lies next to the lower quartile."""
    draw = np.random.default_rng(6)
    groups = {"few": [-1000.0, 5.0, 5.0, 5.0], "one": [3.0], "same": [2.0] * 9, "long tail": np.exp(2 * draw.normal(size=300)).tolist()}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("none", None), ("few", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {(r.g, r.capped): tuple(r)[3:] for r in box_statistics(df, ["v"], ["g"], with_capped=True).collect()}
    assert set(got) == {(g, capped) for g in groups for capped in (False, True)}
    for g, values in groups.items():
        low, high = np.percentile(values, [25, 75])
        reach = 1.5 * (high - low)
        assert got[g, False] == pytest.approx(box(pd.Series(values)))
        assert got[g, True] == pytest.approx(box(pd.Series(np.clip(values, low - reach, high + reach))))


def test_grouped_box_stats(spark, data, clean):
    source = {"delivery_days_by_mode": ("shipments", "Delivery_Mode", "Delivery_Time_Days"),
              "stockout_by_category": ("stock_levels", "Category", "Stockout_Days")}
    rows = cleaning_jobs.grouped_box_stats(spark, data).collect()
    expected = 0
    for measure, (table, group, column) in source.items():
        held = {g: v[column] for g, v in clean[table].groupby(group) if v[column].notna().any()}
        expected += len(held)
        for r in rows:
            if r.measure == measure:
                assert tuple(r)[2:] == pytest.approx(box(held[r.group_value]))
    assert len(rows) == expected


def test_approximate_fences_lie_near_the_exact_ones(spark, data):
    exact = {r.column_name: r for r in cleaning_jobs.iqr_bounds(spark, data).collect()}
    found = {r.column_name: r for r in cleaning_jobs.approx_iqr_bounds(spark, data).collect()}
    assert found.keys() == exact.keys()
    for name, r in found.items():
        assert r.q1 == pytest.approx(exact[name].q1, rel=0.05, abs=1) and r.q3 == pytest.approx(exact[name].q3, rel=0.05, abs=1)


def test_carrier_reach_is_within_five_per_cent(spark, data, clean):
    exact = clean["shipments"].groupby("Carrier_Name").agg(n=("Damage_Flag", "size"), w=("Warehouse_ID", "nunique"), s=("Shipment_ID", "nunique"))
    for r in delivery_jobs.approx_carrier_reach(spark, data).collect():
        n, warehouses, ids = exact.loc[r.Carrier_Name]
        assert r.shipments == n and abs(r.approx_warehouses - warehouses) <= 0.05 * warehouses
        assert abs(r.approx_shipment_ids - ids) <= 0.05 * ids


def test_moments_of_population_sample_and_bootstrap_means(spark, data):
    tables = {"Population": analysis_jobs.ml_base(spark, data), "Sample": analysis_jobs.simple_random_sample(spark, data)}
    values = {name: table.toPandas().Shipment_Cost.dropna() for name, table in tables.items()}
    values["Bootstrap means"] = analysis_jobs.bootstrap_means(spark, data).toPandas().sample_mean
    rows = analysis_jobs.population_vs_sample(spark, data).collect() + analysis_jobs.bootstrap_skew(spark, data).collect()
    assert [r.group for r in rows] == ["Population", "Sample", "Population", "Bootstrap means"]
    for r in rows:
        x = values[r.group].to_numpy()
        off = x - x.mean()
        assert (r.n, r.mean, r.std) == (len(x), pytest.approx(x.mean()), pytest.approx(x.std(ddof=1)))
        assert r.skewness == pytest.approx((off ** 3).mean() / x.std() ** 3)
        assert r.kurtosis == pytest.approx((off ** 4).mean() / x.std() ** 4 - 3)


def test_columns_with_most_nulls(spark, data):
    nulls = analysis_jobs.ml_base(spark, data).toPandas().isna()
    most = sorted(nulls.sum().items(), key=lambda item: (-item[1], item[0]))[:10]
    rows = analysis_jobs.null_ranking(spark, data).orderBy("rank").collect()
    assert [(r.column_name, r.null_count) for r in rows] == most
    assert [r.null_share for r in rows] == pytest.approx([n / len(nulls) for _, n in most])


def test_correlations_of_features_with_cost(spark, data):
    base = analysis_jobs.ml_base(spark, data).toPandas()
    rows = {r.feature: r for r in analysis_jobs.cost_feature_correlations(spark, data).collect()}
    assert rows["Weight"].r == pytest.approx(np.corrcoef(base.Weight.fillna(base.Weight.median()), base.Shipment_Cost)[0, 1])
    sea = (base.Delivery_Mode == "Sea").astype(float)
    assert rows["Delivery_Mode_Sea"].r == pytest.approx(np.corrcoef(sea, base.Shipment_Cost)[0, 1])
    best = sorted((r for r in rows.values() if r.r is not None), key=lambda r: (-r.r, r.feature))[:5]
    assert {r.feature for r in rows.values() if r.selected} == {r.feature for r in best}
