"""Steps that must stay cheap when tables grow."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cargolens.functions import quantiles, repeats
from cargolens.operators import  relations
from cargolens.operators.statistics import gaussian_density, ml_base
from cargolens.plans import cleaning_jobs, delivery_jobs
from cargolens.plans.workspace import workspace


def test_repeated_rows_are_counted_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ROWS_PER_PART", 500)
    monkeypatch.setattr(repeats, "LOOK_AT", 2)
    one = spark.range(1500).select(F.when(F.col("id") % 3 > 0, F.col("id") % 1000).alias("a"), F.lit("x").alias("b"))
    often = spark.range(2000).select(F.lit(None).cast("long").alias("a"), F.lit("often").alias("b"))
    rows = one.unionAll(often)
    counted = repeats.counted_rows(rows)
    assert {(r.a, r.b): r["count"] for r in counted.collect()} == Counter(tuple(r) for r in rows.collect())


def test_reports_write_no_text_copy_of_the_clean_tables(spark, test_data_dir, tmp_path):
    for name in ("plants", "shipments", "stock_levels"):
        spark.read.parquet(f"{test_data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    delivery_jobs.mode_delivery_time(spark, str(tmp_path)).collect()
    assert not workspace(spark, str(tmp_path)).exists("clean_shipments_csv")
    rows = cleaning_jobs.deliver_shipments(spark, str(tmp_path)).count()
    text = workspace(spark, str(tmp_path)).path("clean_shipments_csv")
    assert spark.read.option("header", True).csv(text).count() == rows > 0


def test_shipments_stay_in_place_when_they_meet_their_warehouse(spark, test_data_dir):
    tables = [t(spark, f"{test_data_dir}/sf0.001") for t in
              (cleaning_jobs.clean_shipments, cleaning_jobs.clean_plants, cleaning_jobs.clean_stock_levels)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ml_base(*tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_whole_columns_are_searched_side_by_side(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SAMPLE", 1000)
    monkeypatch.setattr(quantiles, "long_values", None)
    rng = np.random.default_rng(5)
    table = pd.DataFrame({"smooth": rng.normal(size=30_000), "few": rng.integers(0, 3, 30_000) * 1.0,
                          "half": np.where(rng.random(30_000) < 0.5, 7.0, rng.random(30_000) * 20)})
    found = quantiles.exact_quantiles(spark.createDataFrame(table), list(table), [0.0, 0.25, 0.5, 0.999])
    for c in table:
        assert [found[(c,)][p] for p in (0.0, 0.25, 0.5, 0.999)] == pytest.approx(table[c].quantile([0.0, 0.25, 0.5, 0.999]).tolist())


def test_factor_shares_need_no_aggregate_per_pair_of_columns(spark, monkeypatch):
    monkeypatch.setattr(relations, "pearson", None)
    x = np.random.default_rng(4).normal(1000, 1, (500, 3))
    y = x @ [1.0, 2.0, 0.5] + np.random.default_rng(5).normal(0, 1, 500)
    found = relations.factor_shares(spark, spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y})),
                                    {"a": "A", "b": "B", "c": "C"}, "y").collect()
    rest = y - np.c_[np.ones(500), x] @ np.linalg.lstsq(np.c_[np.ones(500), x], y, rcond=None)[0]
    assert [r.r2 for r in found] == pytest.approx([1 - rest.var() / y.var()] * 3)
    assert [r.alone_r2 for r in found] == pytest.approx([np.corrcoef(c, y)[0, 1] ** 2 for c in x.T])


def test_density_counts_every_copy_of_a_value(spark):
    values = np.repeat([1.0, 2.0, 4.0], [600_000, 1, 2])
    found = gaussian_density(spark.range(len(values)).select(
        F.when(F.col("id") < 600_000, 1.0).when(F.col("id") == 600_000, 2.0).otherwise(4.0).alias("x")).coalesce(1), "x", "all").toPandas()
    h = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(1 - 3 * h, 4 + 3 * h, 200)
    expected = sum(n * np.exp(-0.5 * ((grid - v) / h) ** 2) for v, n in ((1, 600_000), (2, 1), (4, 2))) / (len(values) * h * np.sqrt(2 * np.pi))
    assert found.sort_values("point")["density"].to_numpy() == pytest.approx(expected)
