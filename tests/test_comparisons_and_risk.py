"""Cost reliability, restated months and late-delivery risk against plain calculations."""

from __future__ import annotations

import math
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cargolens.functions.stats import normal_upper_tail
from cargolens.operators.comparisons import cost_reliability_test
from cargolens.operators.delivery import monthly_trend
from cargolens.plans import incremental_jobs
from cargolens.plans.analysis_jobs import ml_base
from cargolens.plans.cleaning_jobs import clean_shipments
from cargolens.sources.tables import read_shipment_feed, read_shipments


def upper_tail(z):
    return 0.5 * math.erfc(z / math.sqrt(2))


def test_normal_tail(spark):
    points = spark.range(-80, 81).select((F.col("id") / 10).alias("z"))
    for z, tail in points.select("z", normal_upper_tail(F.col("z"))).collect():
        assert tail == pytest.approx(upper_tail(z), abs=1e-7)


def test_cost_reliability_by_group(spark, test_data_dir):
    clean = clean_shipments(spark, f"{test_data_dir}/odd")
    rows = clean.where("Destination_Region is not null and Delivery_Accuracy_Flag is not null").toPandas()
    expected = {}
    for level, keys in (("region", ["Destination_Region"]), ("route", ["Destination_Region", "Warehouse_ID"])):
        for key, held in rows.groupby(keys):
            median = statistics.median(held.Shipment_Cost)
            on_time = (held.Delivery_Accuracy_Flag == 1).astype(float)
            costly, cheap = on_time[held.Shipment_Cost > median], on_time[held.Shipment_Cost <= median]
            p, z = on_time.mean(), None
            if len(costly) and len(cheap) and 0 < p < 1:
                z = (costly.mean() - cheap.mean()) / math.sqrt(p * (1 - p) * (1 / len(costly) + 1 / len(cheap)))
            expected[(level, *key, *[None] * (2 - len(key)))] = (median, len(costly), len(cheap), z)
    found = {tuple(r)[:3]: r for r in cost_reliability_test(clean).collect()}
    assert found.keys() == expected.keys()
    for key, (median, costly, cheap, z) in expected.items():
        r = found[key]
        assert (r.median_cost, r.costly_shipments, r.cheap_shipments) == (pytest.approx(median), costly, cheap)
        assert r.z == (None if z is None else pytest.approx(z, abs=1e-9))
        assert r.worth_paying == (z is not None and upper_tail(z) < 0.05)


def test_restatement_equals_cleaning_one_combined_table(spark, test_data_dir, tmp_path):
    source, both = f"{test_data_dir}/odd", str(tmp_path / "both")
    for name in ("plants", "stock_levels"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{both}/{name}.parquet")
    (read_shipments(spark, source).unionByName(read_shipment_feed(spark, source).drop("received_at"))
     .write.parquet(f"{both}/shipments.parquet"))
    keys = ["Warehouse_ID", "month_start"]
    before = monthly_trend(clean_shipments(spark, source)).toPandas().set_index(keys)
    after = monthly_trend(clean_shipments(spark, both)).toPandas().set_index(keys)
    counts = pd.concat([before.total_shipments, after.total_shipments], axis=1, keys=["b", "a"]).fillna(0)
    counts = counts[counts.a != counts.b]
    for _ in range(2):  # a second run gives the same rows
        found = incremental_jobs.feed_restatement(spark, source).toPandas().set_index(keys)
        assert found.shipments_before.to_dict() == counts.b.to_dict() and found.shipments_after.to_dict() == counts.a.to_dict()
        assert (found.on_time_rate_after.dropna() - after.on_time_rate).abs().max() < 1e-12
