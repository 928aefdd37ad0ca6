"""Streams survive a stop and a restart; the daily cost upsert is idempotent."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cargolens.operators import costs as K
from cargolens.plans.incremental_jobs import upsert_daily_cost


def _land(table: pa.Table, folder: str, parts, first: int = 0):
    """Write consecutive row slices of ``table`` as separate files (one arrival each)."""
    os.makedirs(folder, exist_ok=True)
    for i, (a, b) in enumerate(parts, start=first):
        pq.write_table(table.slice(a, b - a), f"{folder}/part-{i:03d}.parquet")


@pytest.fixture()
def feed_table(test_data_dir):
    return pq.read_table(f"{test_data_dir}/odd/shipment_feed.parquet")


@pytest.fixture()
def feed(feed_table):
    return feed_table.to_pandas()


@pytest.fixture()
def changes_table(test_data_dir):
    return pq.read_table(f"{test_data_dir}/odd/stock_changes.parquet")


@pytest.fixture()
def changes(changes_table):
    return changes_table.to_pandas()


def _qualifies(df):
    late = df.Delivery_Accuracy_Flag.notna() & (df.Delivery_Accuracy_Flag != 1)
    return late | (df.Damage_Flag == 1)


def test_daily_cost_upsert_replaces_only_requested_days(spark):
    plants = spark.createDataFrame([("W1", 100.0), ("W2", 50.0)], "Warehouse_ID string, Operational_Cost_Per_Day double")
    stock = spark.createDataFrame([("W1", 2.0, 0.5)], "Warehouse_ID string, Stock_On_Hand double, "
                                                      "Carrying_Cost_Per_Unit double")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    ships = spark.createDataFrame([("W1", d1, 10.005), ("W1", d2, 3.0), (None, d1, 7.0)],
                                  "Warehouse_ID string, Dispatch_Date date, Shipment_Cost double")
    path = tempfile.mkdtemp(prefix="cargolens-upsert-") + "/daily_cost"
    upsert_daily_cost(spark, K.daily_cost_for_days(plants, stock, ships, [d1, d2]), path)
    changed = ships.withColumn("Shipment_Cost", F.col("Shipment_Cost") * 2)
    once = sorted(map(tuple, upsert_daily_cost(spark, K.daily_cost_for_days(plants, stock, changed, [d2]),
                                               path).collect()))
    twice = upsert_daily_cost(spark, K.daily_cost_for_days(plants, stock, changed, [d2]), path)
    got = {(r.Warehouse_ID, r.cost_date): float(r.total_logistics_cost) for r in twice.collect()}
    assert got == {("W1", d1): 111.01, ("W2", d1): 50.0, ("W1", d2): 107.0, ("W2", d2): 50.0}
    assert once == sorted(map(tuple, twice.collect()))
