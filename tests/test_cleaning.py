"""Cleaning rules on small built tables, including the shipped warehouse golden pair."""

from __future__ import annotations

import datetime as dt

import pytest

from cargolens.operators import cleaning as C
from cargolens.sources.schemas import PLANT_CAPPED, PLANTS, SHIPMENTS

# Raw warehouse master (19 plants) and the values the cleaning must produce.
RAW_PLANTS = [
    ("PLANT15", 246, 149, 2.8190396846538275, None, 22, 60.57, 3, 42.17),
    ("PLANT17", 179, 112, 2.8190396846538275, None, 24, 62.57, 3, 9.61),
    ("PLANT18", 2488, 2041, 2.8190396846538275, None, 24, 82.03, 4, 831.2),
    ("PLANT05", 8631, 6252, 2.8190396846538275, None, 23, 72.44, 12, 610.38),
    ("PLANT02", 3094, 1780, 2.8190396846538275, None, 25, 57.53, 3, 169.99),
    ("PLANT01", 23990, 18714, 2.8190396846538275, None, 23, 78.01, 37, 2122.08),
    ("PLANT06", 1098, 859, 2.8190396846538275, None, 20, 78.23, 3, 95.19),
    ("PLANT10", 2645, 2128, 2.8190396846538275, None, 29, 80.45, 4, 210.07),
    ("PLANT07", 5941, 3228, 2.8190396846538275, None, 25, 54.33, 6, 239.79),
    ("PLANT14", 12308, 10154, 2.8190396846538275, None, 29, 82.5, 20, 1288.2),
    ("PLANT16", 134299, 69792, 0.01, 100.0, 28, 51.97, 139, 26797.44),
    ("PLANT12", 10200, 6921, 5.97, 100.0, 16, 67.85, 13, 1070.17),
    ("PLANT11", 7443, 4578, 2.8190396846538275, None, 29, 61.51, 9, 508.38),
    ("PLANT09", 650, 401, 2.99, 100.0, 18, 61.69, 3, 37.3),
    ("PLANT03", 22186, 15904, 61.92, 98.14, 28, 71.68, 31, 1646.07),
    ("PLANT13", 30142, 16584, 0.52, 100.0, 24, 55.02, 33, 1557.92),
    ("PLANT19", 156, 104, 2.8190396846538275, None, 24, 66.67, 3, 13.31),
    ("PLANT08", 855, 462, 21.87, 82.19, 29, 54.04, 3, 48.31),
    ("PLANT04", 5820, 3920, 2.8190396846538275, 100.0, 17, 67.35, 7, 335.95),
]


def test_warehouse_golden_pair(spark):
    raw = spark.createDataFrame(RAW_PLANTS, PLANTS)
    prepared = C.plants_for_capping(raw)
    fences = C.iqr_fences(prepared, PLANT_CAPPED)
    clean = {r.Warehouse_ID: r for r in C.clean_plants(prepared, fences).collect()}
    assert len(clean) == 19
    assert clean["PLANT15"].Order_Fulfilment_Rate == pytest.approx(97.18999999999998, rel=1e-12)
    assert clean["PLANT03"].Order_Fulfilment_Rate == 98.14
    assert clean["PLANT01"].Labour_Hours_Per_Day == pytest.approx(36.75, rel=1e-12)
    assert clean["PLANT16"].Labour_Hours_Per_Day == pytest.approx(36.75, rel=1e-12)
    assert clean["PLANT16"].Operational_Cost_Per_Day == pytest.approx(2840.3374999999996, rel=1e-12)
    assert clean["PLANT12"].Operational_Cost_Per_Day == 1070.17
    assert [clean[w].Avg_Pick_Pack_Time_Min for w in ("PLANT15", "PLANT12")] == [22.0, 16.0]
    assert clean["PLANT16"].Warehouse_Capacity_Units == 134299


def _ship(sid, mode, cost, dispatch, delivery, days=2, flag=1, dmg=0):
    return (sid, "PLANT1", "North", "CR01", mode, 0, 10.0, cost, dispatch, delivery, days, flag, dmg)


def test_shipment_cleaning_order_of_steps(spark):
    d = dt.date(2024, 1, 10)
    rows = [
        _ship("S1", None, 10.0, d, d + dt.timedelta(days=2)),
        _ship("S1", "Road", 10.0, d, d + dt.timedelta(days=2)),   # equal to S1 once the mode is filled
        _ship("S2", "Air", None, d, None),                        # cost filled with the raw mean, delay null
        _ship("S3", "Air", -5.0, d, d - dt.timedelta(days=1)),    # refund: dropped by the sanity filter
        _ship("S4", "Road", 40.0, d, d + dt.timedelta(days=3)),
        _ship("S5", "Air", 30.0, d, d + dt.timedelta(days=1)),
    ]
    raw = spark.createDataFrame(rows, SHIPMENTS)
    # Tie between Air and Road (2 each): the smallest value wins.
    assert C.most_frequent(raw, "Delivery_Mode") == "Air"
    deduped = C.deduplicated_shipments(raw)
    assert deduped.count() == 6  # S1 with Air fill differs from the Road copy
    kept = C.shipments_for_capping(deduped)
    got = {r.Shipment_ID: r for r in kept.collect()}
    assert "S3" not in got
    assert got["S2"].Shipment_Cost == pytest.approx((10 + 10 - 5 + 40 + 30) / 5)
    assert got["S2"].Delivery_Delay_Days is None
    assert got["S4"].Delivery_Delay_Days == 3.0


def test_capping_keeps_nulls_and_bounds(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,)], "x double")
    fences = C.iqr_fences(df, ["x"])
    assert fences["x"]["q1"] == 2.0 and fences["x"]["q3"] == 4.0
    capped = [r.x for r in C.cap(df, fences).collect()]
    assert sorted(v for v in capped if v is not None) == [1.0, 2.0, 3.0, 4.0, 7.0]
    assert capped.count(None) == 1
