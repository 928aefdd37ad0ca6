"""Delimited text is read with declared types and nothing guessed or lost (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from cargolens.plans.import_jobs import import_delimited
from cargolens.sources.tables import read_delimited_table, read_plants

STOCK = """Category,Warehouse_ID,Stock_On_Hand,Reorder_Level,Reorder_Flag,Avg_Lead_Time_Days,Stockout_Days,Carrying_Cost_Per_Unit,Note
" a, ""b"" \\",P1,1,2,0,3,4,0.1,x
"two
lines",,,,,,,1e-7,
"",P\\,5,x,0,0,0,12345678.900000001,
"""
PLANTS = """Warehouse_ID,Warehouse_Capacity_Units,Current_Inventory_Units,Inventory_Turnover_Ratio,Order_Fulfilment_Rate,\
Avg_Pick_Pack_Time_Min,Warehouse_Utilization_%,Labour_Hours_Per_Day,Operational_Cost_Per_Day
P1,10,5,1.5,,7,85.5,8,99.5
"""
SHIPMENTS = """Shipment_ID,Warehouse_ID,Destination_Region,Carrier_Name,Delivery_Mode,Shipment_Status,Weight,Shipment_Cost,Dispatch_Date,\
Delivery_Date,Delivery_Time_Days,Delivery_Accuracy_Flag,Damage_Flag
S1,P1, Süd ,C1,Air,0,1.5,2.5,2024-02-29,someday,3,1,0
"""


@pytest.fixture()
def delivered(tmp_path):
    for name, text in (("stock_levels", STOCK), ("plants", PLANTS), ("shipments", SHIPMENTS)):
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    return str(tmp_path)


def test_text_and_numbers_arrive_exactly(spark, delivered):
    rows = [tuple(r) for r in read_delimited_table(spark, f"{delivered}/stock_levels.csv", "stock_levels")
            .select("Category", "Warehouse_ID", "Stock_On_Hand", "Reorder_Level", "Carrying_Cost_Per_Unit").collect()]
    assert rows == [(' a, "b" \\', "P1", 1, 2, 0.1), ("two\nlines", None, None, None, 1e-7),
                    ("", "P\\", 5, None, 12345678.900000001)]


def test_imported_tables_feed_the_jobs(spark, delivered):
    import_delimited(spark, delivered, f"{delivered}/tables")
    plant = read_plants(spark, f"{delivered}/tables").first()
    assert (plant.Warehouse_Utilization_Pct, plant.Order_Fulfilment_Rate) == (85.5, None)
    row = spark.read.parquet(f"{delivered}/tables/shipments.parquet").first()
    assert (row.Destination_Region, row.Dispatch_Date, row.Delivery_Date, row.Damage_Flag) == (" Süd ", dt.date(2024, 2, 29), None, 0)


def test_a_missing_column_is_an_error(spark, delivered, tmp_path):
    (tmp_path / "short.csv").write_text("Warehouse_ID\nP1\n")
    with pytest.raises(ValueError, match="Category"):
        read_delimited_table(spark, str(tmp_path / "short.csv"), "stock_levels")
