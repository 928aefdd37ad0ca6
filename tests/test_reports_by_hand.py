"""Reports over a few made-up rows, with the expected answers written out."""

from __future__ import annotations

import datetime as dt

import pytest

from cargolens.operators import costs, incremental, inventory, statistics, warehouse

D1, D2 = dt.date(2024, 1, 5), dt.date(2024, 1, 6)


@pytest.fixture(scope="module")
def plants(spark):
    return spark.createDataFrame(
        [("A", 90.0, 100, 40, 8.0, 99.0, 1000.0), ("B", 80.0, 200, 50, 2.0, 90.0, 500.0), ("C", 95.0, 300, 60, 9.0, 80.0, None)],
        "Warehouse_ID string, Warehouse_Utilization_Pct double, Warehouse_Capacity_Units int, Current_Inventory_Units int, "
        "Inventory_Turnover_Ratio double, Order_Fulfilment_Rate double, Operational_Cost_Per_Day double")


@pytest.fixture(scope="module")
def stock(spark):
    return spark.createDataFrame(
        [("A", "x", 10.0, 2.0, 4.0), ("A", "x", 30.0, 4.0, None), ("A", "y", 5.0, None, 1.0), ("B", "x", 1.0, 1.0, 0.0), (None, "x", 9.0, 9.0, 9.0)],
        "Warehouse_ID string, Category string, Stock_On_Hand double, Carrying_Cost_Per_Unit double, Stockout_Days double")


@pytest.fixture(scope="module")
def shipments(spark):
    return spark.createDataFrame(
        [("A", "n", D1, 10.0, 2.0, 0, 1), ("A", "n", D1, 20.0, 0.0, 1, 1), ("A", "s", D2, None, 5.0, 0, 0), ("C", "n", D1, 7.0, 7.0, None, None)],
        "Warehouse_ID string, Destination_Region string, Dispatch_Date date, Shipment_Cost double, Weight double, "
        "Shipment_Status int, Delivery_Accuracy_Flag int")


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_busy_warehouses_on_a_day(plants, shipments):
    assert found(warehouse.high_util_daily_shipments(plants, shipments, "2024-01-05")) == [("A", 90.0, 100, 40, 2), ("C", 95.0, 300, 60, 1)]


def test_problem_shipments_count_once_per_inventory_record(shipments, stock):
    assert found(warehouse.stockout_vs_problems(shipments, stock)) == [("A", D1, 6, 3, 4.0), ("A", D2, 3, 3, 4.0), ("C", D1, 1, 0, None)]


def test_best_profile(plants, stock):
    assert found(warehouse.best_profile(plants, stock)) == [("A", 8.0, 99.0, 5.0)]


def test_daily_logistics_cost(plants, stock, shipments):
    assert found(costs.daily_logistics_cost(plants, stock, shipments)) == [
        ("A", D1, 1000.0, 140.0, 30.0, 1170.0), ("A", D2, 1000.0, 140.0, 0.0, 1140.0),
        ("B", None, 500.0, 1.0, 0.0, 501.0), ("C", D1, None, 0.0, 7.0, None)]


def test_carry_plus_transport(stock, shipments):
    assert found(costs.carry_plus_transport(stock, shipments)) == [
        ("A", "x", "n", 140.0, 5.0, 145.0), ("A", "x", "s", 140.0, None, None), ("A", "y", "n", None, 5.0, None), ("A", "y", "s", None, None, None)]


def test_slow_movers_count_record_and_shipment_pairs(stock, shipments):
    assert found(inventory.slow_movers(stock, shipments, threshold=6)) == [
        ("A", "y", 5.0, None, 3), ("B", "x", 1.0, 1.0, 0), (None, "x", 9.0, 9.0, 0)]


def test_high_cost_low_volume(spark, shipments):
    stock = spark.createDataFrame([("A", "x", 1.0, 1.0), ("A", "x", 1.0, 1.0), ("B", "y", 90.0, 1.0)],
                                  "Warehouse_ID string, Category string, Stock_On_Hand double, Carrying_Cost_Per_Unit double")
    assert found(inventory.high_cost_low_volume(stock, shipments)) == [("B", "y", 90.0, 0)]


def test_moments_of_a_table(spark):
    table = spark.createDataFrame([(1.0, 1.0), (2.0, None), (6.0, None)], "a double, b double")
    rows = {r.column_name: r for r in statistics.column_moments(spark, [("t", table, ["a", "b"])]).collect()}
    assert (rows["a"].n, rows["a"].mean, rows["a"].median) == (3, 3.0, 2.0)
    assert rows["a"].std == pytest.approx(7 ** 0.5)
    assert rows["a"].skewness == pytest.approx(6 / (14 / 3) ** 1.5)
    assert (rows["b"].n, rows["b"].median, rows["b"].std) == (1, 1.0, None)


def test_monthly_stockout_trend(spark):
    def at(month, day):
        return dt.datetime(2024, month, day)

    changes = spark.createDataFrame(
        [(1, 10, "insert", "A", 4, at(1, 3)), (1, 10, "insert", "A", 4, at(1, 3)), (2, 10, "update", "A", 6, at(3, 1)),
         (3, 11, "insert", "A", None, at(2, 2)), (4, 11, "update", "B", 2, at(3, 9)), (5, 12, "update", "A", 99, at(1, 1)),
         (6, 12, "insert", "A", 1, at(4, 1)), (7, 13, "insert", None, 5, at(1, 1))],
        "change_id long, record_id long, change_type string, Warehouse_ID string, Stockout_Days int, changed_at timestamp")
    service = spark.createDataFrame([("A", dt.date(2024, 5, 1), 0.5, 0.0, 4), ("C", dt.date(2024, 1, 1), 1.0, 0.0, 1)],
                                    "Warehouse_ID string, month_start date, on_time_rate double, damage_rate double, total_shipments long")
    got = {(r[0], r[1].month): tuple(r)[2:] for r in incremental.monthly_stockout_trend(changes, service).collect()}
    assert got == {("A", 1): (1, 4.0, 0, None, None), ("A", 2): (2, 4.0, 0, None, None), ("A", 3): (1, 6.0, 0, None, None),
                   ("A", 4): (2, 3.5, 0, None, None), ("A", 5): (2, 3.5, 4, 0.5, 0.0), ("B", 3): (1, 2.0, 0, None, None),
                   ("C", 1): (0, None, 1, 1.0, 0.0)}


def test_daily_cost_keeps_tiny_amounts_of_many_shipments(spark, plants, stock):
    many = spark.range(50_000).selectExpr("'B' as Warehouse_ID", "date'2024-01-05' as Dispatch_Date", "0.0000004D as Shipment_Cost")
    got = {r.Warehouse_ID: r.total_logistics_cost for r in costs.daily_cost_for_days(plants, stock, many, [D1]).collect()}
    assert float(got["B"]) == 501.02
