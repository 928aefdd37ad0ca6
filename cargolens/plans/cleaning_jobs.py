"""Cleaning jobs and profiles, runnable on a data folder.

``clean_shipments``, ``clean_stock_levels`` and ``clean_plants`` write the clean
tables (Parquet) into the workspace and return them; every report job starts from these tables.
The ``deliver_`` jobs also write a delimited-text copy with a header, for spreadsheet and BI users.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import cleaning as C
from cargolens.functions.quantiles import long_values
from cargolens.operators import profiling as P
from cargolens.plans.workspace import workspace
from cargolens.sources.schemas import PLANT_CAPPED, SHIPMENT_CAPPED, SHIPMENTS, STOCK_CAPPED
from cargolens.sources.tables import read_plants, read_shipments, read_stock_levels
from cargolens.streaming.sinks import read_batches


def appended_shipments(spark: SparkSession, data_dir: str) -> str:
    """Folder of the rows that the feed has appended to the shipments table so far."""
    return workspace(spark, data_dir).stream("shipment_store", "shipment_feed") + "/table"


def _shipment_space(spark: SparkSession, data_dir: str, with_appended: bool):
    return workspace(spark, data_dir, [appended_shipments(spark, data_dir)] if with_appended else [])


def raw_shipments(spark: SparkSession, data_dir: str, with_appended: bool = False) -> DataFrame:
    """The delivered shipments table, with the rows appended from the feed if asked."""
    delivered = read_shipments(spark, data_dir)
    if not with_appended:
        return delivered
    return delivered.unionByName(read_batches(spark, appended_shipments(spark, data_dir), SHIPMENTS))


def deduplicated_shipments(spark: SparkSession, data_dir: str, with_appended: bool = False) -> DataFrame:
    """Shipments after imputation, de-duplication and delay derivation (materialised)."""
    return _shipment_space(spark, data_dir, with_appended).table(
        "shipments_deduplicated", lambda: C.deduplicated_shipments(raw_shipments(spark, data_dir, with_appended)))


def shipments_before_capping(spark: SparkSession, data_dir: str, with_appended: bool = False) -> DataFrame:
    return C.shipments_for_capping(deduplicated_shipments(spark, data_dir, with_appended))


def stock_before_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.stock_for_capping(read_stock_levels(spark, data_dir))


def plants_before_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = workspace(spark, data_dir)
    fill = ws.value("plant_fulfilment_fill",
                    lambda: C.column_mean(read_plants(spark, data_dir), "Order_Fulfilment_Rate"))
    raw = read_plants(spark, data_dir)
    return raw.withColumn("Order_Fulfilment_Rate",
                          F.coalesce(F.col("Order_Fulfilment_Rate"), F.lit(fill).cast("double")))


def shipment_fences(spark: SparkSession, data_dir: str, with_appended: bool = False) -> dict:
    return _shipment_space(spark, data_dir, with_appended).value(
        "shipment_fences",
        lambda: C.iqr_fences(shipments_before_capping(spark, data_dir, with_appended), SHIPMENT_CAPPED))


def stock_fences(spark: SparkSession, data_dir: str) -> dict:
    return workspace(spark, data_dir).value(
        "stock_fences", lambda: C.iqr_fences(stock_before_capping(spark, data_dir), STOCK_CAPPED))


def plant_fences(spark: SparkSession, data_dir: str) -> dict:
    return workspace(spark, data_dir).value(
        "plant_fences", lambda: C.iqr_fences(plants_before_capping(spark, data_dir), PLANT_CAPPED))


def clean_shipments(spark: SparkSession, data_dir: str, with_appended: bool = False) -> DataFrame:
    """Clean shipments table: imputed, de-duplicated, delay derived, costs >= 0, capped.

    With ``with_appended`` it also covers the rows that ``shipment_feed_append`` has added.
    """
    return _shipment_space(spark, data_dir, with_appended).table("clean_shipments", lambda: C.clean_shipments(
        shipments_before_capping(spark, data_dir, with_appended),
        shipment_fences(spark, data_dir, with_appended)))


def clean_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean inventory records: non-negative stock, four columns capped."""
    ws = workspace(spark, data_dir)
    return ws.table("clean_stock_levels", lambda: C.clean_stock_levels(
        stock_before_capping(spark, data_dir), stock_fences(spark, data_dir)))


def clean_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean warehouse master: mean-filled fulfilment, three columns capped."""
    ws = workspace(spark, data_dir)
    return ws.table("clean_plants", lambda: C.clean_plants(
        plants_before_capping(spark, data_dir), plant_fences(spark, data_dir)))


def deliver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean shipments, also written as delimited text."""
    return workspace(spark, data_dir).text_copy("clean_shipments", clean_shipments(spark, data_dir))


def deliver_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean inventory records, also written as delimited text."""
    return workspace(spark, data_dir).text_copy("clean_stock_levels", clean_stock_levels(spark, data_dir))


def deliver_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean warehouse master, also written as delimited text."""
    return workspace(spark, data_dir).text_copy("clean_plants", clean_plants(spark, data_dir))


def clean_tables(spark: SparkSession, data_dir: str):
    """(clean shipments, clean stock levels, clean plants)."""
    return (clean_shipments(spark, data_dir), clean_stock_levels(spark, data_dir),
            clean_plants(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and null count of every column, raw and clean, for the three tables."""
    parts = [
        P.null_profile(read_shipments(spark, data_dir), "shipments", "raw"),
        P.null_profile(read_stock_levels(spark, data_dir), "stock_levels", "raw"),
        P.null_profile(read_plants(spark, data_dir), "plants", "raw"),
        P.null_profile(clean_shipments(spark, data_dir), "shipments", "clean"),
        P.null_profile(clean_stock_levels(spark, data_dir), "stock_levels", "clean"),
        P.null_profile(clean_plants(spark, data_dir), "plants", "clean"),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully repeated rows in each raw table (text compared exactly)."""
    return reduce(DataFrame.unionByName, [
        P.duplicate_profile(read_shipments(spark, data_dir), "shipments"),
        P.duplicate_profile(read_stock_levels(spark, data_dir), "stock_levels"),
        P.duplicate_profile(read_plants(spark, data_dir), "plants"),
    ])


def flag_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values found in each 0/1 flag column, with counts and a domain check."""
    ships = read_shipments(spark, data_dir)
    stock = read_stock_levels(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        P.flag_values(ships, "shipments", "Delivery_Accuracy_Flag"),
        P.flag_values(ships, "shipments", "Damage_Flag"),
        P.flag_values(stock, "stock_levels", "Reorder_Flag"),
    ])


def delay_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the derived delay after de-duplication, before filtering and capping."""
    return P.describe_column(deduplicated_shipments(spark, data_dir), "Delivery_Delay_Days")


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interquartile fences of every capped column."""
    return reduce(DataFrame.unionByName, [
        P.fences_frame(spark, "shipments", shipment_fences(spark, data_dir)),
        P.fences_frame(spark, "stock_levels", stock_fences(spark, data_dir)),
        P.fences_frame(spark, "plants", plant_fences(spark, data_dir)),
    ])


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences from one-pass approximate quartiles, for very large tables."""
    return reduce(DataFrame.unionByName, [
        P.fences_frame(spark, "shipments",
                       C.approx_iqr_fences(shipments_before_capping(spark, data_dir), SHIPMENT_CAPPED)),
        P.fences_frame(spark, "stock_levels",
                       C.approx_iqr_fences(stock_before_capping(spark, data_dir), STOCK_CAPPED)),
        P.fences_frame(spark, "plants",
                       C.approx_iqr_fences(plants_before_capping(spark, data_dir), PLANT_CAPPED)),
    ])


def _table_values(df, table_name, columns):
    return long_values(df, columns).select(F.lit(table_name).alias("table_name"), F.col("column_name").alias("__column"), "x")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot data of each capped column before and after capping.

    The columns of the three tables are stacked, so a single grouped exact-quantile
    run over the uncapped values serves all of them and both stages.
    """
    values = reduce(DataFrame.unionByName, [
        _table_values(shipments_before_capping(spark, data_dir), "shipments", SHIPMENT_CAPPED),
        _table_values(stock_before_capping(spark, data_dir), "stock_levels", STOCK_CAPPED),
        _table_values(plants_before_capping(spark, data_dir), "plants", PLANT_CAPPED),
    ])
    box = P.box_statistics(values, ["x"], ["table_name", "__column"], with_capped=True)
    return box.select("table_name", F.col("__column").alias("column_name"),
                      F.when(F.col("capped"), "after").otherwise("before").alias("stage"),
                      "n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "outlier_count")


def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of delivery days per mode and of stockout days per category."""
    cs = clean_shipments(spark, data_dir).where(F.col("Delivery_Mode").isNotNull())
    ci = clean_stock_levels(spark, data_dir).where(F.col("Category").isNotNull())
    cols = ["n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "outlier_count"]
    by_mode = P.box_statistics(cs, ["Delivery_Time_Days"], ["Delivery_Mode"]).select(
        F.lit("delivery_days_by_mode").alias("measure"), F.col("Delivery_Mode").alias("group_value"), *cols)
    by_cat = P.box_statistics(ci, ["Stockout_Days"], ["Category"]).select(
        F.lit("stockout_by_category").alias("measure"), F.col("Category").alias("group_value"), *cols)
    return by_mode.unionByName(by_cat)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the clean tables, over the raw tables
# registered as views named plants, shipments and stock_levels. Report SQL in
# the other job modules is written as a SELECT over these CTEs.


def _cap_sql(column: str, fence_table: str) -> str:
    lo, hi = f"{fence_table}.lo_{column}", f"{fence_table}.hi_{column}"
    x = f"CAST({column} AS DOUBLE)"
    return f"CASE WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END AS {column}"


def _fence_sql(columns, source: str) -> str:
    parts = []
    for c in columns:
        q1 = f"quantile_cont(CAST({c} AS DOUBLE), 0.25)"
        q3 = f"quantile_cont(CAST({c} AS DOUBLE), 0.75)"
        parts.append(f"{q1} - 1.5 * ({q3} - {q1}) AS lo_{c}, {q3} + 1.5 * ({q3} - {q1}) AS hi_{c}")
    return f"SELECT {', '.join(parts)} FROM {source}"


CLEAN_TABLES_SQL = f"""
WITH fill AS (
  SELECT (SELECT Delivery_Mode FROM shipments WHERE Delivery_Mode IS NOT NULL
          GROUP BY Delivery_Mode ORDER BY count(*) DESC, Delivery_Mode LIMIT 1) AS mode_fill,
         (SELECT avg(Shipment_Cost) FROM shipments) AS cost_fill
),
deduplicated_shipments AS (
  SELECT DISTINCT s.Shipment_ID, s.Warehouse_ID, s.Destination_Region, s.Carrier_Name,
         coalesce(s.Delivery_Mode, f.mode_fill) AS Delivery_Mode, s.Shipment_Status, s.Weight,
         coalesce(s.Shipment_Cost, f.cost_fill) AS Shipment_Cost, s.Dispatch_Date, s.Delivery_Date,
         s.Delivery_Time_Days, s.Delivery_Accuracy_Flag, s.Damage_Flag
  FROM shipments s, fill f
),
prepared_shipments AS (
  SELECT *, CAST(date_diff('day', Dispatch_Date, Delivery_Date) AS DOUBLE) AS Delivery_Delay_Days
  FROM deduplicated_shipments
),
kept_shipments AS (SELECT * FROM prepared_shipments WHERE Shipment_Cost >= 0),
shipment_fence AS ({_fence_sql(SHIPMENT_CAPPED, 'kept_shipments')}),
clean_shipments AS (
  SELECT Shipment_ID, Warehouse_ID, Destination_Region, Carrier_Name, Delivery_Mode, Shipment_Status,
         {_cap_sql('Weight', 'shipment_fence')}, {_cap_sql('Shipment_Cost', 'shipment_fence')},
         Dispatch_Date, Delivery_Date, {_cap_sql('Delivery_Time_Days', 'shipment_fence')},
         Delivery_Accuracy_Flag, Damage_Flag, {_cap_sql('Delivery_Delay_Days', 'shipment_fence')}
  FROM kept_shipments, shipment_fence
),
kept_stock AS (SELECT * FROM stock_levels WHERE Stock_On_Hand >= 0),
stock_fence AS ({_fence_sql(STOCK_CAPPED, 'kept_stock')}),
clean_stock_levels AS (
  SELECT Warehouse_ID, Category, {_cap_sql('Stock_On_Hand', 'stock_fence')}, Reorder_Level, Reorder_Flag,
         {_cap_sql('Avg_Lead_Time_Days', 'stock_fence')}, {_cap_sql('Stockout_Days', 'stock_fence')},
         {_cap_sql('Carrying_Cost_Per_Unit', 'stock_fence')}
  FROM kept_stock, stock_fence
),
filled_plants AS (
  SELECT * REPLACE (coalesce(Order_Fulfilment_Rate,
                             (SELECT avg(Order_Fulfilment_Rate) FROM plants)) AS Order_Fulfilment_Rate)
  FROM plants
),
plant_fence AS ({_fence_sql(PLANT_CAPPED, 'filled_plants')}),
clean_plants AS (
  SELECT Warehouse_ID, Warehouse_Capacity_Units, Current_Inventory_Units, Inventory_Turnover_Ratio,
         Order_Fulfilment_Rate, {_cap_sql('Avg_Pick_Pack_Time_Min', 'plant_fence')},
         Warehouse_Utilization_Pct, {_cap_sql('Labour_Hours_Per_Day', 'plant_fence')},
         {_cap_sql('Operational_Cost_Per_Day', 'plant_fence')}
  FROM filled_plants, plant_fence
)
"""

CLEAN_SHIPMENTS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_shipments"
CLEAN_STOCK_LEVELS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_stock_levels"
CLEAN_PLANTS_SQL = CLEAN_TABLES_SQL + "SELECT * FROM clean_plants"

DUPLICATE_COUNTS_SQL = """
SELECT 'shipments' AS table_name, count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)) AS duplicate_rows
FROM shipments
UNION ALL
SELECT 'stock_levels', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels))
FROM stock_levels
UNION ALL
SELECT 'plants', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM plants)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plants))
FROM plants
"""

FLAG_DOMAIN_CHECK_SQL = """
SELECT 'shipments' AS table_name, 'Delivery_Accuracy_Flag' AS column_name,
       Delivery_Accuracy_Flag AS flag_value, count(*) AS row_count,
       coalesce(Delivery_Accuracy_Flag IN (0, 1), false) AS in_domain
FROM shipments GROUP BY Delivery_Accuracy_Flag
UNION ALL
SELECT 'shipments', 'Damage_Flag', Damage_Flag, count(*), coalesce(Damage_Flag IN (0, 1), false)
FROM shipments GROUP BY Damage_Flag
UNION ALL
SELECT 'stock_levels', 'Reorder_Flag', Reorder_Flag, count(*), coalesce(Reorder_Flag IN (0, 1), false)
FROM stock_levels GROUP BY Reorder_Flag
"""

DELAY_DESCRIBE_SQL = CLEAN_TABLES_SQL + """
SELECT count(Delivery_Delay_Days) AS count, avg(Delivery_Delay_Days) AS mean,
       stddev_samp(Delivery_Delay_Days) AS std, min(Delivery_Delay_Days) AS min,
       quantile_cont(Delivery_Delay_Days, 0.25) AS q25, quantile_cont(Delivery_Delay_Days, 0.5) AS q50,
       quantile_cont(Delivery_Delay_Days, 0.75) AS q75, max(Delivery_Delay_Days) AS max
FROM prepared_shipments
"""


def _iqr_rows_sql(table: str, columns, source: str) -> str:
    rows = []
    for c in columns:
        q1 = f"quantile_cont(CAST({c} AS DOUBLE), 0.25)"
        q3 = f"quantile_cont(CAST({c} AS DOUBLE), 0.75)"
        rows.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {q1} AS q1, {q3} AS q3, "
                    f"{q3} - {q1} AS iqr, {q1} - 1.5 * ({q3} - {q1}) AS lower_bound, "
                    f"{q3} + 1.5 * ({q3} - {q1}) AS upper_bound FROM {source}")
    return "\nUNION ALL\n".join(rows)


IQR_BOUNDS_SQL = CLEAN_TABLES_SQL + "\nUNION ALL\n".join([
    _iqr_rows_sql("shipments", SHIPMENT_CAPPED, "kept_shipments"),
    _iqr_rows_sql("stock_levels", STOCK_CAPPED, "kept_stock"),
    _iqr_rows_sql("plants", PLANT_CAPPED, "filled_plants"),
])
