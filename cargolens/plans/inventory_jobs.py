"""Inventory reports on the clean tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import inventory as I
from cargolens.plans.cleaning_jobs import CLEAN_TABLES_SQL, clean_plants, clean_shipments, clean_stock_levels


def category_inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: record count and mean stock, reorder level, stockout, carrying cost, flag."""
    return I.category_inventory_summary(clean_stock_levels(spark, data_dir))


def category_stockout_reorder_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five category/warehouse pairs with the most average stockout days."""
    return I.category_stockout_reorder_top5(clean_stock_levels(spark, data_dir))


def turnover_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record-weighted warehouse turnover per warehouse and category."""
    return I.turnover_by_category(clean_stock_levels(spark, data_dir), clean_plants(spark, data_dir))


def slow_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: stock, carrying cost and mean shipment count of holding warehouses."""
    return I.slow_category(clean_stock_levels(spark, data_dir), clean_shipments(spark, data_dir))


def category_region_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and region: carrying cost and transport cost of the holding warehouses."""
    return I.category_region_cost(clean_stock_levels(spark, data_dir), clean_shipments(spark, data_dir))


def category_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse x category matrices of carrying cost and turnover."""
    return I.category_pivots(clean_stock_levels(spark, data_dir), clean_plants(spark, data_dir))


def stockout_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and category: stockout days and records flagged for reorder."""
    return I.stockout_reorder(clean_stock_levels(spark, data_dir))


def stock_vs_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and category: stock against reorder level."""
    return I.stock_vs_reorder(clean_stock_levels(spark, data_dir))


def lead_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inventory record ranked by lead time then stockout days."""
    return I.lead_time_rows(clean_stock_levels(spark, data_dir))


def carrying_cost_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and category: mean unit carrying cost and total daily carrying cost."""
    return I.carrying_cost_by_pair(clean_stock_levels(spark, data_dir))


def carrying_total_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten warehouse/category pairs with the highest total carrying cost."""
    return I.carrying_total_top10(clean_stock_levels(spark, data_dir))


def expensive_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with above-average unit carrying cost and their stockout days."""
    return I.expensive_stockouts(clean_stock_levels(spark, data_dir))


def slow_movers(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Pairs with few record x shipment links."""
    return I.slow_movers(clean_stock_levels(spark, data_dir), clean_shipments(spark, data_dir), threshold)


def slow_movers_corrected(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Every warehouse and category pair with its warehouse's shipments, those that hardly move marked."""
    return I.slow_movers_corrected(clean_stock_levels(spark, data_dir), clean_shipments(spark, data_dir), threshold)


def high_cost_low_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with high joined carrying cost and low joined shipment count."""
    return I.high_cost_low_volume(clean_stock_levels(spark, data_dir), clean_shipments(spark, data_dir))


def below_reorder_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten category/warehouse pairs with the highest reorder-flag share."""
    return I.below_reorder_top10(clean_stock_levels(spark, data_dir))


def lead_time_risk_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five pairs with the longest mean lead time."""
    return I.lead_time_risk_top5(clean_stock_levels(spark, data_dir))


def inventory_risk(spark: SparkSession, data_dir: str, warehouse: str = "PLANT1") -> DataFrame:
    """Risky categories of one warehouse."""
    return I.inventory_risk(clean_stock_levels(spark, data_dir), warehouse).select(
        "Warehouse_ID", "Category", "total_stockout_days", "avg_stock_on_hand", "avg_reorder_level",
        "avg_carrying_cost")


# Reference SQL (DuckDB) over the raw tables. The pairing reports keep the
# literal record-by-shipment join so that the aggregated rewrite is tested.
CATEGORY_INVENTORY_SUMMARY_SQL = CLEAN_TABLES_SQL + """
SELECT Category, count(*) AS records, avg(Stock_On_Hand) AS avg_stock_on_hand,
       avg(Reorder_Level) AS avg_reorder_level, avg(Stockout_Days) AS avg_stockout_days,
       avg(Carrying_Cost_Per_Unit) AS avg_carrying_cost, avg(Reorder_Flag) AS avg_reorder_flag
FROM clean_stock_levels WHERE Category IS NOT NULL GROUP BY Category
"""

CATEGORY_STOCKOUT_REORDER_TOP5_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_stockout_days DESC NULLS LAST, avg_reorder_flag DESC NULLS LAST,
            Category, Warehouse_ID) AS INTEGER) AS rank, Category, Warehouse_ID, avg_stockout_days, avg_reorder_flag
FROM (SELECT Category, Warehouse_ID, avg(Stockout_Days) AS avg_stockout_days,
             avg(Reorder_Flag) AS avg_reorder_flag
      FROM clean_stock_levels WHERE Category IS NOT NULL AND Warehouse_ID IS NOT NULL
      GROUP BY Category, Warehouse_ID)
ORDER BY rank LIMIT 5
"""

TURNOVER_BY_CATEGORY_SQL = CLEAN_TABLES_SQL + """
SELECT i.Warehouse_ID, i.Category, avg(p.Inventory_Turnover_Ratio) AS avg_turnover
FROM clean_stock_levels i LEFT JOIN clean_plants p ON i.Warehouse_ID = p.Warehouse_ID
WHERE i.Warehouse_ID IS NOT NULL AND i.Category IS NOT NULL
GROUP BY i.Warehouse_ID, i.Category
"""

SLOW_CATEGORY_SQL = CLEAN_TABLES_SQL + """
, counts AS (SELECT Warehouse_ID, count(*) AS shipment_count FROM clean_shipments
             WHERE Warehouse_ID IS NOT NULL GROUP BY Warehouse_ID)
SELECT i.Category, avg(i.Stock_On_Hand) AS avg_stock_on_hand, avg(i.Carrying_Cost_Per_Unit) AS avg_carrying_cost,
       avg(c.shipment_count) AS avg_shipment_count,
       coalesce(sum(i.Stock_On_Hand * i.Carrying_Cost_Per_Unit), 0) AS total_carrying_cost
FROM clean_stock_levels i LEFT JOIN counts c ON i.Warehouse_ID = c.Warehouse_ID
WHERE i.Category IS NOT NULL GROUP BY i.Category
"""

CATEGORY_REGION_COST_SQL = CLEAN_TABLES_SQL + """
, transport AS (SELECT Warehouse_ID, Destination_Region, avg(Shipment_Cost) AS avg_cost FROM clean_shipments
                WHERE Warehouse_ID IS NOT NULL AND Destination_Region IS NOT NULL
                GROUP BY Warehouse_ID, Destination_Region)
SELECT i.Category, t.Destination_Region, avg(i.Carrying_Cost_Per_Unit) AS avg_carrying_cost,
       avg(t.avg_cost) AS avg_transport_cost
FROM clean_stock_levels i JOIN transport t ON i.Warehouse_ID = t.Warehouse_ID
WHERE i.Category IS NOT NULL GROUP BY i.Category, t.Destination_Region
"""

STOCKOUT_REORDER_SQL = CLEAN_TABLES_SQL + """
SELECT Warehouse_ID, Category, sum(Stockout_Days) AS total_stockout_days,
       sum(CASE WHEN Reorder_Flag = 1 THEN 1 ELSE 0 END)::BIGINT AS reorder_flagged, count(*) AS records
FROM clean_stock_levels GROUP BY Warehouse_ID, Category
"""

STOCK_VS_REORDER_SQL = CLEAN_TABLES_SQL + """
SELECT Warehouse_ID, Category, avg(Stock_On_Hand) AS avg_stock_on_hand, avg(Reorder_Level) AS avg_reorder_level,
       avg(Stock_On_Hand - Reorder_Level) AS avg_gap, count(*) AS records,
       sum(CASE WHEN Stock_On_Hand < Reorder_Level THEN 1 ELSE 0 END)::BIGINT AS below_reorder,
       sum(CASE WHEN Stock_On_Hand < Reorder_Level THEN 1 ELSE 0 END) / count(*) AS pct_below_reorder
FROM clean_stock_levels GROUP BY Warehouse_ID, Category
"""

LEAD_TIME_ROWS_SQL = CLEAN_TABLES_SQL + """
SELECT Warehouse_ID, Category, Avg_Lead_Time_Days, Stockout_Days,
       rank() OVER (ORDER BY Avg_Lead_Time_Days DESC NULLS LAST, Stockout_Days DESC NULLS LAST) AS lead_rank
FROM clean_stock_levels
"""

CARRYING_COST_BY_PAIR_SQL = CLEAN_TABLES_SQL + """
SELECT Warehouse_ID, Category, avg(Carrying_Cost_Per_Unit) AS avg_carrying_cost,
       sum(Stock_On_Hand * Carrying_Cost_Per_Unit) AS total_carrying_cost
FROM clean_stock_levels GROUP BY Warehouse_ID, Category
"""

CARRYING_TOTAL_TOP10_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total_carrying_cost DESC, Warehouse_ID, Category) AS INTEGER) AS rank,
       Warehouse_ID, Category, total_carrying_cost
FROM (SELECT Warehouse_ID, Category, coalesce(sum(Stock_On_Hand * Carrying_Cost_Per_Unit), 0) AS total_carrying_cost
      FROM clean_stock_levels WHERE Warehouse_ID IS NOT NULL AND Category IS NOT NULL
      GROUP BY Warehouse_ID, Category)
ORDER BY rank LIMIT 10
"""

EXPENSIVE_STOCKOUTS_SQL = CLEAN_TABLES_SQL + """
SELECT Warehouse_ID, Category, avg(Carrying_Cost_Per_Unit) AS avg_carrying_cost,
       sum(Stockout_Days) AS total_stockout_days
FROM clean_stock_levels GROUP BY Warehouse_ID, Category
HAVING avg(Carrying_Cost_Per_Unit) > (SELECT avg(Carrying_Cost_Per_Unit) FROM clean_stock_levels)
"""

BELOW_REORDER_TOP10_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY reorder_share DESC NULLS LAST, Category, Warehouse_ID) AS INTEGER) AS rank,
       Category, Warehouse_ID, reorder_share
FROM (SELECT Category, Warehouse_ID, avg(Reorder_Flag) AS reorder_share FROM clean_stock_levels
      WHERE Category IS NOT NULL AND Warehouse_ID IS NOT NULL GROUP BY Category, Warehouse_ID)
ORDER BY rank LIMIT 10
"""

LEAD_TIME_RISK_TOP5_SQL = CLEAN_TABLES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY avg_lead_time DESC NULLS LAST, Warehouse_ID, Category) AS INTEGER) AS rank,
       Warehouse_ID, Category, avg_lead_time, avg_stockout_days
FROM (SELECT Warehouse_ID, Category, avg(Avg_Lead_Time_Days) AS avg_lead_time,
             avg(Stockout_Days) AS avg_stockout_days
      FROM clean_stock_levels WHERE Warehouse_ID IS NOT NULL AND Category IS NOT NULL
      GROUP BY Warehouse_ID, Category)
ORDER BY rank LIMIT 5
"""

INVENTORY_RISK_SQL = CLEAN_TABLES_SQL + """
SELECT Warehouse_ID, Category, sum(Stockout_Days) AS total_stockout_days, avg(Stock_On_Hand) AS avg_stock_on_hand,
       avg(Reorder_Level) AS avg_reorder_level, avg(Carrying_Cost_Per_Unit) AS avg_carrying_cost
FROM clean_stock_levels WHERE Warehouse_ID = 'PLANT1' GROUP BY Warehouse_ID, Category
HAVING sum(Stockout_Days) > 0 OR avg(Stock_On_Hand) < avg(Reorder_Level)
"""

SLOW_MOVERS_CORRECTED_SQL = CLEAN_TABLES_SQL + """
, counts AS (SELECT Warehouse_ID, count(*) AS n FROM clean_shipments GROUP BY Warehouse_ID)
SELECT i.Warehouse_ID, i.Category, avg(i.Stock_On_Hand) AS avg_stock_on_hand,
       avg(i.Carrying_Cost_Per_Unit) AS avg_carrying_cost, coalesce(any_value(c.n), 0) AS shipment_count,
       coalesce(any_value(c.n), 0) < 10 AS slow_mover
FROM clean_stock_levels i LEFT JOIN counts c ON i.Warehouse_ID = c.Warehouse_ID
GROUP BY i.Warehouse_ID, i.Category
"""
