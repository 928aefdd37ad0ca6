"""Jobs that look behind the reports of a data folder: what coincides, what piles up, what really changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import patterns, relations, stock_history, trends, warehouse_choices
from cargolens.plans.analysis_jobs import regression_inputs
from cargolens.plans.cleaning_jobs import CLEAN_TABLES_SQL, clean_plants, clean_shipments, clean_stock_levels
from cargolens.plans.incremental_jobs import monthly_stockout_trend
from cargolens.plans.warehouse_jobs import total_daily_cost, turnover_service, warehouse_quality
from cargolens.sources.tables import read_stock_changes


def stockout_at_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do stockouts coincide with late or cancelled shipments? Each shipment meets its warehouse's inventory of that day."""
    return stock_history.stockout_at_dispatch(clean_shipments(spark, data_dir), read_stock_changes(spark, data_dir))


def time_below_reorder(spark: SparkSession, data_dir: str, end: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Share of time that inventory spends below its reorder level, per warehouse and category."""
    return stock_history.time_below_reorder(read_stock_changes(spark, data_dir), end)


def bad_delivery_patterns(spark: SparkSession, data_dir: str, min_shipments: int = 20) -> DataFrame:
    """Combinations of warehouse, region, carrier and mode where bad deliveries exceed what their parts explain."""
    return patterns.bad_delivery_patterns(clean_shipments(spark, data_dir), min_shipments)


def service_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which warehouses' on-time rate, damage rate and stockout days really rise or fall month over month, and how fast."""
    return trends.service_trends(monthly_stockout_trend(spark, data_dir))


def utilisation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilisation bands that best part cheap from costly warehouses, with the cheapest marked."""
    return warehouse_choices.utilisation_bands(spark, total_daily_cost(spark, data_dir), clean_shipments(spark, data_dir))


def cost_factor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each of the five factors of the linear cost model contributes to explaining shipment cost."""
    features, meta = regression_inputs(spark, data_dir)
    return relations.factor_shares(spark, features, dict(zip(meta["selected_columns"], meta["selected"])), "__target")


def warehouse_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether warehouses with higher turnover, fulfilment or utilisation also have better or worse service."""
    attributes = ["Inventory_Turnover_Ratio", "Order_Fulfilment_Rate", "Warehouse_Utilization_Pct"]
    outcomes = ["on_time_rate", "damage_rate", "avg_stockout_days", "Order_Fulfilment_Rate"]
    measures = (clean_plants(spark, data_dir).select("Warehouse_ID", *attributes)
                .join(warehouse_quality(spark, data_dir).select("Warehouse_ID", "on_time_rate", "damage_rate"), "Warehouse_ID", "left")
                .join(turnover_service(spark, data_dir).select("Warehouse_ID", "avg_stockout_days"), "Warehouse_ID", "left"))
    return relations.rank_correlations(spark, measures, [(a, o) for a in attributes for o in outcomes if a != o])


def best_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouses that no other one beats on turnover, stockouts and damage together: practices worth copying."""
    return warehouse_choices.best_tradeoffs(warehouse_quality(spark, data_dir), turnover_service(spark, data_dir))


def normality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the six key columns follow a normal distribution, as the t- and z-tests assume."""
    return relations.normality_check(spark, [
        ("clean_shipments", clean_shipments(spark, data_dir), ["Delivery_Time_Days", "Shipment_Cost"]),
        ("clean_stock_levels", clean_stock_levels(spark, data_dir), ["Stockout_Days", "Stock_On_Hand"]),
        ("clean_plants", clean_plants(spark, data_dir), ["Warehouse_Utilization_Pct", "Operational_Cost_Per_Day"])])


def volume_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which overfull warehouses should hand how many stored units to which under-used ones."""
    return warehouse_choices.volume_moves(clean_plants(spark, data_dir))


# Reference SQL (DuckDB) over the raw tables.
STOCKOUT_AT_DISPATCH_SQL = CLEAN_TABLES_SQL + """
, days AS (SELECT Warehouse_ID, Dispatch_Date AS day, count(*) AS sent,
                  count(*) FILTER (Delivery_Accuracy_Flag <> 1) AS late, count(*) FILTER (Shipment_Status = 1) AS cancelled
           FROM clean_shipments WHERE Warehouse_ID IS NOT NULL AND Dispatch_Date IS NOT NULL GROUP BY ALL),
dispatch_days AS (SELECT DISTINCT day FROM days),
latest AS (SELECT d.day, c.record_id, bool_or(c.change_type = 'insert') AS inserted,
                  arg_max(struct_pack(w := c.Warehouse_ID, s := c.Stockout_Days), (c.changed_at, c.change_id)) AS state
           FROM dispatch_days d JOIN stock_changes c ON c.changed_at < d.day + INTERVAL 1 DAY GROUP BY ALL),
shares AS (SELECT day, state.w AS Warehouse_ID, avg(CASE WHEN state.s > 0 THEN 1.0 ELSE 0.0 END) AS out
           FROM latest WHERE inserted GROUP BY ALL)
SELECT Warehouse_ID, CAST(sum(sent) AS BIGINT) AS total_shipments,
       CAST(coalesce(sum(sent) FILTER (out IS NOT NULL), 0) AS BIGINT) AS known_shipments,
       sum(sent * out) / sum(sent) FILTER (out IS NOT NULL) AS avg_stockout_share,
       sum(late * out) / nullif(sum(sent * out), 0) AS late_rate_stockout,
       sum(late * (1 - out)) / nullif(sum(sent * (1 - out)), 0) AS late_rate_stocked,
       sum(cancelled * out) / nullif(sum(sent * out), 0) AS cancelled_rate_stockout,
       sum(cancelled * (1 - out)) / nullif(sum(sent * (1 - out)), 0) AS cancelled_rate_stocked
FROM days LEFT JOIN shares USING (Warehouse_ID, day) GROUP BY Warehouse_ID
"""

TIME_BELOW_REORDER_SQL = """
WITH once AS (SELECT DISTINCT * FROM stock_changes WHERE changed_at < TIMESTAMP '2026-01-01'),
states AS (SELECT *, lead(changed_at, 1, TIMESTAMP '2026-01-01') OVER (PARTITION BY record_id ORDER BY changed_at, change_id) AS until,
                  min(changed_at) FILTER (change_type = 'insert') OVER (PARTITION BY record_id) AS inserted
           FROM once),
held AS (SELECT Warehouse_ID, Category, epoch_us(until) - epoch_us(changed_at) AS us,
                coalesce(Stock_On_Hand < Reorder_Level, false) AS below
         FROM states WHERE changed_at >= inserted)
SELECT Warehouse_ID, Category, sum(us) / 86400e6 AS record_days, coalesce(sum(us) FILTER (below), 0) / 86400e6 AS below_days,
       coalesce(sum(us) FILTER (below), 0) / sum(us) AS below_share
FROM held GROUP BY ALL HAVING sum(us) > 0
"""

BAD_DELIVERY_PATTERNS_SQL = CLEAN_TABLES_SQL + """
, masks AS (SELECT unnest(range(0, 16)) AS mask),
facts AS (SELECT *, CASE WHEN Delivery_Accuracy_Flag <> 1 OR Damage_Flag = 1 THEN 1 ELSE 0 END AS bad FROM clean_shipments),
cells AS (SELECT mask, CASE WHEN mask & 1 > 0 THEN Warehouse_ID END AS w, CASE WHEN mask & 2 > 0 THEN Destination_Region END AS r,
                 CASE WHEN mask & 4 > 0 THEN Carrier_Name END AS c, CASE WHEN mask & 8 > 0 THEN Delivery_Mode END AS m,
                 count(*) AS n, sum(bad) AS bad, sum(bad) / count(*) AS rate
          FROM facts, masks
          WHERE (mask & 1 = 0 OR Warehouse_ID IS NOT NULL) AND (mask & 2 = 0 OR Destination_Region IS NOT NULL)
            AND (mask & 4 = 0 OR Carrier_Name IS NOT NULL) AND (mask & 8 = 0 OR Delivery_Mode IS NOT NULL)
          GROUP BY ALL)
SELECT a.w AS Warehouse_ID, a.r AS Destination_Region, a.c AS Carrier_Name, a.m AS Delivery_Mode,
       CAST(bit_count(a.mask) AS INTEGER) AS facts, a.n AS total_shipments, CAST(a.bad AS BIGINT) AS bad_shipments,
       a.rate AS bad_rate, a.rate / nullif(max(b.rate), 0) AS lift
FROM cells a JOIN cells b ON b.mask & a.mask = b.mask AND bit_count(b.mask) = bit_count(a.mask) - 1
 AND (b.w IS NULL OR b.w = a.w) AND (b.r IS NULL OR b.r = a.r) AND (b.c IS NULL OR b.c = a.c) AND (b.m IS NULL OR b.m = a.m)
WHERE a.n >= 20 GROUP BY a.mask, a.w, a.r, a.c, a.m, a.n, a.bad, a.rate
"""

WAREHOUSE_MEASURES_SQL = CLEAN_TABLES_SQL + """
, quality AS (SELECT Warehouse_ID, avg(CASE WHEN Delivery_Accuracy_Flag = 1 THEN 1.0 ELSE 0 END) AS on_time_rate,
                     avg(CASE WHEN Damage_Flag = 1 THEN 1.0 ELSE 0 END) AS damage_rate
              FROM clean_shipments WHERE Warehouse_ID IS NOT NULL GROUP BY Warehouse_ID),
stockouts AS (SELECT Warehouse_ID, avg(Stockout_Days) AS avg_stockout_days FROM clean_stock_levels GROUP BY Warehouse_ID),
measures AS (SELECT p.*, on_time_rate, damage_rate, avg_stockout_days FROM clean_plants p
             LEFT JOIN quality USING (Warehouse_ID) LEFT JOIN stockouts USING (Warehouse_ID))
"""

BEST_TRADEOFFS_SQL = WAREHOUSE_MEASURES_SQL + """
, m AS (SELECT Warehouse_ID, Inventory_Turnover_Ratio AS turnover, avg_stockout_days, damage_rate FROM measures
        WHERE Inventory_Turnover_Ratio IS NOT NULL AND avg_stockout_days IS NOT NULL AND damage_rate IS NOT NULL)
SELECT * FROM m WHERE NOT EXISTS (
  SELECT 1 FROM m b WHERE b.turnover >= m.turnover AND b.avg_stockout_days <= m.avg_stockout_days AND b.damage_rate <= m.damage_rate
     AND (b.turnover > m.turnover OR b.avg_stockout_days < m.avg_stockout_days OR b.damage_rate < m.damage_rate))
"""

VOLUME_MOVES_SQL = CLEAN_TABLES_SQL + """
, spare AS (SELECT Warehouse_ID, Warehouse_Utilization_Pct AS used,
                   Current_Inventory_Units - CAST(Warehouse_Capacity_Units AS BIGINT) * 85 // 100 AS surplus FROM clean_plants),
givers AS (SELECT Warehouse_ID, surplus, sum(surplus) OVER (ORDER BY used DESC, Warehouse_ID) AS upto
           FROM spare WHERE used > 85 AND surplus > 0),
takers AS (SELECT Warehouse_ID, -surplus AS room, sum(-surplus) OVER (ORDER BY used, Warehouse_ID) AS upto
           FROM spare WHERE used < 60 AND surplus < 0)
SELECT g.Warehouse_ID AS from_warehouse, t.Warehouse_ID AS to_warehouse,
       CAST(least(g.upto, t.upto) - greatest(g.upto - surplus, t.upto - room) AS BIGINT) AS units
FROM givers g JOIN takers t ON g.upto - surplus < t.upto AND t.upto - room < g.upto
"""
