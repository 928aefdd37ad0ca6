"""Delivery service reports on the clean shipments of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import comparisons
from cargolens.operators import delivery as D
from cargolens.plans.cleaning_jobs import CLEAN_TABLES_SQL, clean_shipments


def region_carrier_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery time, on-time rate, cost and volume per destination region and carrier."""
    return D.region_carrier_service(clean_shipments(spark, data_dir))


def warehouse_region_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse/region pairs with at least ten shipments and their late share."""
    return D.warehouse_region_delays(clean_shipments(spark, data_dir))


def mode_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average delivery time and volume per delivery mode."""
    return D.mode_delivery_time(clean_shipments(spark, data_dir))


def weight_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cost, late share and volume per 5 kg weight band."""
    return D.weight_bins(clean_shipments(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier volume, time, cost, on-time / late / damage rates and warehouses served."""
    return D.carrier_scorecard(clean_shipments(spark, data_dir))


def carrier_damage_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten carriers with the highest damage rate."""
    return D.carrier_damage_top10(clean_shipments(spark, data_dir))


def under_performing_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers with at least 20 shipments with late and damage rates."""
    return D.under_performing_carriers(clean_shipments(spark, data_dir))


def monthly_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse and dispatch month (yyyy-MM): service counts and rates."""
    return D.monthly_service_mix(clean_shipments(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and damage trend per warehouse and month (labelled by its first day)."""
    return D.monthly_trend(clean_shipments(spark, data_dir))


def carrier_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers against the other carriers of the same warehouses and regions: late and damage record."""
    return comparisons.carrier_consistency(clean_shipments(spark, data_dir))


def cost_reliability_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether costly shipments arrive on time more often than cheap ones, per region and per route."""
    return comparisons.cost_reliability_test(clean_shipments(spark, data_dir))


def warehouse_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average derived delivery delay per warehouse."""
    return D.warehouse_delay(clean_shipments(spark, data_dir))


def weight_cost_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of weight with cost and lateness, overall and per flag value."""
    return D.weight_cost_relation(clean_shipments(spark, data_dir))


def approx_carrier_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct warehouses and shipment ids per carrier."""
    return D.approx_carrier_reach(clean_shipments(spark, data_dir))


def region_cost_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average cost and on-time rate per destination region."""
    return D.region_cost_reliability(clean_shipments(spark, data_dir))


def risk_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inaccuracy and damage rates per warehouse, region, carrier and mode."""
    return D.risk_hotspots(clean_shipments(spark, data_dir))


def risk_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten riskiest warehouse/region/carrier/mode combinations."""
    return D.risk_top10(clean_shipments(spark, data_dir))


def warehouse_damage_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse, the unweighted mean damage rate over its combinations."""
    return D.warehouse_damage_bar(clean_shipments(spark, data_dir))


def cost_per_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse cost per on-time shipment, the five most expensive marked."""
    return D.cost_per_on_time(clean_shipments(spark, data_dir))


def region_kpis(spark: SparkSession, data_dir: str, region: str = "North",
                start: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Delivery KPIs of one region over an inclusive dispatch-date range."""
    return D.region_kpis(clean_shipments(spark, data_dir), region, start, end)


# Reference SQL (DuckDB) over the raw tables; see cleaning_jobs.CLEAN_TABLES_SQL.
_ON_TIME = "CASE WHEN Delivery_Accuracy_Flag = 1 THEN 1 ELSE 0 END"
_LATE = "CASE WHEN Delivery_Accuracy_Flag IS NOT NULL AND Delivery_Accuracy_Flag <> 1 THEN 1 ELSE 0 END"
_DAMAGED = "CASE WHEN Damage_Flag = 1 THEN 1 ELSE 0 END"

REGION_CARRIER_SERVICE_SQL = CLEAN_TABLES_SQL + f"""
SELECT Destination_Region, Carrier_Name, avg(Delivery_Time_Days) AS avg_delivery_days,
       avg(Shipment_Cost) AS avg_shipment_cost, avg({_ON_TIME}) AS on_time_rate, count(*) AS total_shipments
FROM clean_shipments GROUP BY Destination_Region, Carrier_Name
"""

WAREHOUSE_REGION_DELAYS_SQL = CLEAN_TABLES_SQL + f"""
SELECT Warehouse_ID, Destination_Region, count(*) AS total_shipments,
       sum({_LATE})::BIGINT AS delayed_shipments, sum({_LATE}) / count(*) AS delay_rate
FROM clean_shipments GROUP BY Warehouse_ID, Destination_Region HAVING count(*) >= 10
"""

MODE_DELIVERY_TIME_SQL = CLEAN_TABLES_SQL + """
SELECT Delivery_Mode, avg(Delivery_Time_Days) AS avg_delivery_days, count(*) AS total_shipments
FROM clean_shipments GROUP BY Delivery_Mode
"""

WEIGHT_BINS_SQL = CLEAN_TABLES_SQL + f"""
SELECT b * 5 AS weight_bin_start, b * 5 + 5 AS weight_bin_end, avg(Shipment_Cost) AS avg_cost,
       avg({_LATE}) AS delay_rate, count(*) AS shipments_in_bin
FROM (SELECT *, CAST(trunc(Weight / 5) AS BIGINT) AS b FROM clean_shipments) GROUP BY b
"""

CARRIER_SCORECARD_SQL = CLEAN_TABLES_SQL + f"""
SELECT Carrier_Name, count(*) AS total_shipments, avg(Delivery_Time_Days) AS avg_delivery_days,
       avg(Shipment_Cost) AS avg_shipment_cost, avg({_ON_TIME}) AS on_time_rate, avg({_LATE}) AS late_rate,
       sum({_DAMAGED})::BIGINT AS damaged_shipments, avg({_DAMAGED}) AS damage_rate,
       count(DISTINCT Warehouse_ID) AS warehouses_served
FROM clean_shipments WHERE Carrier_Name IS NOT NULL GROUP BY Carrier_Name
"""

CARRIER_DAMAGE_TOP10_SQL = CLEAN_TABLES_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY damage_rate DESC, Carrier_Name) AS INTEGER) AS rank,
       Carrier_Name, damage_rate, avg_shipment_cost, avg_delivery_days
FROM (SELECT Carrier_Name, avg({_DAMAGED}) AS damage_rate, avg(Shipment_Cost) AS avg_shipment_cost,
             avg(Delivery_Time_Days) AS avg_delivery_days
      FROM clean_shipments WHERE Carrier_Name IS NOT NULL GROUP BY Carrier_Name)
ORDER BY rank LIMIT 10
"""

UNDER_PERFORMING_CARRIERS_SQL = CLEAN_TABLES_SQL + f"""
SELECT Carrier_Name, count(*) AS total_shipments, avg({_LATE}) AS late_rate, avg({_DAMAGED}) AS damage_rate
FROM clean_shipments GROUP BY Carrier_Name HAVING count(*) >= 20
"""

MONTHLY_SERVICE_MIX_SQL = CLEAN_TABLES_SQL + f"""
SELECT Warehouse_ID, strftime(Dispatch_Date, '%Y-%m') AS month, count(*) AS total_shipments,
       sum(CASE WHEN Delivery_Accuracy_Flag = 1 AND Damage_Flag IS NOT NULL AND Damage_Flag <> 1
                THEN 1 ELSE 0 END)::BIGINT AS on_time_undamaged,
       sum({_LATE})::BIGINT AS late_shipments, sum({_DAMAGED})::BIGINT AS damaged_shipments,
       avg({_ON_TIME}) AS on_time_rate, avg({_DAMAGED}) AS damage_rate
FROM clean_shipments GROUP BY Warehouse_ID, strftime(Dispatch_Date, '%Y-%m')
"""

MONTHLY_TREND_SQL = CLEAN_TABLES_SQL + f"""
SELECT Warehouse_ID, CAST(date_trunc('month', Dispatch_Date) AS DATE) AS month_start,
       avg({_ON_TIME}) AS on_time_rate, avg({_DAMAGED}) AS damage_rate, count(*) AS total_shipments
FROM clean_shipments WHERE Warehouse_ID IS NOT NULL AND Dispatch_Date IS NOT NULL
GROUP BY Warehouse_ID, CAST(date_trunc('month', Dispatch_Date) AS DATE)
"""

WAREHOUSE_DELAY_SQL = CLEAN_TABLES_SQL + """
SELECT Warehouse_ID, avg(Delivery_Delay_Days) AS avg_delay_days, count(*) AS total_shipments
FROM clean_shipments WHERE Warehouse_ID IS NOT NULL GROUP BY Warehouse_ID
"""


def _corr_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xm, ym = f"CASE WHEN {both} THEN CAST({x} AS DOUBLE) END", f"CASE WHEN {both} THEN CAST({y} AS DOUBLE) END"
    return (f"CASE WHEN stddev_pop({xm}) * stddev_pop({ym}) > 0 "
            f"THEN covar_pop({xm}, {ym}) / (stddev_pop({xm}) * stddev_pop({ym})) END")


_LATE_W = f"CASE WHEN Weight IS NOT NULL THEN {_LATE} END"
WEIGHT_COST_RELATION_SQL = CLEAN_TABLES_SQL + f"""
SELECT Delivery_Accuracy_Flag, count(*) AS shipments, avg(Weight) AS avg_weight, avg(Shipment_Cost) AS avg_cost,
       {_corr_sql('Weight', 'Shipment_Cost')} AS r_weight_cost, {_corr_sql('Weight', _LATE_W)} AS r_weight_late
FROM clean_shipments WHERE Delivery_Accuracy_Flag IS NOT NULL GROUP BY Delivery_Accuracy_Flag
UNION ALL
SELECT NULL, count(*), avg(Weight), avg(Shipment_Cost), {_corr_sql('Weight', 'Shipment_Cost')},
       {_corr_sql('Weight', _LATE_W)}
FROM clean_shipments
"""

REGION_COST_RELIABILITY_SQL = CLEAN_TABLES_SQL + """
SELECT Destination_Region, avg(Shipment_Cost) AS avg_shipment_cost,
       avg(CAST(Delivery_Accuracy_Flag AS DOUBLE)) AS on_time_rate, count(*) AS shipments
FROM clean_shipments WHERE Destination_Region IS NOT NULL GROUP BY Destination_Region
"""

RISK_HOTSPOTS_SQL = CLEAN_TABLES_SQL + f"""
SELECT Warehouse_ID, Destination_Region, Carrier_Name, Delivery_Mode, count(*) AS total_shipments,
       avg({_LATE}) AS inaccuracy_rate, avg({_DAMAGED}) AS damage_rate
FROM clean_shipments GROUP BY Warehouse_ID, Destination_Region, Carrier_Name, Delivery_Mode
"""

_RISK_COMBINATIONS = """
SELECT Warehouse_ID, Destination_Region, Carrier_Name, Delivery_Mode,
       1 - avg(CAST(Delivery_Accuracy_Flag AS DOUBLE)) AS inaccuracy_rate,
       avg(CAST(Damage_Flag AS DOUBLE)) AS damage_rate
FROM clean_shipments
WHERE Warehouse_ID IS NOT NULL AND Destination_Region IS NOT NULL AND Carrier_Name IS NOT NULL
  AND Delivery_Mode IS NOT NULL
GROUP BY Warehouse_ID, Destination_Region, Carrier_Name, Delivery_Mode
"""

RISK_TOP10_SQL = CLEAN_TABLES_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY inaccuracy_rate DESC NULLS LAST, damage_rate DESC NULLS LAST,
            Warehouse_ID, Destination_Region, Carrier_Name, Delivery_Mode) AS INTEGER) AS rank,
       Warehouse_ID, Destination_Region, Carrier_Name, Delivery_Mode, inaccuracy_rate, damage_rate
FROM ({_RISK_COMBINATIONS}) ORDER BY rank LIMIT 10
"""

WAREHOUSE_DAMAGE_BAR_SQL = CLEAN_TABLES_SQL + f"""
SELECT Warehouse_ID, avg(damage_rate) AS mean_damage_rate, count(*) AS combinations
FROM ({_RISK_COMBINATIONS}) GROUP BY Warehouse_ID
"""

COST_PER_ON_TIME_SQL = CLEAN_TABLES_SQL + f"""
, per_w AS (
  SELECT Warehouse_ID, sum(Shipment_Cost) AS total_cost, count(*) AS shipments,
         sum({_ON_TIME})::BIGINT AS on_time_shipments,
         sum(Shipment_Cost) / NULLIF(sum({_ON_TIME}), 0) AS cost_per_on_time
  FROM clean_shipments GROUP BY Warehouse_ID
), top AS (
  SELECT Warehouse_ID, CAST(row_number() OVER (ORDER BY cost_per_on_time DESC NULLS LAST, Warehouse_ID)
                            AS INTEGER) AS top5_rank
  FROM per_w WHERE Warehouse_ID IS NOT NULL ORDER BY top5_rank LIMIT 5
)
SELECT p.Warehouse_ID, total_cost, shipments, on_time_shipments, cost_per_on_time, t.top5_rank
FROM per_w p LEFT JOIN top t ON p.Warehouse_ID = t.Warehouse_ID
"""

REGION_KPIS_SQL = CLEAN_TABLES_SQL + f"""
SELECT Destination_Region, avg(Delivery_Time_Days) AS avg_delivery_days, avg(Shipment_Cost) AS avg_shipment_cost,
       avg({_ON_TIME}) AS on_time_rate, avg({_DAMAGED}) AS damage_rate, count(*) AS total_shipments
FROM clean_shipments
WHERE Destination_Region = 'North' AND Dispatch_Date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY Destination_Region
"""

CARRIER_CONSISTENCY_SQL = CLEAN_TABLES_SQL + """
, rows_ AS (
  SELECT *, CASE WHEN Delivery_Accuracy_Flag <> 1 THEN 1 ELSE 0 END AS late,
         CASE WHEN Damage_Flag = 1 THEN 1 ELSE 0 END AS damaged
  FROM clean_shipments
  WHERE Carrier_Name IS NOT NULL AND Warehouse_ID IS NOT NULL AND Destination_Region IS NOT NULL
), own AS (
  SELECT Carrier_Name, Warehouse_ID, Destination_Region, count(*) AS n, sum(late) AS late, sum(damaged) AS damaged
  FROM rows_ GROUP BY ALL
), lane AS (
  SELECT Warehouse_ID, Destination_Region, count(*) AS n, sum(late) AS late, sum(damaged) AS damaged
  FROM rows_ GROUP BY ALL
)
SELECT o.Carrier_Name, sum(o.n)::BIGINT AS total_shipments, count(*) AS lanes,
       count(*) FILTER (o.late * l.n > l.late * o.n) AS late_worse_lanes,
       sum(o.late) / nullif(sum(o.n * l.late / l.n), 0) AS late_ratio,
       count(*) FILTER (o.damaged * l.n > l.damaged * o.n) AS damage_worse_lanes,
       sum(o.damaged) / nullif(sum(o.n * l.damaged / l.n), 0) AS damage_ratio
FROM own o JOIN lane l USING (Warehouse_ID, Destination_Region) GROUP BY o.Carrier_Name
"""
