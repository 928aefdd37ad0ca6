"""Upserts, change-driven jobs and streams on a data folder.

Output tables and stream checkpoints stay at fixed paths of the data
folder's workspace, so rerunning a job resumes from its checkpoint (streams) or
replaces exactly the rows it owns (daily cost days), also after the inputs changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import costs as K
from cargolens.operators import incremental as INC
from cargolens.operators import late_risk
from cargolens.operators.cleaning import cap
from cargolens.operators.delivery import monthly_trend
from cargolens.operators.statistics import ml_base as modelling_table
from cargolens.plans.analysis_jobs import ml_base
from cargolens.plans.cleaning_jobs import (CLEAN_TABLES_SQL, clean_plants, clean_shipments, clean_stock_levels,
                                           shipment_fences)
from cargolens.plans.workspace import workspace
from cargolens.sources.schemas import DAILY_COST, QUALITY_LOG
from cargolens.sources.tables import read_cost_run_requests, read_stock_changes
from cargolens.streaming import feeds
from cargolens.streaming.sinks import read_batches, stream_source_path, write_batch


def quality_log_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the delivery quality log from the clean shipments (a rerun replaces the backfilled rows)."""
    path = workspace(spark, data_dir).lasting("quality_log/backfill")
    write_batch(INC.quality_log_rows(clean_shipments(spark, data_dir), f"backfill-{uuid.uuid4().hex[:12]}"), path, 0)
    return read_batches(spark, path, QUALITY_LOG)


def requested_days(requests: DataFrame) -> list:
    """Distinct non-null days of the run requests, in request order (requested_at, run_id).

    The request table is a small control table; recomputing a day from the
    same clean tables always gives the same rows, so applying the requests in
    order equals recomputing each distinct day once.
    """
    rows = requests.where(F.col("cost_date").isNotNull()).orderBy("requested_at", "run_id") \
        .select("cost_date").collect()
    seen, days = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            days.append(r[0])
    return days


def upsert_daily_cost(spark: SparkSession, costs: DataFrame, path: str) -> DataFrame:
    """Insert or replace rows keyed by (Warehouse_ID, cost_date) in the table at ``path``.

    The table is partitioned by cost_date and written with dynamic partition
    overwrite: only the recomputed days are replaced, other days stay.
    """
    (costs.repartition("cost_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("cost_date").parquet(path))
    return spark.read.schema(DAILY_COST).parquet(path).select("Warehouse_ID", "cost_date", "total_logistics_cost")


def daily_cost_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the requested days' total logistics cost per warehouse and upsert them."""
    ws = workspace(spark, data_dir)
    days = requested_days(read_cost_run_requests(spark, data_dir))
    costs = K.daily_cost_for_days(clean_plants(spark, data_dir), clean_stock_levels(spark, data_dir),
                                  clean_shipments(spark, data_dir), days)
    table = upsert_daily_cost(spark, costs, ws.lasting("daily_cost"))
    return table.where(F.col("cost_date").isin(days))


def quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole quality log: the backfilled rows and those streamed from the feed."""
    ws = workspace(spark, data_dir)
    streamed = read_batches(spark, ws.stream("quality_log", "shipment_feed") + "/table", QUALITY_LOG)
    return streamed.unionByName(read_batches(spark, ws.lasting("quality_log/backfill"), QUALITY_LOG))


def monthly_stockout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stockout days of each warehouse's inventory at month end beside its on-time and damage rates."""
    return INC.monthly_stockout_trend(read_stock_changes(spark, data_dir),
                                      monthly_trend(clean_shipments(spark, data_dir)))


def feed_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse months whose shipment count changes once the arrived shipments are cleaned together with the history."""
    shipment_feed_append(spark, data_dir)
    return INC.restated_months(monthly_trend(clean_shipments(spark, data_dir)),
                               monthly_trend(clean_shipments(spark, data_dir, with_appended=True)))


def late_risk_model(spark: SparkSession, data_dir: str) -> dict:
    """The late-delivery model of the history, trained once per input; its factors are kept as table ``late_risk_factors``."""
    ws = workspace(spark, data_dir)
    model = ws.value("late_risk_model", lambda: late_risk.train_late_risk(ml_base(spark, data_dir)))
    ws.table("late_risk_factors", lambda: late_risk.factor_table(spark, model))
    return model


def late_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shipment feed and keep each row's risk of being late, from facts known at dispatch alone.

    A model trained on changed inputs scores the feed anew, so all scores come from one model.
    """
    ws, model = workspace(spark, data_dir), late_risk_model(spark, data_dir)
    plants, stock = clean_plants(spark, data_dir), clean_stock_levels(spark, data_dir)
    fences = {c: f for c, f in shipment_fences(spark, data_dir).items() if c in ("Weight", "Shipment_Cost")}

    def score(batch: DataFrame) -> DataFrame:
        return late_risk.late_probability(modelling_table(cap(batch, fences), plants, stock), model)

    return feeds.late_risk_stream(spark, stream_source_path(data_dir, "shipment_feed"),
                                  ws.stream(f"late_risk/{ws.version}", "shipment_feed"), score)


def _stream_out(spark: SparkSession, data_dir: str, name: str, source: str) -> str:
    return workspace(spark, data_dir).stream(name, source)


def quality_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shipment feed into the quality log (late or damaged rows)."""
    return feeds.quality_log_stream(spark, stream_source_path(data_dir, "shipment_feed"),
                                    _stream_out(spark, data_dir, "quality_log", "shipment_feed"))


def shipment_feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shipment feed into the shipments store, exactly once."""
    return feeds.shipment_feed_append(spark, stream_source_path(data_dir, "shipment_feed"),
                                      _stream_out(spark, data_dir, "shipment_store", "shipment_feed"))


def reorder_flag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inventory changes with the reorder flag recomputed."""
    return feeds.reorder_flag_stream(spark, stream_source_path(data_dir, "stock_changes"),
                                     _stream_out(spark, data_dir, "reorder_flag", "stock_changes"))


def stock_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state inventory table from the stream of inserts and updates."""
    return feeds.stock_changes_merge(spark, stream_source_path(data_dir, "stock_changes"),
                                     _stream_out(spark, data_dir, "current_inventory", "stock_changes"))


def feed_quality_kpis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-warehouse quality counts over the shipment feed."""
    return feeds.feed_quality_kpis_stream(spark, stream_source_path(data_dir, "shipment_feed"),
                                          _stream_out(spark, data_dir, "feed_kpis", "shipment_feed"))


# Reference SQL (DuckDB) over the raw tables.
QUALITY_LOG_BATCH_SQL = CLEAN_TABLES_SQL + """
SELECT Warehouse_ID, Destination_Region, Carrier_Name, Delivery_Mode, Shipment_Status, Delivery_Accuracy_Flag,
       Damage_Flag, CAST(round(CAST(CAST(Shipment_Cost AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))
         AS Shipment_Cost
FROM clean_shipments
WHERE (Delivery_Accuracy_Flag IS NOT NULL AND Delivery_Accuracy_Flag <> 1) OR Damage_Flag = 1
"""

DAILY_COST_UPSERT_SQL = CLEAN_TABLES_SQL + """
, days AS (SELECT DISTINCT cost_date FROM cost_run_requests WHERE cost_date IS NOT NULL),
carry AS (SELECT Warehouse_ID,
                 sum(CAST(Stock_On_Hand * Carrying_Cost_Per_Unit AS DECIMAL(28, 12))) AS c
          FROM clean_stock_levels GROUP BY Warehouse_ID),
ship AS (SELECT Warehouse_ID, Dispatch_Date, sum(CAST(Shipment_Cost AS DECIMAL(28, 12))) AS s FROM clean_shipments
         GROUP BY Warehouse_ID, Dispatch_Date)
SELECT p.Warehouse_ID, d.cost_date,
       CAST(round(CAST(p.Operational_Cost_Per_Day AS DECIMAL(28, 12)) + coalesce(c.c, 0) + coalesce(s.s, 0), 2)
            AS DECIMAL(18, 2)) AS total_logistics_cost
FROM clean_plants p CROSS JOIN days d
LEFT JOIN carry c ON p.Warehouse_ID = c.Warehouse_ID
LEFT JOIN ship s ON p.Warehouse_ID = s.Warehouse_ID AND s.Dispatch_Date = d.cost_date
"""

QUALITY_LOG_STREAM_SQL = """
SELECT Warehouse_ID, Destination_Region, Carrier_Name, Delivery_Mode, Shipment_Status, Delivery_Accuracy_Flag,
       Damage_Flag, CAST(round(CAST(CAST(Shipment_Cost AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))
         AS Shipment_Cost
FROM shipment_feed
WHERE (Delivery_Accuracy_Flag IS NOT NULL AND Delivery_Accuracy_Flag <> 1) OR Damage_Flag = 1
"""

SHIPMENT_FEED_APPEND_SQL = """
SELECT Shipment_ID, Warehouse_ID, Destination_Region, Carrier_Name, Delivery_Mode, Shipment_Status, Weight,
       Shipment_Cost, Dispatch_Date, Delivery_Date, Delivery_Time_Days, Delivery_Accuracy_Flag, Damage_Flag
FROM shipment_feed
"""

REORDER_FLAG_STREAM_SQL = """
SELECT change_id, record_id, change_type, Warehouse_ID, Category, Stock_On_Hand, Reorder_Level,
       CASE WHEN Stock_On_Hand < Reorder_Level THEN 1 ELSE 0 END AS Reorder_Flag, Avg_Lead_Time_Days,
       Stockout_Days, Carrying_Cost_Per_Unit, changed_at
FROM stock_changes
"""

STOCK_CHANGES_MERGE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM stock_changes
)
SELECT record_id, Warehouse_ID, Category, Stock_On_Hand, Reorder_Level,
       CASE WHEN Stock_On_Hand < Reorder_Level THEN 1 ELSE 0 END AS Reorder_Flag, Avg_Lead_Time_Days,
       Stockout_Days, Carrying_Cost_Per_Unit, changed_at AS last_changed_at
FROM ranked
WHERE rn = 1 AND record_id IN (SELECT record_id FROM stock_changes WHERE change_type = 'insert')
"""

FEED_QUALITY_KPIS_STREAM_SQL = """
SELECT Warehouse_ID, count(*) AS shipments,
       sum(CASE WHEN Delivery_Accuracy_Flag = 1 THEN 1 ELSE 0 END)::BIGINT AS on_time,
       sum(CASE WHEN Delivery_Accuracy_Flag IS NOT NULL AND Delivery_Accuracy_Flag <> 1 THEN 1 ELSE 0 END)::BIGINT
         AS late,
       sum(CASE WHEN Damage_Flag = 1 THEN 1 ELSE 0 END)::BIGINT AS damaged,
       sum(CASE WHEN Delivery_Accuracy_Flag = 1 THEN 1 ELSE 0 END) / count(*) AS on_time_rate
FROM shipment_feed GROUP BY Warehouse_ID
"""
