"""Delivery service KPIs over clean shipments.

Every report is one hash aggregation (partial aggregation on the map side,
so a carrier or warehouse holding a third of all rows costs one hash-table
entry per task), optionally followed by a small sort or top-k.
Grouping keys are taken as stored: case and white space variants are
separate groups, and a null key forms its own group unless a report says
otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.exprs import col, flag_is, flag_not_one, rows, share
from cargolens.functions.ranking import mark_top_k, top_k
from cargolens.functions.stats import pearson



def on_time():
    return flag_is("Delivery_Accuracy_Flag", 1)


def late():
    return flag_not_one("Delivery_Accuracy_Flag")


def damaged():
    return flag_is("Damage_Flag", 1)


def region_carrier_service(cs: DataFrame) -> DataFrame:
    return (cs.groupBy("Destination_Region", "Carrier_Name")
            .agg(F.avg("Delivery_Time_Days").alias("avg_delivery_days"),
                 F.avg("Shipment_Cost").alias("avg_shipment_cost"),
                 F.avg(on_time()).alias("on_time_rate"),
                 rows().alias("total_shipments")))


def warehouse_region_delays(cs: DataFrame, min_shipments: int = 10) -> DataFrame:
    return (cs.groupBy("Warehouse_ID", "Destination_Region")
            .agg(rows().alias("total_shipments"), F.sum(late()).cast("bigint").alias("delayed_shipments"))
            .where(F.col("total_shipments") >= min_shipments)
            .withColumn("delay_rate", share(F.col("delayed_shipments"), F.col("total_shipments"))))


def mode_delivery_time(cs: DataFrame) -> DataFrame:
    return (cs.groupBy("Delivery_Mode")
            .agg(F.avg("Delivery_Time_Days").alias("avg_delivery_days"), rows().alias("total_shipments")))


def weight_bins(cs: DataFrame, width: int = 5) -> DataFrame:
    """Bands of ``width`` kg: band b holds weights with trunc(weight / width) = b."""
    b = (col("Weight") / width).cast("bigint")
    return (cs.groupBy(b.alias("b"))
            .agg(F.avg("Shipment_Cost").alias("avg_cost"), F.avg(late()).alias("delay_rate"),
                 rows().alias("shipments_in_bin"))
            .select((F.col("b") * width).cast("bigint").alias("weight_bin_start"),
                    (F.col("b") * width + width).cast("bigint").alias("weight_bin_end"),
                    "avg_cost", "delay_rate", "shipments_in_bin"))


def carrier_scorecard(cs: DataFrame) -> DataFrame:
    return (cs.where(col("Carrier_Name").isNotNull()).groupBy("Carrier_Name")
            .agg(rows().alias("total_shipments"),
                 F.avg("Delivery_Time_Days").alias("avg_delivery_days"),
                 F.avg("Shipment_Cost").alias("avg_shipment_cost"),
                 F.avg(on_time()).alias("on_time_rate"),
                 F.avg(late()).alias("late_rate"),
                 F.sum(damaged()).cast("bigint").alias("damaged_shipments"),
                 F.avg(damaged()).alias("damage_rate"),
                 F.countDistinct("Warehouse_ID").cast("bigint").alias("warehouses_served")))


def carrier_damage_top10(cs: DataFrame, k: int = 10) -> DataFrame:
    per_carrier = (cs.where(col("Carrier_Name").isNotNull()).groupBy("Carrier_Name")
                   .agg(F.avg(damaged()).alias("damage_rate"),
                        F.avg("Shipment_Cost").alias("avg_shipment_cost"),
                        F.avg("Delivery_Time_Days").alias("avg_delivery_days")))
    return top_k(per_carrier, [("damage_rate", True), ("Carrier_Name", False)], k).select(
        "rank", "Carrier_Name", "damage_rate", "avg_shipment_cost", "avg_delivery_days")


def under_performing_carriers(cs: DataFrame, min_shipments: int = 20) -> DataFrame:
    return (cs.groupBy("Carrier_Name")
            .agg(rows().alias("total_shipments"), F.avg(late()).alias("late_rate"),
                 F.avg(damaged()).alias("damage_rate"))
            .where(F.col("total_shipments") >= min_shipments))


def monthly_service_mix(cs: DataFrame) -> DataFrame:
    month = F.date_format(col("Dispatch_Date"), "yyyy-MM")
    on_time_undamaged = F.when((col("Delivery_Accuracy_Flag") == 1) & col("Damage_Flag").isNotNull()
                               & (col("Damage_Flag") != 1), 1).otherwise(0)
    return (cs.groupBy("Warehouse_ID", month.alias("month"))
            .agg(rows().alias("total_shipments"),
                 F.sum(on_time_undamaged).cast("bigint").alias("on_time_undamaged"),
                 F.sum(late()).cast("bigint").alias("late_shipments"),
                 F.sum(damaged()).cast("bigint").alias("damaged_shipments"),
                 F.avg(on_time()).alias("on_time_rate"),
                 F.avg(damaged()).alias("damage_rate")))


def monthly_trend(cs: DataFrame) -> DataFrame:
    return (cs.where(col("Warehouse_ID").isNotNull() & col("Dispatch_Date").isNotNull())
            .groupBy("Warehouse_ID", F.trunc(col("Dispatch_Date"), "month").alias("month_start"))
            .agg(F.avg(on_time()).alias("on_time_rate"), F.avg(damaged()).alias("damage_rate"),
                 rows().alias("total_shipments")))


def warehouse_delay(cs: DataFrame) -> DataFrame:
    return (cs.where(col("Warehouse_ID").isNotNull()).groupBy("Warehouse_ID")
            .agg(F.avg("Delivery_Delay_Days").alias("avg_delay_days"), rows().alias("total_shipments")))


def weight_cost_relation(cs: DataFrame) -> DataFrame:
    """Per on-time flag value, plus one all-rows line (flag null): counts, means, correlations.

    ``rollup`` computes the per-flag groups and the grand total in one pass;
    the group of rows whose flag is null is dropped (only the total carries a
    null flag).
    """
    late_ind = F.when(col("Weight").isNotNull(), late())
    return (cs.rollup("Delivery_Accuracy_Flag")
            .agg(F.grouping_id().alias("__g"), rows().alias("shipments"),
                 F.avg("Weight").alias("avg_weight"), F.avg("Shipment_Cost").alias("avg_cost"),
                 pearson(col("Weight"), col("Shipment_Cost")).alias("r_weight_cost"),
                 pearson(col("Weight"), late_ind).alias("r_weight_late"))
            .where((F.col("__g") == 1) | col("Delivery_Accuracy_Flag").isNotNull())
            .drop("__g"))


def approx_carrier_reach(cs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts (relative standard deviation ``rsd``)."""
    return (cs.where(col("Carrier_Name").isNotNull()).groupBy("Carrier_Name")
            .agg(rows().alias("shipments"),
                 F.approx_count_distinct("Warehouse_ID", rsd).cast("bigint").alias("approx_warehouses"),
                 F.approx_count_distinct("Shipment_ID", rsd).cast("bigint").alias("approx_shipment_ids")))


def region_cost_reliability(cs: DataFrame) -> DataFrame:
    return (cs.where(col("Destination_Region").isNotNull()).groupBy("Destination_Region")
            .agg(F.avg("Shipment_Cost").alias("avg_shipment_cost"),
                 F.avg(col("Delivery_Accuracy_Flag").cast("double")).alias("on_time_rate"),
                 rows().alias("shipments")))


RISK_KEYS = ["Warehouse_ID", "Destination_Region", "Carrier_Name", "Delivery_Mode"]


def risk_hotspots(cs: DataFrame) -> DataFrame:
    return (cs.groupBy(*RISK_KEYS)
            .agg(rows().alias("total_shipments"), F.avg(late()).alias("inaccuracy_rate"),
                 F.avg(damaged()).alias("damage_rate")))


def risk_combinations(cs: DataFrame) -> DataFrame:
    """Per fully keyed combination: 1 - mean flag and mean damage flag (non-null values)."""
    keyed = cs.where(reduce(lambda a, b: a & b, [col(k).isNotNull() for k in RISK_KEYS]))
    return (keyed.groupBy(*RISK_KEYS)
            .agg((1 - F.avg(col("Delivery_Accuracy_Flag").cast("double"))).alias("inaccuracy_rate"),
                 F.avg(col("Damage_Flag").cast("double")).alias("damage_rate")))


def risk_top10(cs: DataFrame, k: int = 10) -> DataFrame:
    order = [("inaccuracy_rate", True), ("damage_rate", True)] + [(c, False) for c in RISK_KEYS]
    return top_k(risk_combinations(cs), order, k).select(
        "rank", *RISK_KEYS, "inaccuracy_rate", "damage_rate")


def warehouse_damage_bar(cs: DataFrame) -> DataFrame:
    return (risk_combinations(cs).groupBy("Warehouse_ID")
            .agg(F.avg("damage_rate").alias("mean_damage_rate"), rows().alias("combinations")))


def cost_per_on_time(cs: DataFrame, k: int = 5) -> DataFrame:
    per_w = (cs.groupBy("Warehouse_ID")
             .agg(F.sum("Shipment_Cost").alias("total_cost"), rows().alias("shipments"),
                  F.sum(on_time()).cast("bigint").alias("on_time_shipments"))
             .withColumn("cost_per_on_time", F.try_divide(F.col("total_cost"),
                                                          F.col("on_time_shipments").cast("double"))))
    marked = mark_top_k(per_w, [("cost_per_on_time", True), ("Warehouse_ID", False)], k,
                        key="Warehouse_ID", rank_col="top5_rank",
                        eligible=col("Warehouse_ID").isNotNull())
    return marked.select("Warehouse_ID", "total_cost", "shipments", "on_time_shipments",
                         "cost_per_on_time", "top5_rank")


def region_kpis(cs: DataFrame, region: str, start, end) -> DataFrame:
    """KPIs of one region over an inclusive dispatch-date range (no row when nothing matches)."""
    return (cs.where((col("Destination_Region") == F.lit(region))
                     & col("Dispatch_Date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .groupBy("Destination_Region")
            .agg(F.avg("Delivery_Time_Days").alias("avg_delivery_days"),
                 F.avg("Shipment_Cost").alias("avg_shipment_cost"),
                 F.avg(on_time()).alias("on_time_rate"), F.avg(damaged()).alias("damage_rate"),
                 rows().alias("total_shipments")))

