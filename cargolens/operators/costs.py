"""Logistics cost reports: daily cost per warehouse, unit costs, carrying plus transport.

Each report aggregates shipments and inventory records to per-warehouse (or
per warehouse and day) rows before any join, so no join ever sees a raw
shipment or record row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.exprs import col, rows



def carry():
    """Stock held times unit carrying cost (null when either is missing)."""
    return col("Stock_On_Hand") * col("Carrying_Cost_Per_Unit")


def carrying_per_warehouse(ci: DataFrame) -> DataFrame:
    """Per warehouse: number of records and summed stock x unit cost (null products skipped)."""
    return (ci.where(col("Warehouse_ID").isNotNull()).groupBy("Warehouse_ID")
            .agg(rows().alias("records"), F.coalesce(F.sum(carry()), F.lit(0.0)).alias("carrying_cost")))


def shipment_cost_per_day(cs: DataFrame) -> DataFrame:
    return (cs.where(col("Warehouse_ID").isNotNull())
            .groupBy("Warehouse_ID", F.col("Dispatch_Date").alias("ship_date"))
            .agg(F.coalesce(F.sum("Shipment_Cost"), F.lit(0.0)).alias("shipment_cost")))


def daily_logistics_cost(cp: DataFrame, ci: DataFrame, cs: DataFrame) -> DataFrame:
    """Per plant and dispatch day: operating + carrying + that day's shipment cost."""
    plants = cp.select("Warehouse_ID", F.col("Operational_Cost_Per_Day").alias("operational_cost"))
    carrying = carrying_per_warehouse(ci).select("Warehouse_ID", "carrying_cost")
    j = (plants.join(carrying, "Warehouse_ID", "left")
         .join(shipment_cost_per_day(cs), "Warehouse_ID", "left"))
    carry = F.coalesce(F.col("carrying_cost"), F.lit(0.0))
    ship = F.coalesce(F.col("shipment_cost"), F.lit(0.0))
    return j.select("Warehouse_ID", "ship_date", "operational_cost", carry.alias("carrying_cost"),
                    ship.alias("shipment_cost"), (F.col("operational_cost") + carry + ship).alias("total_cost"))


def total_daily_cost(cp: DataFrame, ci: DataFrame, cs: DataFrame) -> DataFrame:
    """Per plant: operating cost + carrying cost + mean daily shipment cost (null if a part is missing)."""
    carrying = carrying_per_warehouse(ci).select("Warehouse_ID", F.col("carrying_cost").alias("daily_carrying_cost"))
    daily = (shipment_cost_per_day(cs).where(F.col("ship_date").isNotNull())
             .groupBy("Warehouse_ID").agg(F.avg("shipment_cost").alias("avg_daily_shipment_cost")))
    j = (cp.select("Warehouse_ID", "Warehouse_Utilization_Pct", "Operational_Cost_Per_Day")
         .join(carrying, "Warehouse_ID", "left").join(daily, "Warehouse_ID", "left"))
    return j.withColumn("total_daily_logistics_cost",
                        F.col("Operational_Cost_Per_Day") + F.col("daily_carrying_cost")
                        + F.col("avg_daily_shipment_cost"))


def unit_costs(cs: DataFrame) -> DataFrame:
    return (cs.groupBy("Warehouse_ID", "Destination_Region")
            .agg(F.sum("Shipment_Cost").alias("total_cost"), F.sum("Weight").alias("total_weight"),
                 rows().alias("shipments"))
            .withColumn("cost_per_shipment", F.try_divide(F.col("total_cost"), F.col("shipments").cast("double")))
            .withColumn("cost_per_kg", F.try_divide(F.col("total_cost"), F.nullif(F.col("total_weight"),
                                                                                  F.lit(0.0)))))


def carry_plus_transport(ci: DataFrame, cs: DataFrame) -> DataFrame:
    """Per (warehouse, category, region): carrying cost + mean transport cost per kg.

    Both sides are aggregated first (per warehouse and category, per warehouse
    and region); the join then pairs only the few categories and regions of
    each warehouse.
    """
    carrying = (ci.where(col("Warehouse_ID").isNotNull()).groupBy("Warehouse_ID", "Category")
                .agg(F.sum(carry()).alias("carrying_cost")))
    per_kg = F.when(col("Weight").isNotNull() & (col("Weight") != 0), col("Shipment_Cost") / col("Weight"))
    transport = (cs.where(col("Warehouse_ID").isNotNull()).groupBy("Warehouse_ID", "Destination_Region")
                 .agg(F.avg(per_kg).alias("transport_cost_per_kg")))
    return (carrying.join(transport, "Warehouse_ID", "inner")
            .select("Warehouse_ID", "Category", "Destination_Region", "carrying_cost", "transport_cost_per_kg",
                    (F.col("carrying_cost") + F.col("transport_cost_per_kg")).alias("combined")))


def daily_cost_for_days(cp: DataFrame, ci: DataFrame, cs: DataFrame, days) -> DataFrame:
    """Total logistics cost per plant for each day in ``days`` (a list of dates).

    One row per plant and requested day, including days without shipments;
    DECIMAL(18,2), rounded half away from zero. ``days`` comes from the run
    request table, so it is small and fixed in size; each plant row is
    exploded over it and shipments are filtered to those days before they
    are aggregated.
    """
    days = sorted({d for d in days if d is not None})
    if not days:
        return cp.select("Warehouse_ID", F.lit(None).cast("date").alias("cost_date"),
                         F.lit(None).cast("decimal(18,2)").alias("total_logistics_cost")).limit(0)
    # Money is summed in decimal so the cent rounding does not depend on the
    # order in which partial sums are combined.
    day_lits = [F.lit(d).cast("date") for d in days]
    ships = (cs.where(col("Dispatch_Date").isin(*day_lits) & col("Warehouse_ID").isNotNull())
             .groupBy("Warehouse_ID", F.col("Dispatch_Date").alias("cost_date"))
             .agg(F.sum(_money(col("Shipment_Cost"))).alias("__ship")))
    carrying = (ci.where(col("Warehouse_ID").isNotNull()).groupBy("Warehouse_ID")
                .agg(F.sum(_money(carry())).alias("__carry")))
    grid = cp.select("Warehouse_ID", _money(col("Operational_Cost_Per_Day")).alias("__op"),
                     F.explode(F.array(*day_lits)).alias("cost_date"))
    j = grid.join(carrying, "Warehouse_ID", "left").join(ships, ["Warehouse_ID", "cost_date"], "left")
    zero = F.lit(0).cast("decimal(38,12)")
    total = F.col("__op") + F.coalesce(F.col("__carry"), zero) + F.coalesce(F.col("__ship"), zero)
    return j.select("Warehouse_ID", "cost_date", F.round(total, 2).cast("decimal(18,2)").alias("total_logistics_cost"))


def _money(c):
    """Twelve decimals, so that the same tiny rounding in very many filled-in costs can't add up to a cent."""
    return c.cast("decimal(28,12)")
