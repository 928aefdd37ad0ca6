"""Warehouse capacity, efficiency and service reports.

The plants table is small next to shipments and inventory records, but it
grows with the data, so joins to it are plain joins: adaptive execution turns
them into broadcast joins when the measured plant side is under the
broadcast threshold, and keeps a shuffle join otherwise. Shipments and
records are always aggregated to one row per warehouse before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.exprs import col, flag_is, flag_not_one, rows
from cargolens.functions.quantiles import exact_quantiles
from cargolens.functions.ranking import mark_top_k, rank_by, top_k
from cargolens.session import materialize



def on_time():
    return flag_is("Delivery_Accuracy_Flag", 1)


def late():
    return flag_not_one("Delivery_Accuracy_Flag")


def damaged():
    return flag_is("Damage_Flag", 1)


def _shipping_warehouses(cs: DataFrame) -> DataFrame:
    return cs.where(col("Warehouse_ID").isNotNull())


def warehouse_quality(cs: DataFrame, cp: DataFrame) -> DataFrame:
    per_w = (_shipping_warehouses(cs).groupBy("Warehouse_ID")
             .agg(rows().alias("total_shipments"), F.avg(on_time()).alias("on_time_rate"),
                  F.avg(late()).alias("late_rate"), F.avg(damaged()).alias("damage_rate")))
    plant = cp.select("Warehouse_ID", "Inventory_Turnover_Ratio", "Order_Fulfilment_Rate",
                      "Warehouse_Utilization_Pct", "Operational_Cost_Per_Day")
    return per_w.join(plant, "Warehouse_ID", "left")


def shipment_counts(cs: DataFrame) -> DataFrame:
    """Per warehouse: shipment rows and rows with a known status (null id matches nothing)."""
    return (_shipping_warehouses(cs).groupBy("Warehouse_ID")
            .agg(rows().alias("__rows"), F.count("Shipment_Status").cast("bigint").alias("__with_status"),
                 F.sum("Shipment_Cost").alias("__cost")))


def shipment_inventory_ratio(cs: DataFrame, cp: DataFrame) -> DataFrame:
    j = cp.select("Warehouse_ID", "Current_Inventory_Units").join(shipment_counts(cs), "Warehouse_ID", "left")
    total = F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint")
    return j.select("Warehouse_ID", "Current_Inventory_Units", total.alias("total_shipments"),
                    F.try_divide(total.cast("double"),
                                 F.nullif(F.col("Current_Inventory_Units"), F.lit(0)).cast("double"))
                    .alias("shipments_per_inventory_unit"))


def monthly_ship_inventory_ratio(cs: DataFrame, cp: DataFrame) -> DataFrame:
    monthly = (cs.where(col("Warehouse_ID").isNotNull() & col("Dispatch_Date").isNotNull())
               .groupBy("Warehouse_ID", F.last_day(col("Dispatch_Date")).alias("month_end"))
               .agg(rows().alias("monthly_shipments")))
    j = monthly.join(cp.select("Warehouse_ID", "Current_Inventory_Units"), "Warehouse_ID", "left")
    return j.select("Warehouse_ID", "month_end", "monthly_shipments", "Current_Inventory_Units",
                    F.try_divide(F.col("monthly_shipments").cast("double"),
                                 F.nullif(F.col("Current_Inventory_Units"), F.lit(0)).cast("double"))
                    .alias("ratio"))


def _median(df: DataFrame, column: str):
    entry = exact_quantiles(df, [column], [0.5]).get((column,))
    return None if entry is None else entry[0.5]


def _quadrant(x: str, y: str, mx, my, x_label: str, y_label: str):
    if mx is None or my is None:
        return F.lit(None).cast("string")
    hx = F.when(F.col(x) > F.lit(mx), "high").otherwise("low")
    hy = F.when(F.col(y) > F.lit(my), "high").otherwise("low")
    return F.when(F.col(x).isNotNull() & F.col(y).isNotNull(),
                  F.concat(hx, F.lit(f"_{x_label}_"), hy, F.lit(f"_{y_label}")))


def turnover_on_time_quadrants(cs: DataFrame, cp: DataFrame) -> DataFrame:
    per_w = (_shipping_warehouses(cs).groupBy("Warehouse_ID")
             .agg(F.avg(col("Delivery_Accuracy_Flag").cast("double")).alias("on_time_rate")))
    j = materialize(per_w.join(cp.select("Warehouse_ID", F.col("Inventory_Turnover_Ratio").alias("turnover")),
                               "Warehouse_ID", "left").select("Warehouse_ID", "turnover", "on_time_rate"))
    mt, mo = _median(j, "turnover"), _median(j, "on_time_rate")
    return j.withColumn("quadrant", _quadrant("turnover", "on_time_rate", mt, mo, "turnover", "on_time"))


def best_practice(ci: DataFrame, cp: DataFrame, k: int = 5) -> DataFrame:
    per_w = (ci.where(col("Warehouse_ID").isNotNull()).groupBy("Warehouse_ID")
             .agg(F.avg("Stockout_Days").alias("avg_stockout_days")))
    j = materialize(per_w.join(cp.select("Warehouse_ID", F.col("Inventory_Turnover_Ratio").alias("turnover")),
                               "Warehouse_ID", "left").select("Warehouse_ID", "turnover", "avg_stockout_days"))
    mt, ms = _median(j, "turnover"), _median(j, "avg_stockout_days")
    marked = mark_top_k(j, [("turnover", True), ("avg_stockout_days", False), ("Warehouse_ID", False)], k,
                        key="Warehouse_ID", rank_col="top5_rank")
    return marked.select("Warehouse_ID", "turnover", "avg_stockout_days", "top5_rank",
                         _quadrant("turnover", "avg_stockout_days", mt, ms, "turnover", "stockout")
                         .alias("quadrant"))


def stockout_late(ci: DataFrame, cs: DataFrame) -> DataFrame:
    stock = (ci.where(col("Warehouse_ID").isNotNull()).groupBy("Warehouse_ID")
             .agg(F.avg("Stockout_Days").alias("avg_stockout_days")))
    late = (_shipping_warehouses(cs).groupBy("Warehouse_ID")
            .agg((1 - F.avg(col("Delivery_Accuracy_Flag").cast("double"))).alias("late_rate")))
    return stock.join(late, "Warehouse_ID", "left")


def stockout_vs_problems(cs: DataFrame, ci: DataFrame) -> DataFrame:
    """Per (warehouse, dispatch day) over shipments paired with every record of the warehouse.

    Eager aggregation: a shipment pairs with nI records (kept once when nI = 0),
    so pair counts are shipment counts times greatest(nI, 1), and the largest
    stockout of the pairs is the warehouse's largest record stockout.
    """
    per_day = (cs.groupBy("Warehouse_ID", F.col("Dispatch_Date").alias("ship_date"))
               .agg(rows().alias("n"),
                    F.sum(F.when((col("Shipment_Status") == 1) | (late() == 1), 1).otherwise(0))
                    .cast("bigint").alias("p")))
    per_w = (ci.where(col("Warehouse_ID").isNotNull()).groupBy("Warehouse_ID")
             .agg(rows().alias("n_records"), F.max("Stockout_Days").alias("max_stockout")))
    j = per_day.join(per_w, "Warehouse_ID", "left")
    mult = F.greatest(F.coalesce(F.col("n_records"), F.lit(0)), F.lit(1))
    return j.select("Warehouse_ID", "ship_date", (F.col("n") * mult).cast("bigint").alias("total_shipments"),
                    (F.col("p") * mult).cast("bigint").alias("problem_shipments"),
                    F.col("max_stockout").alias("stockout_days_that_day"))


def high_util_daily_shipments(cp: DataFrame, cs: DataFrame, day, threshold: float = 85.0) -> DataFrame:
    daily = (cs.where(col("Dispatch_Date") == F.lit(day).cast("date")).groupBy("Warehouse_ID")
             .agg(rows().alias("__n")))
    hot = cp.where(col("Warehouse_Utilization_Pct") > threshold)
    return (hot.join(daily, "Warehouse_ID", "left")
            .select("Warehouse_ID", "Warehouse_Utilization_Pct", "Warehouse_Capacity_Units",
                    "Current_Inventory_Units", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
                    .alias("daily_shipments")))


def plant_efficiency_view(cp: DataFrame) -> DataFrame:
    """Plants with utilisation and fulfilment ranks (1 + plants strictly better)."""
    base = cp.select("Warehouse_ID", "Warehouse_Utilization_Pct", "Labour_Hours_Per_Day",
                     "Operational_Cost_Per_Day", "Order_Fulfilment_Rate", "Avg_Pick_Pack_Time_Min")
    ranked = rank_by(base, [("Warehouse_Utilization_Pct", True)], "__u")
    ranked = rank_by(ranked, [("Order_Fulfilment_Rate", True), ("Avg_Pick_Pack_Time_Min", False)], "__f")
    ranked = rank_by(ranked, [("Order_Fulfilment_Rate", True)], "__fr")
    util_rank = F.when(F.col("Warehouse_Utilization_Pct").isNotNull(), F.col("__u"))
    # A null rate is never beaten; a null pick-pack time is only beaten on rate.
    ful_rank = (F.when(F.col("Order_Fulfilment_Rate").isNull(), F.lit(1))
                .when(F.col("Avg_Pick_Pack_Time_Min").isNull(), F.col("__fr"))
                .otherwise(F.col("__f")))
    return ranked.select(*base.columns, util_rank.cast("int").alias("util_rank"),
                         ful_rank.cast("int").alias("fulfilment_rank"))


def best_fulfilment_top5(cp: DataFrame, k: int = 5) -> DataFrame:
    order = [("Order_Fulfilment_Rate", True), ("Avg_Pick_Pack_Time_Min", False), ("Warehouse_ID", False)]
    return top_k(cp.select("Warehouse_ID", "Order_Fulfilment_Rate", "Avg_Pick_Pack_Time_Min"), order, k).select(
        "rank", "Warehouse_ID", "Order_Fulfilment_Rate", "Avg_Pick_Pack_Time_Min")


def capacity_volume(cp: DataFrame, cs: DataFrame) -> DataFrame:
    j = cp.select("Warehouse_ID", "Warehouse_Capacity_Units", "Current_Inventory_Units") \
        .join(shipment_counts(cs), "Warehouse_ID", "left")
    return j.select("Warehouse_ID", "Warehouse_Capacity_Units", "Current_Inventory_Units",
                    F.coalesce(F.col("__with_status"), F.lit(0)).cast("bigint").alias("shipments_with_status"),
                    F.col("__rows").cast("bigint").alias("total_shipments"))


def opcost_fulfilment_month(cp: DataFrame, cs: DataFrame) -> DataFrame:
    """Per warehouse and month number shipped: the plant's operating cost and fulfilment.

    Every paired row carries the plant's values, so their mean is the plant
    value: distinct (warehouse, month) pairs are joined to the plants.
    """
    months = cs.select("Warehouse_ID", F.month(col("Dispatch_Date")).alias("month")).distinct()
    return (months.join(cp.select("Warehouse_ID", "Operational_Cost_Per_Day", "Order_Fulfilment_Rate"),
                        "Warehouse_ID", "inner")
            .select("Warehouse_ID", F.col("month").cast("int").alias("month"),
                    F.col("Operational_Cost_Per_Day").alias("avg_operational_cost"),
                    F.col("Order_Fulfilment_Rate").alias("avg_fulfilment_rate")))


def warehouse_cost_per_shipment(cp: DataFrame, cs: DataFrame) -> DataFrame:
    j = cp.select("Warehouse_ID", "Operational_Cost_Per_Day").join(shipment_counts(cs), "Warehouse_ID", "left")
    n = F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("__cost"), F.lit(0.0))
    nz = F.nullif(n, F.lit(0)).cast("double")
    return j.select("Warehouse_ID", "Operational_Cost_Per_Day", total.alias("total_shipment_cost"),
                    n.alias("shipment_count"),
                    F.try_divide(F.col("Operational_Cost_Per_Day") + total, nz).alias("cost_per_shipment"),
                    F.try_divide(total, nz).alias("avg_shipment_cost"),
                    F.when(n == 0, "Inactive").otherwise("Active").alias("status"))


def under_utilised(cp: DataFrame, threshold: float = 60.0) -> DataFrame:
    return cp.where(col("Warehouse_Utilization_Pct") < threshold).select(
        "Warehouse_ID", "Warehouse_Utilization_Pct", "Warehouse_Capacity_Units", "Current_Inventory_Units")


def util_band_cost(cp: DataFrame) -> DataFrame:
    u = col("Warehouse_Utilization_Pct")
    band = (F.when(u < 50, "0-50").when(u < 70, "50-70").when(u < 85, "70-85").when(u >= 85, "85+"))
    return (cp.groupBy(band.alias("band"))
            .agg(rows().alias("warehouses"), F.avg("Operational_Cost_Per_Day").alias("avg_operational_cost")))


def _stockout_per_warehouse(ci: DataFrame) -> DataFrame:
    return (ci.where(col("Warehouse_ID").isNotNull()).groupBy("Warehouse_ID")
            .agg(F.sum("Stockout_Days").alias("__sum"), F.avg("Stockout_Days").alias("__avg")))


def turnover_service(cp: DataFrame, ci: DataFrame) -> DataFrame:
    j = cp.select("Warehouse_ID", "Inventory_Turnover_Ratio", "Order_Fulfilment_Rate") \
        .join(_stockout_per_warehouse(ci), "Warehouse_ID", "left")
    return j.select("Warehouse_ID", "Inventory_Turnover_Ratio", "Order_Fulfilment_Rate",
                    F.coalesce(F.col("__sum"), F.lit(0.0)).alias("total_stockout_days"),
                    F.col("__avg").alias("avg_stockout_days"))


def best_profile(cp: DataFrame, ci: DataFrame) -> DataFrame:
    """Plants beating the all-plant mean turnover and mean fulfilment (scalar subqueries)."""
    avg_t = cp.agg(F.avg("Inventory_Turnover_Ratio")).scalar()
    avg_f = cp.agg(F.avg("Order_Fulfilment_Rate")).scalar()
    return (turnover_service(cp, ci)
            .where((F.col("Inventory_Turnover_Ratio") > avg_t) & (F.col("Order_Fulfilment_Rate") > avg_f))
            .select("Warehouse_ID", "Inventory_Turnover_Ratio", "Order_Fulfilment_Rate", "total_stockout_days"))
