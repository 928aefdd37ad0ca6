"""What the inventory was at earlier moments, told from its stream of changes.

At any moment a warehouse's inventory is the set of records inserted by then, each with the values of its latest
change so far (``changed_at``, then ``change_id``). Re-sent copies of a change alter nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.exprs import flag_is, flag_not_one, share

DAY_MICROS = 86_400 * 10**6


def _moment(at: dt.datetime):
    """A moment in the session's time zone, as the stored ones are read."""
    return F.lit(at.isoformat(" ")).cast("timestamp")


def stockout_at_dispatch(cs: DataFrame, changes: DataFrame) -> DataFrame:
    """Late and cancelled shares of shipments sent with and without stockouts, per warehouse.

    A shipment meets its warehouse's inventory at the end of its dispatch day, of which some share is out of stock.
    That share weighs the shipment among those sent with a stockout, the rest among those sent without. Changes
    and shipments are summed by warehouse and day before they meet, so a busy warehouse is a few hundred
    rows like any other.
    """
    day = F.to_date("changed_at").alias("day")
    daily = changes.groupBy("record_id", day).agg(
        F.max(F.col("change_type") == "insert").alias("insert"),
        F.max(F.struct("changed_at", "change_id", "Warehouse_ID", "Stockout_Days")).alias("latest"))
    record = Window.partitionBy("record_id").orderBy("day")
    states = (daily.withColumn("inserted", F.max("insert").over(record)).withColumn("until", F.lead("day").over(record))
              .where("inserted"))
    # A state joins its warehouse's totals on the day it begins and leaves them on the day of the next change.
    out = F.when(F.col("latest.Stockout_Days") > 0, 1).otherwise(0)
    moves = states.select(F.col("latest.Warehouse_ID").alias("Warehouse_ID"), out.alias("out"), F.explode(F.array(
        F.struct("day", F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))).alias("move"))
    moves = moves.select("Warehouse_ID", "move.day", F.col("move.sign").alias("records"),
                         (F.col("move.sign") * F.col("out")).alias("out"), *[F.lit(0).alias(c) for c in ("sent", "late", "cancelled")])
    sent = cs.select("Warehouse_ID", F.col("Dispatch_Date").alias("day"), F.lit(0).alias("records"), F.lit(0).alias("out"),
                     F.lit(1).alias("sent"), flag_not_one("Delivery_Accuracy_Flag").alias("late"),
                     flag_is("Shipment_Status", 1).alias("cancelled"))
    days = (moves.unionByName(sent).where("Warehouse_ID is not null and day is not null").groupBy("Warehouse_ID", "day")
            .agg(*[F.sum(c).alias(c) for c in ("records", "out", "sent", "late", "cancelled")]))
    so_far = Window.partitionBy("Warehouse_ID").orderBy("day")
    days = days.withColumns({c: F.sum(c).over(so_far) for c in ("records", "out")}).where("sent > 0")
    with_out = share(F.col("out"), F.col("records"))
    without = share(F.col("records") - F.col("out"), F.col("records"))
    part = lambda count, weight: F.sum(F.col(count) * weight)
    return days.groupBy("Warehouse_ID").agg(
        F.sum("sent").alias("total_shipments"), F.sum(F.when(F.col("records") > 0, F.col("sent")).otherwise(0)).alias("known_shipments"),
        share(part("sent", with_out), F.sum(F.when(F.col("records") > 0, F.col("sent")))).alias("avg_stockout_share"),
        *[share(part(count, weight), part("sent", weight)).alias(f"{count}_rate_{name}")
          for count in ("late", "cancelled") for name, weight in (("stockout", with_out), ("stocked", without))])


def time_below_reorder(changes: DataFrame, end: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Days that inventory records spend in each warehouse and category, and how many of them below the reorder level.

    Counts time rather than changes, so a record that changes often weighs no more than one that rests. States
    that still hold at ``end`` are counted up to it. The next change is looked for within the day first and
    then among the record's days, which keeps records with very many changes apart.
    """
    at = F.unix_micros("changed_at")
    changes = (changes.where(F.col("changed_at") < _moment(end))
               .select("record_id", "change_id", "Warehouse_ID", "Category", at.alias("at"), F.to_date("changed_at").alias("day"),
                       (F.col("change_type") == "insert").alias("insert"),
                       F.coalesce(F.col("Stock_On_Hand") < F.col("Reorder_Level"), F.lit(False)).alias("below")))
    record = Window.partitionBy("record_id")
    days = (changes.groupBy("record_id", "day").agg(F.min("at").alias("first"), F.min(F.when(F.col("insert"), F.col("at"))).alias("inserted"))
            .select("record_id", "day", F.lead("first").over(record.orderBy("day")).alias("next_day"), F.min("inserted").over(record).alias("inserted")))
    in_day = Window.partitionBy("record_id", "day").orderBy("at", "change_id")
    states = changes.withColumn("next", F.lead("at").over(in_day)).join(days, ["record_id", "day"]).where("at >= inserted")
    held = F.coalesce("next", "next_day", F.unix_micros(_moment(end))) - F.col("at")
    return (states.groupBy("Warehouse_ID", "Category")
            .agg(F.sum(held).alias("held"), F.sum(F.when(F.col("below"), held).otherwise(0)).alias("below")).where("held > 0")
            .select("Warehouse_ID", "Category", (F.col("held") / DAY_MICROS).alias("record_days"),
                    (F.col("below") / DAY_MICROS).alias("below_days"), (F.col("below") / F.col("held")).alias("below_share")))
