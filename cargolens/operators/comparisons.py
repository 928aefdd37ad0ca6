"""Fair comparisons of delivery service: carriers on equal lanes, costly against cheap shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.exprs import col, count_where, rows
from cargolens.functions.ranking import cumulative_sums
from cargolens.functions.stats import normal_upper_tail
from cargolens.operators.delivery import damaged, late, on_time
from cargolens.session import materialize

LANE = ["Warehouse_ID", "Destination_Region"]


def carrier_consistency(cs: DataFrame) -> DataFrame:
    """Per carrier: on how many lanes it is worse than the lane's average, and actual over expected bad shipments.

    A lane is a warehouse and region pair. A carrier that mostly serves difficult lanes has a high
    late rate but a ratio near 1. Shipments are first reduced to one row per carrier and lane.
    """
    own = (cs.where(col("Carrier_Name").isNotNull() & col("Warehouse_ID").isNotNull() & col("Destination_Region").isNotNull())
           .groupBy("Carrier_Name", *LANE)
           .agg(rows().alias("n"), F.sum(late()).alias("late"), F.sum(damaged()).alias("damage")))
    lanes = own.groupBy(*LANE).agg(*[F.sum(c).alias(f"lane_{c}") for c in ("n", "late", "damage")])

    def against_lane(kind: str) -> list[Column]:
        worse = F.col(kind) * F.col("lane_n") > F.col(f"lane_{kind}") * F.col("n")
        expected = F.sum(F.col("n") * F.col(f"lane_{kind}") / F.col("lane_n"))
        return [count_where(worse).alias(f"{kind}_worse_lanes"),
                F.try_divide(F.sum(kind).cast("double"), expected).alias(f"{kind}_ratio")]

    return own.join(lanes, LANE).groupBy("Carrier_Name").agg(
        F.sum("n").alias("total_shipments"), rows().alias("lanes"), *against_lane("late"), *against_lane("damage"))


def cost_reliability_test(cs: DataFrame, significance: float = 0.05) -> DataFrame:
    """One-sided two-proportion z-test of on-time shares above and up to the median cost.

    One row per region (level ``region``) and per region and warehouse (level ``route``). Medians are exact: shipments
    are counted by group and cost first, so many at one cost are one row; these rows are sorted over the whole cluster, and
    those that hold the middle positions of each group are picked.
    """
    group = ["level", "Destination_Region", "place"]
    known = cs.where(col("Destination_Region").isNotNull() & col("Delivery_Accuracy_Flag").isNotNull())
    measures = ["Shipment_Cost", on_time().alias("on_time")]
    both = (known.select(F.lit("region").alias("level"), "Destination_Region", F.lit("").alias("place"), *measures)
            .unionAll(known.where(col("Warehouse_ID").isNotNull())
                      .select(F.lit("route"), "Destination_Region", "Warehouse_ID", *measures)))
    by_cost = both.groupBy(*group, "Shipment_Cost").agg(rows().alias("shipments"), F.sum("on_time").alias("on_time"))
    placed = materialize(cumulative_sums(by_cost, [(c, False) for c in [*group, "Shipment_Cost"]], ["shipments"])
                         .withColumn("position", F.col("cum_shipments") - F.col("shipments") + 1))
    ends = placed.groupBy(*group).agg(F.min("position").alias("first"), F.max("cum_shipments").alias("last"))
    middle = ((F.col("position") <= F.ceil((F.col("first") + F.col("last")) / 2))
              & (F.col("cum_shipments") >= F.floor((F.col("first") + F.col("last")) / 2)))
    medians = placed.join(ends, group).where(middle).groupBy(*group).agg(F.avg("Shipment_Cost").alias("median_cost"))

    costly = F.col("Shipment_Cost") > F.col("median_cost")

    def total(name: str, of: Column) -> Column:
        return F.sum(F.when(of, F.col(name)).otherwise(0))

    counts = placed.join(medians, group).groupBy(*group, "median_cost").agg(
        total("shipments", costly).alias("costly_shipments"), total("shipments", ~costly).alias("cheap_shipments"),
        F.try_divide(total("on_time", costly), total("shipments", costly)).alias("costly_on_time_rate"),
        F.try_divide(total("on_time", ~costly), total("shipments", ~costly)).alias("cheap_on_time_rate"),
        (F.sum("on_time") / F.sum("shipments")).alias("share"))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) * (F.try_divide(F.lit(1.0), F.col("costly_shipments"))
                                                           + F.try_divide(F.lit(1.0), F.col("cheap_shipments"))))
    return (counts.withColumn("z", F.try_divide(F.col("costly_on_time_rate") - F.col("cheap_on_time_rate"), error))
            .withColumn("p_value", F.when(F.col("z").isNotNull(), normal_upper_tail(F.col("z"))))
            .select("level", "Destination_Region", F.when(F.col("level") == "route", F.col("place")).alias("Warehouse_ID"),
                    "median_cost", "costly_shipments", "cheap_shipments", "costly_on_time_rate", "cheap_on_time_rate", "z",
                    "p_value", F.coalesce(F.col("p_value") < significance, F.lit(False)).alias("worth_paying")))
