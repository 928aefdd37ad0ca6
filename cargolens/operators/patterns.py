"""Combinations of shipment facts that go with bad deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.exprs import flag_is, flag_not_one, rows

FACTS = ["Warehouse_ID", "Destination_Region", "Carrier_Name", "Delivery_Mode"]


def bad_delivery_patterns(cs: DataFrame, min_shipments: int = 20) -> DataFrame:
    """Count and bad share of every combination of one to four facts with at least ``min_shipments`` shipments.

    ``lift`` compares a combination's bad share with the highest one among the combinations that leave out one
    of its facts, so it is above 1 only where the facts together do more harm than any part of them. A shipment is
    bad if late or damaged. Facts left out are null. Shipments are counted by all four facts first, and the
    combinations are summed from those counts.
    """
    bad = F.greatest(flag_not_one("Delivery_Accuracy_Flag"), flag_is("Damage_Flag", 1))
    base = cs.groupBy(*FACTS).agg(rows().alias("n"), F.sum(bad).alias("bad"))
    cells = base.cube(*FACTS).agg(F.grouping_id().cast("int").alias("free"), F.sum("n").alias("total_shipments"),
                                  F.sum("bad").alias("bad_shipments"))
    bits = {fact: 1 << (len(FACTS) - 1 - i) for i, fact in enumerate(FACTS)}
    fixed = {fact: F.col("free").bitwiseAND(bit) == 0 for fact, bit in bits.items()}
    cells = (cells.where(reduce(lambda a, b: a & b, [~fixed[f] | F.col(f).isNotNull() for f in FACTS]))
             .where(F.col("total_shipments") >= min_shipments)
             .withColumn("bad_rate", F.col("bad_shipments") / F.col("total_shipments")))
    # A parent has at least as many shipments, so it is never missing here.
    key = [F.coalesce(fact, F.lit("")).alias(f"key_{fact}") for fact in FACTS]
    parents = cells.select(F.col("free").alias("parent"), *key, F.col("bad_rate").alias("parent_rate"))
    less = F.explode(F.array_compact(F.array(*[F.when(fixed[f], F.lit(bit)) for f, bit in bits.items()]))).alias("left_out")
    links = cells.where(F.col("free") < (1 << len(FACTS)) - 1).select("*", less)
    links = links.select("*", (F.col("free") + F.col("left_out")).alias("parent"), *[
        F.when(F.col("left_out") == bit, "").otherwise(F.coalesce(fact, F.lit(""))).alias(f"key_{fact}") for fact, bit in bits.items()])
    found = (links.join(parents, ["parent", *[f"key_{fact}" for fact in FACTS]])
             .groupBy("free", *FACTS, "total_shipments", "bad_shipments", "bad_rate").agg(F.max("parent_rate").alias("parent_rate")))
    return found.select(*FACTS, (len(FACTS) - F.bit_count("free")).cast("int").alias("facts"), "total_shipments", "bad_shipments",
                        "bad_rate", F.try_divide("bad_rate", "parent_rate").alias("lift"))
