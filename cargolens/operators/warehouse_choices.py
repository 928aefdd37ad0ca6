"""Warehouses to copy, to relieve and to fill: trade-offs, moves of stock and utilisation bands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.ranking import cumulative_sums

TRADEOFF = ["turnover", "avg_stockout_days", "damage_rate"]


def _unbeaten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The points of a partition that no other one beats. Sorted by the first measure, a point is only beaten by earlier ones."""
    kept = np.empty((0, 3))
    for batch in batches:
        points = np.concatenate([kept, np.column_stack([batch[c].to_numpy() for c in TRADEOFF])])
        points, count = points[np.lexsort((points[:, 2], points[:, 1], -points[:, 0]))], 0
        kept = np.empty_like(points)
        for point in points:
            if not (kept[:count, 1:] <= point[1:]).all(axis=1).any():
                kept[count] = point
                count += 1
        kept = kept[:count]
    yield pa.RecordBatch.from_arrays([pa.array(kept[:, i]) for i in range(3)], TRADEOFF)


def best_tradeoffs(quality: DataFrame, service: DataFrame) -> DataFrame:
    """Warehouses that no other one beats on turnover, stockout days and damage rate together.

    One beats another if it is as good on all three and better on one; equal ones don't beat each other. ``quality`` is
    ``warehouse_quality`` and ``service`` is ``turnover_service``; a warehouse that lacks a measure takes no part. Each
    partition keeps its unbeaten points, and only those meet in one task.
    """
    measures = (service.select("Warehouse_ID", F.col("Inventory_Turnover_Ratio").alias("turnover"), "avg_stockout_days")
                .join(quality.select("Warehouse_ID", "damage_rate"), "Warehouse_ID").dropna()
                .select("Warehouse_ID", *[F.col(c).cast("double").alias(c) for c in TRADEOFF]))
    schema = ", ".join(f"{c} double" for c in TRADEOFF)
    best = measures.select(*TRADEOFF).distinct().mapInArrow(_unbeaten, schema).coalesce(1).mapInArrow(_unbeaten, schema)
    return measures.join(best, TRADEOFF).select("Warehouse_ID", *TRADEOFF)


def _lined_up(places: DataFrame, units: str, emptiest_first: bool, name: str) -> DataFrame:
    """The stretch of the common line of units that each warehouse takes up, from ``start`` to before ``end``."""
    lined = cumulative_sums(places, [("Warehouse_Utilization_Pct", not emptiest_first), ("Warehouse_ID", False)], [units])
    return lined.select(F.col("Warehouse_ID").alias(f"{name}_warehouse"), (F.col(f"cum_{units}") - F.col(units)).alias(f"{name}_start"),
                        F.col(f"cum_{units}").alias(f"{name}_end"))


def volume_moves(cp: DataFrame) -> DataFrame:
    """Units that overfull warehouses (above 85 % utilisation) should hand to under-used ones (below 60 %).

    A warehouse gives what it holds above 85 % of its capacity and takes up to that limit. All surplus units are lined
    up, fullest warehouse first, and all free places, emptiest first; unit and place at the same point meet. So
    stretches that overlap make a move. They are looked for in blocks as long as an average stretch.
    """
    limit = F.expr("cast(Warehouse_Capacity_Units as long) * 85 div 100")
    spare = (cp.dropna(subset=["Warehouse_Utilization_Pct", "Warehouse_Capacity_Units", "Current_Inventory_Units"])
             .select("Warehouse_ID", "Warehouse_Utilization_Pct", (F.col("Current_Inventory_Units").cast("long") - limit).alias("surplus"))
             .withColumn("room", -F.col("surplus")))
    givers = _lined_up(spare.where("Warehouse_Utilization_Pct > 85 and surplus > 0"), "surplus", False, "from")
    takers = _lined_up(spare.where("Warehouse_Utilization_Pct < 60 and room > 0"), "room", True, "to")
    ends = givers.agg(F.max("from_end"), F.count("*")).first() + takers.agg(F.max("to_end"), F.count("*")).first()
    shared = min(ends[0] or 0, ends[2] or 0)
    block = max(1, shared // max(1, ends[1] + ends[3]))
    cut = lambda side, name: side.where(F.col(f"{name}_start") < shared).withColumn("block", F.explode(F.sequence(
        F.floor(F.col(f"{name}_start") / block), F.floor((F.least(f"{name}_end", F.lit(shared)) - 1) / block))))
    start, end = F.greatest("from_start", "to_start"), F.least("from_end", "to_end")
    return (cut(givers, "from").join(cut(takers, "to"), "block").where((start < end) & (F.floor(start / block) == F.col("block")))
            .select("from_warehouse", "to_warehouse", (end - start).alias("units")))


def best_split(sizes: np.ndarray, sums: np.ndarray, squares: np.ndarray, bands: int, least: float) -> list[int] | None:
    """Ends of the ``bands`` runs of points with the least summed squared distance from each run's mean.

    Points come as counts, sums and sums of squares; each run holds at least ``least`` of what is counted. None if
    no such split exists.
    """
    n, s, q = (np.concatenate([[0], np.cumsum(v)]) for v in (sizes, sums, squares))
    points = len(sizes)
    cost, came = np.where(np.arange(points + 1) == 0, 0.0, np.inf), []
    for _ in range(bands):
        now, source = np.full(points + 1, np.inf), np.zeros(points + 1, int)
        for end in range(1, points + 1):
            held = n[end] - n[:end]
            total = cost[:end] + np.where(held >= least, q[end] - q[:end] - (s[end] - s[:end]) ** 2 / held, np.inf)
            source[end] = total.argmin()
            now[end] = total[source[end]]
        cost = now
        came.append(source)
    if not np.isfinite(cost[points]):
        return None
    ends = [points]
    for source in reversed(came):
        ends.append(int(source[ends[-1]]))
    return ends[-2::-1]


def utilisation_bands(spark: SparkSession, daily: DataFrame, cs: DataFrame, bands: int = 4) -> DataFrame:
    """Bands of utilisation that best part cheap from costly warehouses, and the cheapest band.

    ``daily`` is ``total_daily_cost``. A warehouse's cost per shipment is its daily cost over its shipments per dispatch
    day. The limits are chosen by dynamic programming over sums per utilisation value; these percentages have two
    decimals, so the driver sees some ten thousand sums however many warehouses there are. Each band has at least
    a tenth of the warehouses; if ``bands`` such bands don't exist, there are fewer.
    """
    pace = (cs.where("Dispatch_Date is not null").groupBy("Warehouse_ID")
            .agg((F.count("*") / F.count_distinct("Dispatch_Date")).alias("per_day")))
    costs = (daily.join(pace, "Warehouse_ID").withColumn("cost", F.col("total_daily_logistics_cost") / F.col("per_day"))
             .where("cost is not null and Warehouse_Utilization_Pct is not null"))
    # Distances from the mean keep the squares small.
    mean = costs.agg(F.avg("cost")).first()[0]
    schema = ("band int, min_utilisation double, max_utilisation double, warehouses bigint, avg_cost_per_shipment double, best boolean")
    if mean is None:
        return spark.createDataFrame([], schema)
    off = F.col("cost") - mean
    sums = (costs.groupBy("Warehouse_Utilization_Pct").agg(F.count("*"), F.sum(off), F.sum(off * off))
            .orderBy("Warehouse_Utilization_Pct").collect())
    used, sizes, total, squares = (np.array(column) for column in zip(*sums))
    ends = next(filter(None, (best_split(sizes, total, squares, k, sizes.sum() / 10) for k in range(bands, 0, -1))))
    found = [(start, end, total[start:end].sum() / sizes[start:end].sum()) for start, end in zip([0, *ends], ends)]
    cheapest = min(found, key=lambda band: band[2])
    return spark.createDataFrame([
        (i, float(used[start]), float(used[end - 1]), int(sizes[start:end].sum()), float(mean + cost), (start, end, cost) == cheapest)
        for i, (start, end, cost) in enumerate(found, 1)], schema)
