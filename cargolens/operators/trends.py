"""Whether monthly measures really rise or fall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.stats import normal_upper_tail

MEASURES = ["on_time_rate", "damage_rate", "avg_stockout_days"]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x.cast("long"))


def service_trends(monthly: DataFrame, measures=MEASURES) -> DataFrame:
    """Mann-Kendall test and Theil-Sen slope of each measure over the months of each warehouse.

    ``monthly`` has ``Warehouse_ID``, ``month_start`` and the measures; months without a value are skipped. The test
    asks whether later months tend to be higher (or lower) than earlier ones, whatever the shape of the rise; the
    slope is the median change per month over all pairs of months, so single odd months don't bend it. A series
    is as long as the calendar, so its pairs are built inside one row.
    """
    stacked = ", ".join(f"'{m}', {m}" for m in measures)
    month = F.year("month_start") * 12 + F.month("month_start")
    series = (monthly.select("Warehouse_ID", month.alias("month"), F.expr(f"stack({len(measures)}, {stacked}) AS (measure, value)"))
              .where("value is not null").groupBy("Warehouse_ID", "measure")
              .agg(F.array_sort(F.collect_list(F.struct("month", "value"))).alias("points")))
    points = F.col("points")
    later = lambda i: F.slice(points, i + 2, F.size(points))
    changes = F.flatten(F.transform(points, lambda a, i: F.transform(later(i), lambda b: F.struct(
        F.signum(b.value - a.value).alias("sign"), ((b.value - a.value) / (b.month - a.month)).alias("slope")))))
    equal = F.transform(points, lambda a: F.size(F.filter(points, lambda b: a.value == b.value)))
    n, slopes = F.size("points").cast("long"), F.array_sort(F.col("changes.slope"))
    tied = _sum(F.transform(equal, lambda t: (t - 1) * (2 * t + 5)))
    found = (series.withColumn("changes", changes)
             .select("Warehouse_ID", "measure", n.alias("months"), _sum(F.col("changes.sign")).alias("s"),
                     ((n * (n - 1) * (2 * n + 5) - tied) / 18).alias("variance"), slopes.alias("slopes"))
             .withColumn("z", F.try_divide(F.col("s") - F.signum("s"), F.sqrt("variance")))
             .withColumn("p_value", F.when(F.col("z").isNotNull(), F.least(F.lit(1.0), 2 * normal_upper_tail(F.abs("z"))))))
    pairs = F.size("slopes")
    middle = lambda at: F.get("slopes", F.floor(at).cast("int"))
    trend = F.when((F.col("p_value") < 0.05) & (F.col("s") != 0), F.when(F.col("s") > 0, "rising").otherwise("falling")).otherwise("none")
    return found.select("Warehouse_ID", "measure", "months", "s", "z", "p_value",
                        F.when(pairs > 0, (middle((pairs - 1) / 2) + middle(pairs / 2)) / 2).alias("slope"), trend.alias("trend"))
