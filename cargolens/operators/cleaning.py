"""Cleaning of the three raw tables and the profiles around it.

Shipments: fill a missing delivery mode with the most frequent mode and a
missing cost with the mean cost, drop exact repeats, derive the delivery delay
in days, drop negative costs and cap four columns at the interquartile fences.
Inventory records: drop negative or missing stock and cap four columns.
Warehouses: fill a missing fulfilment rate with the mean and cap three columns.

The fill values and fences are one-row aggregates; everything else is a
narrow per-row transformation, so the only shuffle is the de-duplication of
shipments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.exprs import col
from cargolens.functions.quantiles import exact_quantiles, long_values
from cargolens.functions.repeats import counted_rows
from cargolens.sources.schemas import (
    CLEAN_PLANTS,
    CLEAN_SHIPMENTS,
    CLEAN_STOCK_LEVELS,
    PLANT_CAPPED,
    SHIPMENT_CAPPED,
    STOCK_CAPPED,
)

IQR_FACTOR = 1.5


def most_frequent(df: DataFrame, name: str):
    """Most frequent non-null value of a column; ties go to the smallest value.

    Counting per value is a partial aggregation, so a dominant value costs
    nothing extra; only the per-value counts are ordered.
    """
    top = (df.where(col(name).isNotNull()).groupBy(col(name).alias("v")).count()
           .orderBy(F.desc("count"), F.asc("v")).limit(1).collect())
    return top[0]["v"] if top else None


def column_mean(df: DataFrame, name: str):
    return df.agg(F.avg(col(name)).alias("m")).collect()[0]["m"]


def impute_shipments(raw: DataFrame, mode_fill, cost_fill) -> DataFrame:
    """Step 1: fill missing delivery mode and shipment cost."""
    return (raw.withColumn("Delivery_Mode", F.coalesce(col("Delivery_Mode"), F.lit(mode_fill)))
            .withColumn("Shipment_Cost", F.coalesce(col("Shipment_Cost"), F.lit(cost_fill).cast("double"))))


def with_delay(df: DataFrame) -> DataFrame:
    """Delivery_Delay_Days: whole days from dispatch to delivery, null if a date is missing."""
    return df.withColumn("Delivery_Delay_Days",
                         F.datediff(col("Delivery_Date"), col("Dispatch_Date")).cast("double"))


def deduplicated_shipments(raw: DataFrame) -> DataFrame:
    """Steps 1-3 of shipment cleaning: impute, drop exact repeats, derive the delay."""
    mode_fill = most_frequent(raw, "Delivery_Mode")
    cost_fill = column_mean(raw, "Shipment_Cost")
    return with_delay(counted_rows(impute_shipments(raw, mode_fill, cost_fill)).drop("count"))


def shipments_for_capping(deduped: DataFrame) -> DataFrame:
    """Step 4: keep non-negative costs (a missing cost never survives)."""
    return deduped.where(col("Shipment_Cost") >= 0)


def stock_for_capping(raw: DataFrame) -> DataFrame:
    """Inventory rows with a known, non-negative stock figure."""
    return raw.where(col("Stock_On_Hand") >= 0)


def plants_for_capping(raw: DataFrame) -> DataFrame:
    """Warehouses with missing fulfilment filled by the mean rate."""
    fill = column_mean(raw, "Order_Fulfilment_Rate")
    return raw.withColumn("Order_Fulfilment_Rate",
                          F.coalesce(col("Order_Fulfilment_Rate"), F.lit(fill).cast("double")))


def iqr_fences(df: DataFrame, columns) -> dict:
    """Exact Q1/Q3 and the 1.5 IQR fences of each column (non-null values).

    Returns ``{column: {"q1", "q3", "iqr", "lower_bound", "upper_bound"}}``
    with None values for a column without values.
    """
    qs = exact_quantiles(df, columns, [0.25, 0.75])
    fences = {}
    for c in columns:
        entry = qs.get((c,))
        if entry is None:
            fences[c] = dict(q1=None, q3=None, iqr=None, lower_bound=None, upper_bound=None)
            continue
        q1, q3 = entry[0.25], entry[0.75]
        iqr = q3 - q1
        fences[c] = dict(q1=q1, q3=q3, iqr=iqr,
                         lower_bound=q1 - IQR_FACTOR * iqr, upper_bound=q3 + IQR_FACTOR * iqr)
    return fences


def approx_iqr_fences(df: DataFrame, columns, accuracy: int = 10_000) -> dict:
    """Fences from one-pass approximate quartiles (rank error <= n / accuracy)."""
    values = long_values(df, columns)
    rows = (values.groupBy("column_name")
            .agg(F.expr(f"percentile_approx(x, array(0.25, 0.75), {accuracy})").alias("q"))
            .collect())
    found = {r["column_name"]: r["q"] for r in rows}
    fences = {}
    for c in columns:
        q = found.get(c)
        if q is None:
            fences[c] = dict(q1=None, q3=None, iqr=None, lower_bound=None, upper_bound=None)
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        fences[c] = dict(q1=q1, q3=q3, iqr=iqr,
                         lower_bound=q1 - IQR_FACTOR * iqr, upper_bound=q3 + IQR_FACTOR * iqr)
    return fences


def cap(df: DataFrame, fences: dict) -> DataFrame:
    """Winsorise each column to its fences; the result is double, nulls stay null."""
    out = df
    for c, f in fences.items():
        x = col(c).cast("double")
        if f["lower_bound"] is None:
            out = out.withColumn(c, x)
            continue
        lo, hi = F.lit(float(f["lower_bound"])), F.lit(float(f["upper_bound"]))
        out = out.withColumn(c, F.when(x < lo, lo).when(x > hi, hi).otherwise(x))
    return out


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def clean_shipments(prepared: DataFrame, fences: dict) -> DataFrame:
    """Cap the prepared (imputed, de-duplicated, filtered) shipments."""
    return _conform(cap(prepared, fences), CLEAN_SHIPMENTS)


def clean_stock_levels(prepared: DataFrame, fences: dict) -> DataFrame:
    return _conform(cap(prepared, fences), CLEAN_STOCK_LEVELS)


def clean_plants(prepared: DataFrame, fences: dict) -> DataFrame:
    return _conform(cap(prepared, fences), CLEAN_PLANTS)


CAPPED_COLUMNS = {
    "shipments": SHIPMENT_CAPPED,
    "stock_levels": STOCK_CAPPED,
    "plants": PLANT_CAPPED,
}
