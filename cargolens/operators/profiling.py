"""Table profiles: shapes, null counts, repeats, flag domains, box statistics.

Each profile is one aggregation pass per table (a wide ``agg`` unpivoted with
``stack``); box statistics add the exact-quantile passes and one pass for the
whiskers and outlier counts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cargolens.functions.exprs import col
from cargolens.functions.quantiles import between, exact_quantiles, long_values, small_side
from cargolens.functions.repeats import counted_rows


def null_profile(df: DataFrame, table_name: str, stage: str) -> DataFrame:
    """(table_name, stage, column_name, data_type, row_count, null_count), one pass."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.sum(F.when(col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(f"n{i}")
        for i, c in enumerate(names)]
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    pairs = ", ".join(f"'{c}', '{types[c]}', n{i}" for i, c in enumerate(names))
    return wide.selectExpr(
        f"'{table_name}' AS table_name", f"'{stage}' AS stage",
        f"stack({len(names)}, {pairs}) AS (column_name, data_type, null_count)",
        "CAST(__rows AS BIGINT) AS row_count",
    ).select("table_name", "stage", "column_name", "data_type", "row_count",
             F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"))


def duplicate_profile(df: DataFrame, table_name: str) -> DataFrame:
    """total, distinct and duplicate row counts; nulls compare equal."""
    return counted_rows(df).agg(F.sum("count").cast("bigint").alias("total_rows"),
                      F.count(F.lit(1)).cast("bigint").alias("distinct_rows")) \
        .select(F.lit(table_name).alias("table_name"),
                F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                F.col("distinct_rows"),
                (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint")
                .alias("duplicate_rows"))


def flag_values(df: DataFrame, table_name: str, column_name: str) -> DataFrame:
    """Every value of a 0/1 flag (null included) with its row count and domain check."""
    return (df.groupBy(col(column_name).cast("int").alias("flag_value")).count()
            .select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
                    "flag_value", F.col("count").cast("bigint").alias("row_count"),
                    F.coalesce(F.col("flag_value").isin(0, 1), F.lit(False)).alias("in_domain")))


BOX_FIELDS = [
    StructField("n", LongType()), StructField("min", DoubleType()), StructField("q1", DoubleType()),
    StructField("median", DoubleType()), StructField("q3", DoubleType()), StructField("max", DoubleType()),
    StructField("lower_whisker", DoubleType()), StructField("upper_whisker", DoubleType()),
    StructField("outlier_count", LongType()),
]


def box_statistics(df: DataFrame, columns, group_cols=(), factor: float = 1.5, with_capped: bool = False) -> DataFrame:
    """Box-plot data per (group..., column_name) over non-null values.

    n, min, exact quartiles and median, whiskers (furthest values inside the
    fences q1 - factor*iqr, q3 + factor*iqr) and the count of values outside.
    ``with_capped`` adds a column ``capped`` and a second row per column, for its values
    capped at their fences. Capping keeps their order, so one search serves both.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75], group_cols)
    key_fields = [df.schema[g] for g in group_cols] + [StructField("column_name", StringType())]
    box_fields = ([StructField("capped", BooleanType())] if with_capped else []) + BOX_FIELDS
    fence_schema = StructType(key_fields + [
        StructField("capped", BooleanType()), StructField("lo_c", DoubleType()), StructField("hi_c", DoubleType()),
        StructField("q1", DoubleType()), StructField("median", DoubleType()),
        StructField("q3", DoubleType()), StructField("lo_f", DoubleType()), StructField("hi_f", DoubleType())])
    rows = []
    for key, e in qs.items():
        lo, hi = -math.inf, math.inf
        for capped in (False, True) if with_capped else (False,):
            q1, median, q3 = (between(min(max(below, lo), hi), min(max(above, lo), hi), part)
                              for below, above, part in (e["around"][p] for p in (0.25, 0.5, 0.75)))
            fences = q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)
            rows.append((*key, capped, lo, hi, q1, median, q3, *fences))
            lo, hi = fences
    keys = group_cols + ["column_name"]
    if not rows:
        return spark.createDataFrame([], StructType(key_fields + box_fields))
    fences = small_side(spark.createDataFrame(rows, fence_schema), len(rows))
    values = long_values(df, columns, group_cols)
    cond = reduce(lambda a, b: a & b, [values[k].eqNullSafe(fences[k]) for k in keys])
    joined = values.join(fences, cond).select(
        *[values[k] for k in keys], "capped", F.least(F.greatest("x", "lo_c"), "hi_c").alias("x"),
        "q1", "median", "q3", "lo_f", "hi_f")
    return (joined.groupBy(*keys, "capped")
            .agg(F.count("x").cast("bigint").alias("n"), F.min("x").alias("min"),
                 F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
                 F.max("x").alias("max"),
                 F.min(F.when(F.col("x") >= F.col("lo_f"), F.col("x"))).alias("lower_whisker"),
                 F.max(F.when(F.col("x") <= F.col("hi_f"), F.col("x"))).alias("upper_whisker"),
                 F.sum(F.when((F.col("x") < F.col("lo_f")) | (F.col("x") > F.col("hi_f")), 1)
                       .otherwise(0)).cast("bigint").alias("outlier_count"))
            .select(*keys, *[f.name for f in box_fields]))


def describe_column(df: DataFrame, name: str) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of one column (one row)."""
    spark = df.sparkSession
    stats = df.agg(F.count(col(name)).alias("count"), F.avg(col(name)).alias("mean"),
                   F.stddev_samp(col(name)).alias("std"), F.min(col(name)).alias("min"),
                   F.max(col(name)).alias("max")).collect()[0]
    qs = exact_quantiles(df, [name], [0.25, 0.5, 0.75]).get((name,), {})
    schema = StructType([StructField("count", LongType()), StructField("mean", DoubleType()),
                         StructField("std", DoubleType()), StructField("min", DoubleType()),
                         StructField("q25", DoubleType()), StructField("q50", DoubleType()),
                         StructField("q75", DoubleType()), StructField("max", DoubleType())])

    def f(v):
        return None if v is None else float(v)

    n = stats["count"]
    std = stats["std"] if n >= 2 else None
    row = (n, f(stats["mean"]), f(std), f(stats["min"]), f(qs.get(0.25)), f(qs.get(0.5)),
           f(qs.get(0.75)), f(stats["max"]))
    return spark.createDataFrame([row], schema)


def fences_frame(spark: SparkSession, table_name: str, fences: dict) -> DataFrame:
    schema = StructType([StructField("table_name", StringType()), StructField("column_name", StringType())]
                        + [StructField(k, DoubleType()) for k in ("q1", "q3", "iqr", "lower_bound", "upper_bound")])
    rows = [(table_name, c, f["q1"], f["q3"], f["iqr"], f["lower_bound"], f["upper_bound"])
            for c, f in fences.items()]
    return spark.createDataFrame(rows, schema)

