"""Descriptive statistics, probabilities, sampling and hypothesis tests.

All sums of powers, counts and quantiles are cluster aggregates; only the
final handful of numbers per test reaches the driver, where the p-value of
a single statistic is evaluated.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cargolens.functions.distributions import (
    chi_square_sf,
    normal_cdf,
    student_t_sf,
    student_t_two_sided,
)
from cargolens.functions.exprs import col, rows
from cargolens.functions.quantiles import exact_quantiles, small_side
from cargolens.functions.ranking import top_k
from cargolens.functions.stats import excess_kurtosis, population_skewness, sample_std
from cargolens.session import materialize

MOMENT_FIELDS = [StructField("n", LongType()), StructField("mean", DoubleType()),
                 StructField("median", DoubleType()), StructField("std", DoubleType()),
                 StructField("skewness", DoubleType()), StructField("kurtosis", DoubleType())]


def _f(v):
    return None if v is None else float(v)


def table_moments(df: DataFrame, names: list[str], with_median: bool = True) -> dict[str, dict]:
    """n, mean, median, sample std, population skewness and excess kurtosis of columns, in one aggregation."""
    parts = []
    for name in names:
        x = col(name).cast("double")
        parts.append(F.struct(F.count(x).alias("n"), F.avg(x).alias("mean"), sample_std(x).alias("std"),
                              population_skewness(x).alias("skewness"), excess_kurtosis(x).alias("kurtosis")).alias(name))
    found = {name: row.asDict() for name, row in df.agg(*parts).collect()[0].asDict().items()}
    if with_median:
        medians = exact_quantiles(df, names, [0.5])
        for name in names:
            found[name]["median"] = medians.get((name,), {}).get(0.5)
    return found


def moments(df: DataFrame, name: str, with_median: bool = True) -> dict:
    """The moments of one column."""
    return table_moments(df, [name], with_median)[name]


def column_moments(spark: SparkSession, specs) -> DataFrame:
    """``specs`` = [(table_name, DataFrame, columns)]; one row per column."""
    rows_ = []
    for table_name, df, names in specs:
        for name, m in table_moments(df, names).items():
            rows_.append((table_name, name, m["n"], _f(m["mean"]), _f(m["median"]), _f(m["std"]),
                          _f(m["skewness"]), _f(m["kurtosis"])))
    schema = StructType([StructField("table_name", StringType()), StructField("column_name", StringType())]
                        + MOMENT_FIELDS)
    return spark.createDataFrame(rows_, schema)


def event_probabilities(spark: SparkSession, cs: DataFrame, ci: DataFrame, cp: DataFrame) -> DataFrame:
    """Empirical probabilities; nulls never match but stay in the denominator."""
    median_cost = exact_quantiles(cs, ["Shipment_Cost"], [0.5]).get(("Shipment_Cost",), {}).get(0.5)
    median_op = exact_quantiles(cp, ["Operational_Cost_Per_Day"], [0.5]).get(
        ("Operational_Cost_Per_Day",), {}).get(0.5)

    def ind(cond):
        return F.when(cond, 1).otherwise(0)

    s = cs.agg(rows().alias("n"), F.sum(ind(col("Delivery_Accuracy_Flag") == 0)).alias("delay"),
               F.sum(ind(col("Damage_Flag") == 1)).alias("damage"),
               F.sum(ind(col("Shipment_Cost") > F.lit(median_cost))).alias("high"),
               F.sum(ind((col("Shipment_Cost") > F.lit(median_cost)) & (col("Delivery_Accuracy_Flag") == 0)))
               .alias("delay_high")).collect()[0]
    i = ci.agg(rows().alias("n"), F.sum(ind(col("Stockout_Days") > 0)).alias("so"),
               F.sum(ind(col("Stockout_Days") > 5)).alias("severe")).collect()[0]
    p = cp.agg(rows().alias("n"), F.sum(ind(col("Warehouse_Utilization_Pct") > 85)).alias("over"),
               F.sum(ind(col("Operational_Cost_Per_Day") > F.lit(median_op))).alias("high_op")).collect()[0]

    def prob(k, n):
        return None if not n else float(k or 0) / n

    out = [("p_delay", prob(s["delay"], s["n"]), s["n"]),
           ("p_damage", prob(s["damage"], s["n"]), s["n"]),
           ("p_delay_given_high_cost", prob(s["delay_high"], s["high"]), s["high"] or 0),
           ("p_stockout", prob(i["so"], i["n"]), i["n"]),
           ("p_severe_stockout", prob(i["severe"], i["n"]), i["n"]),
           ("p_over_utilisation", prob(p["over"], p["n"]), p["n"]),
           ("p_high_operational_cost", prob(p["high_op"], p["n"]), p["n"])]
    schema = StructType([StructField("event", StringType()), StructField("probability", DoubleType()),
                         StructField("rows", LongType())])
    return spark.createDataFrame([(e, pr, int(n)) for e, pr, n in out], schema)


INVENTORY_AGGREGATES = ["Avg_Stock_On_Hand", "Avg_Reorder_Level", "Reorder_Frequency", "Avg_Lead_Time_Days_Inv",
                        "Avg_Stockout_Days", "Total_Carrying_Cost"]


def ml_base(cs: DataFrame, cp: DataFrame, ci: DataFrame) -> DataFrame:
    """Every clean shipment with its plant's attributes and per-warehouse inventory aggregates.

    Attributes and aggregates are first joined and stored as one row per warehouse. Shipments, which are many
    more, are then joined once and stay where they are unless there are very many warehouses.
    """
    inv = (ci.where(col("Warehouse_ID").isNotNull()).groupBy("Warehouse_ID")
           .agg(F.avg("Stock_On_Hand").alias("Avg_Stock_On_Hand"),
                F.avg(col("Reorder_Level").cast("double")).alias("Avg_Reorder_Level"),
                F.avg(col("Reorder_Flag").cast("double")).alias("Reorder_Frequency"),
                F.avg("Avg_Lead_Time_Days").alias("Avg_Lead_Time_Days_Inv"),
                F.avg("Stockout_Days").alias("Avg_Stockout_Days"),
                F.coalesce(F.sum("Carrying_Cost_Per_Unit"), F.lit(0.0)).alias("Total_Carrying_Cost")))
    plant_cols = [c for c in cp.columns if c != "Warehouse_ID"]
    warehouses = materialize(cp.join(inv, "Warehouse_ID", "full"))
    return (cs.join(small_side(warehouses, warehouses.count()), "Warehouse_ID", "left")
            .select(*cs.columns, *plant_cols, *INVENTORY_AGGREGATES))


def row_uniform(df: DataFrame, seed: int) -> "F.Column":
    """A uniform [0, 1) number per row from a hash of the row content and ``seed``.

    It does not depend on partitioning or file layout, so the same rows and
    seed always give the same value.
    """
    h = F.xxhash64(F.lit(seed), *[col(c) for c in df.columns])
    return (F.pmod(h, F.lit(1 << 62)).cast("double") / float(1 << 62))


def simple_random_sample(df: DataFrame, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: keep a row when its hash uniform < fraction.

    Rows equal in every column get the same draw, so a repeated row is either
    kept in all its copies or in none.
    """
    return df.where(row_uniform(df, seed) < fraction)


def group_moments(spark: SparkSession, groups) -> DataFrame:
    """``groups`` = [(label, DataFrame, column)] -> n, mean, std, skewness, kurtosis."""
    out = []
    for label, df, name in groups:
        m = moments(df, name, with_median=False)
        out.append((label, m["n"], _f(m["mean"]), _f(m["std"]), _f(m["skewness"]), _f(m["kurtosis"])))
    schema = StructType([StructField("group", StringType()), StructField("n", LongType()),
                         StructField("mean", DoubleType()), StructField("std", DoubleType()),
                         StructField("skewness", DoubleType()), StructField("kurtosis", DoubleType())])
    return spark.createDataFrame(out, schema)


def histogram(df: DataFrame, name: str, label: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram over the column's own range; last bin is closed; empty bins kept."""
    x = col(name).cast("double")
    values = df.where(x.isNotNull())
    a = values.agg(F.min(x)).scalar()
    b = values.agg(F.max(x)).scalar()
    width = (b - a) / bins
    bin_of = F.when(b == a, F.lit(1)).otherwise(F.least(F.floor((x - a) / width) + 1, F.lit(bins))).cast("int")
    counts = values.groupBy(bin_of.alias("bin")).agg(rows().alias("count"))
    grid = (values.agg(F.min(x).alias("a"), F.max(x).alias("b"))
            .where(F.col("a").isNotNull())
            .select("a", "b", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    grid_width = (F.col("b") - F.col("a")) / bins
    return (grid.join(counts, "bin", "left")
            .select(F.lit(label).alias("group"), F.col("bin").cast("int").alias("bin"),
                    (F.col("a") + (F.col("bin") - 1) * grid_width).alias("bin_start"),
                    (F.col("a") + F.col("bin") * grid_width).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def gaussian_density(df: DataFrame, name: str, label: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid (bandwidth s * n^(-1/5)).

    Each partition adds up its values' kernels at every grid point with numpy
    (``mapInPandas``); only ``points`` partial sums per partition are shuffled.
    Of equal values among some 500,000, the kernel is computed once.
    """
    x = col(name).cast("double")
    st = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("a"),
                F.max(x).alias("b")).collect()[0]
    spark = df.sparkSession
    schema = StructType([StructField("group", StringType()), StructField("point", IntegerType()),
                         StructField("x", DoubleType()), StructField("density", DoubleType())])
    n, s = st["n"], st["s"]
    if not n or s is None or s == 0 or n < 2:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    grid = np.linspace(st["a"] - 3 * h, st["b"] + 3 * h, points)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))

    def kernels(parts):
        values, copies = np.unique(np.concatenate(parts), return_counts=True)
        total = np.zeros(points)
        for start in range(0, len(values), 1024):
            d = (grid[:, None] - values[None, start:start + 1024]) / h
            total += np.exp(-0.5 * d * d) @ copies[start:start + 1024]
        return total

    def kernel_sums(batches):
        acc, waiting = np.zeros(points), []
        for pdf in batches:
            waiting.append(pdf["v"].dropna().to_numpy(dtype=float))
            if sum(map(len, waiting)) >= 500_000:
                acc += kernels(waiting)
                waiting = []
        if waiting:
            acc += kernels(waiting)
        yield pd.DataFrame({"point": np.arange(points, dtype=np.int32), "part": acc})

    partial = (df.select(x.alias("v")).where(F.col("v").isNotNull())
               .mapInPandas(kernel_sums, "point int, part double"))
    sums = partial.groupBy("point").agg(F.sum("part").alias("total"))
    grid_df = spark.createDataFrame([(int(i), float(g)) for i, g in enumerate(grid)], "point int, x double")
    return (grid_df.join(sums, "point", "left")
            .select(F.lit(label).alias("group"), "point", "x",
                    (F.coalesce(F.col("total"), F.lit(0.0)) * norm).alias("density")))


def indexed_rows(df: DataFrame) -> DataFrame:
    """Add a dense 0-based ``__idx`` without a single-task window.

    Per-partition row counts (one row per partition) become offsets; each
    row's index is its partition offset plus its position in the partition.
    The caller materialises the result so the numbering stays fixed.
    """
    tagged = df.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    tagged = materialize(tagged)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
            .withColumn("__idx", F.col("__off") + F.col("__pos")).drop("__pid", "__pos", "__off"))


def bootstrap_means(df: DataFrame, name: str, replicates: int = 500, size: int = 30,
                    seed: int = 42) -> DataFrame:
    """Means of ``replicates`` resamples of ``size`` rows drawn uniformly with replacement.

    The replicates x size draws are a fixed-size table of row indexes; it is
    broadcast and joined to the indexed rows, so each drawn row is fetched by
    one scan. Null values are drawn like any row and skipped by the mean.
    """
    spark = df.sparkSession
    idx = indexed_rows(df.select(col(name).cast("double").alias("__v")))
    n = idx.count()
    draws = (spark.range(replicates * size)
             .select((F.col("id") / size).cast("int").alias("replicate"),
                     F.floor(F.rand(seed) * n).cast("long").alias("__idx")))
    picked = idx.join(F.broadcast(draws), "__idx")
    return (picked.groupBy("replicate").agg(F.avg("__v").alias("sample_mean"))
            .select((F.col("replicate") + 1).cast("int").alias("replicate"), "sample_mean"))


def _decision(p):
    return "reject" if p is not None and p < 0.05 else "fail to reject"


def t_test_one_sample(spark: SparkSession, df: DataFrame, name: str, mu: float = 5.0) -> DataFrame:
    x = col(name).cast("double")
    r = df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), sample_std(x).alias("std")).collect()[0]
    n, mean, std = r["n"], _f(r["mean"]), _f(r["std"])
    t = p2 = pg = None
    if n >= 2 and std:
        t = (mean - mu) / (std / math.sqrt(n))
        p2, pg = student_t_two_sided(t, n - 1), student_t_sf(t, n - 1)
    schema = StructType([StructField("n", LongType()), StructField("mean", DoubleType()),
                         StructField("std", DoubleType()), StructField("t", DoubleType()),
                         StructField("p_two_sided", DoubleType()), StructField("p_greater", DoubleType()),
                         StructField("decision", StringType())])
    return spark.createDataFrame([(n, mean, std, t, p2, pg, _decision(p2))], schema)


def t_test_two_sample(spark: SparkSession, df: DataFrame, name: str, group_col: str,
                      threshold: float = 85.0) -> DataFrame:
    """Pooled-variance t-test of ``name`` between group_col > threshold and <= threshold."""
    x = col(name).cast("double")
    g = col(group_col)
    hi, lo = F.when(g > threshold, x), F.when(g <= threshold, x)
    r = df.where(x.isNotNull()).agg(
        F.count(hi).alias("n1"), F.avg(hi).alias("m1"), F.pow(sample_std(hi), 2).alias("v1"),
        F.count(lo).alias("n2"), F.avg(lo).alias("m2"), F.pow(sample_std(lo), 2).alias("v2")).collect()[0]
    n1, n2 = r["n1"], r["n2"]
    t = p = None
    if n1 > 0 and n2 > 0 and n1 + n2 > 2:
        v1 = r["v1"] if n1 > 1 and r["v1"] is not None else 0.0
        v2 = r["v2"] if n2 > 1 and r["v2"] is not None else 0.0
        pooled = ((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2)
        if pooled > 0:
            t = (r["m1"] - r["m2"]) / math.sqrt(pooled * (1.0 / n1 + 1.0 / n2))
            p = student_t_two_sided(t, n1 + n2 - 2)
    schema = StructType([StructField("n_high", LongType()), StructField("mean_high", DoubleType()),
                         StructField("n_low", LongType()), StructField("mean_low", DoubleType()),
                         StructField("t", DoubleType()), StructField("p_value", DoubleType()),
                         StructField("decision", StringType())])
    return spark.createDataFrame([(n1, _f(r["m1"]), n2, _f(r["m2"]), t, p, _decision(p))], schema)


def z_test_upper(spark: SparkSession, df: DataFrame, name: str, mu: float = 5000.0) -> DataFrame:
    """Upper-tail z-test; n counts every row, mean and std use the non-null values."""
    x = col(name).cast("double")
    r = df.agg(rows().alias("n"), F.avg(x).alias("mean"), sample_std(x).alias("std")).collect()[0]
    n, mean, std = r["n"], _f(r["mean"]), _f(r["std"])
    z = p = None
    if std and n:
        z = (mean - mu) / (std / math.sqrt(n))
        p = 1.0 - normal_cdf(z)
    schema = StructType([StructField("n", LongType()), StructField("mean", DoubleType()),
                         StructField("std", DoubleType()), StructField("z", DoubleType()),
                         StructField("p_value", DoubleType()), StructField("decision", StringType())])
    return spark.createDataFrame([(n, mean, std, z, p, _decision(p))], schema)


def util_category(u) -> "F.Column":
    """(0, 70] Low, (70, 85] Medium, (85, 100] High, otherwise null (right-closed bins)."""
    return (F.when((u > 0) & (u <= 70), "Low").when((u > 70) & (u <= 85), "Medium")
            .when((u > 85) & (u <= 100), "High"))


def chi_square_independence(spark: SparkSession, df: DataFrame, a: "F.Column", b: str) -> DataFrame:
    """Contingency table of category ``a`` x flag ``b`` with expected counts and the test.

    Cells are counted on the cluster; the table has one cell per observed
    category and flag, so it is small. Yates' correction applies when dof = 1.
    """
    counts = (df.select(a.alias("util_category"), col(b).alias("flag"))
              .where(F.col("util_category").isNotNull() & F.col("flag").isNotNull())
              .groupBy("util_category", "flag").agg(rows().alias("observed")).collect())
    obs = {(r["util_category"], r["flag"]): r["observed"] for r in counts}
    cats = sorted({k[0] for k in obs})
    flags = sorted({k[1] for k in obs})
    total = sum(obs.values())
    row_t = {c: sum(obs.get((c, f), 0) for f in flags) for c in cats}
    col_t = {f: sum(obs.get((c, f), 0) for c in cats) for f in flags}
    dof = (len(cats) - 1) * (len(flags) - 1)
    cells = []
    chi = 0.0
    for c in cats:
        for f in flags:
            o = obs.get((c, f), 0)
            e = row_t[c] * col_t[f] / total
            diff = abs(o - e)
            if dof == 1:
                diff -= min(0.5, diff)
            chi += diff * diff / e if e > 0 else 0.0
            cells.append((c, int(f), int(o), float(e)))
    p = chi_square_sf(chi, dof) if dof > 0 else None
    chi_v = chi if dof > 0 else None
    schema = StructType([StructField("util_category", StringType()), StructField("Damage_Flag", IntegerType()),
                         StructField("observed", LongType()), StructField("expected", DoubleType()),
                         StructField("chi_square", DoubleType()), StructField("dof", IntegerType()),
                         StructField("p_value", DoubleType())])
    return spark.createDataFrame([(*cell, chi_v, dof, p) for cell in cells], schema)


def null_ranking(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` columns with the most nulls (ties by name), with their share of rows."""
    names = df.columns
    aggs = [rows().alias("__rows")] + [F.sum(F.when(col(c).isNull(), 1).otherwise(0)).alias(f"n{i}")
                                       for i, c in enumerate(names)]
    pairs = ", ".join(f"'{c}', CAST(n{i} AS BIGINT)" for i, c in enumerate(names))
    long = df.agg(*aggs).selectExpr("__rows", f"stack({len(names)}, {pairs}) AS (column_name, null_count)")
    top = top_k(long.select("column_name", F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
                            "__rows"), [("null_count", True), ("column_name", False)], k)
    return top.select("rank", "column_name", "null_count",
                      F.try_divide(F.col("null_count").cast("double"), F.col("__rows").cast("double"))
                      .alias("null_share"))
