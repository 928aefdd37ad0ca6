"""How measures go together, which factors explain cost, and whether columns are normally distributed."""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.distributions import student_t_two_sided
from cargolens.functions.quantiles import long_values
from cargolens.functions.ranking import cumulative_sums
from cargolens.functions.stats import normal_upper_tail, pearson, varies
from cargolens.operators.statistics import table_moments

SHARES = "factor string, share double, alone_r2 double, r2 double"


def _running_counts(values: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Rows of each distinct value (``equal``) and rows up to it (``upto``) within its group.

    Equal values are counted first; the running sum goes over all groups at once, in range partitions.
    """
    counts = values.groupBy(*groups, value).agg(F.count("*").alias("equal"))
    running = cumulative_sums(counts, [(c, False) for c in (*groups, value)], ["equal"])
    before = running.groupBy(*groups).agg(F.min(F.col("cum_equal") - F.col("equal")).alias("before"))
    return running.join(before, groups).select(*groups, value, "equal", (F.col("cum_equal") - F.col("before")).alias("upto"))


def rank_correlations(spark: SparkSession, table: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Spearman's rank correlation of each pair of columns over the rows that have both, with its p-value.

    Equal values share the mean of their ranks.
    """
    both = table.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.lit(o).alias("outcome"), F.col(a).cast("double").alias("x"), F.col(o).cast("double").alias("y"))
        for a, o in pairs])).alias("pair")).select("pair.*").where("x is not null and y is not null")
    names = ["attribute", "outcome"]
    for side in ("x", "y"):
        mean_rank = F.col("upto") - (F.col("equal") - 1) / 2
        ranks = _running_counts(both.select(*names, side), names, side).select(*names, side, mean_rank.alias(f"rank_{side}"))
        both = both.join(ranks, [*names, side])
    found = {(r.attribute, r.outcome): (r.n, r.rho) for r in both.groupBy(*names).agg(
        F.count("*").alias("n"), pearson(F.col("rank_x"), F.col("rank_y")).alias("rho")).collect()}
    rows = []
    for pair in pairs:
        n, rho = found.get(pair, (0, None))
        p = None
        if rho is not None and n >= 3:
            rest = 1 - rho * rho
            p = 0.0 if rest <= 1e-15 else student_t_two_sided(rho * math.sqrt((n - 2) / rest), n - 2)
        rows.append((*pair, n, rho, p))
    return spark.createDataFrame(rows, "attribute string, outcome string, warehouses bigint, rho double, p_value double")


def normality_check(spark: SparkSession, specs) -> DataFrame:
    """Largest distance between each column's distribution and the normal one with its mean and standard deviation.

    ``specs`` = [(table_name, DataFrame, columns)]. The limit of the score (0.895, 5 %) is the one for a mean and standard
    deviation estimated from the same values. Columns that are constant or have fewer than five values get nulls.
    """
    moments = [(table, name, m["n"], m["mean"], m["std"]) for table, df, columns in specs
               for name, m in table_moments(df, columns, with_median=False).items()]
    fitted = F.broadcast(spark.createDataFrame(moments, "table_name string, column_name string, total long, mean double, std double"))
    names = ["table_name", "column_name"]
    values = reduce(DataFrame.unionByName, [long_values(df, columns).withColumn("table_name", F.lit(table))
                                            for table, df, columns in specs])
    steps = _running_counts(values, names, "x").join(fitted, names).where("std > 0")
    below = 1 - normal_upper_tail((F.col("x") - F.col("mean")) / F.col("std"))
    gap = F.greatest(*[F.abs(below - upto / F.col("total")) for upto in (F.col("upto"), F.col("upto") - F.col("equal"))])
    distance = steps.groupBy(*names).agg(F.max(gap).alias("distance"))
    root = F.sqrt("total")
    return (fitted.join(distance, names, "left")
            .withColumn("distance", F.when(F.col("total") >= 5, F.col("distance")))
            .withColumn("score", F.col("distance") * (root - 0.01 + 0.85 / root))
            .select(*names, F.col("total").alias("n"), "distance", "score", (F.col("score") <= 0.895).alias("normal")))


def _explained(correlation: np.ndarray, factors: tuple[int, ...]) -> float:
    """R-squared of the least-squares model on ``factors``; the last row of the matrix is the target's."""
    with_target = correlation[-1, list(factors)]
    # Factors that follow from others leave near-zero directions, which explain nothing.
    return float(with_target @ np.linalg.pinv(correlation[np.ix_(factors, factors)], rcond=1e-9, hermitian=True) @ with_target)


def _correlation_matrix(complete: DataFrame, columns: list) -> np.ndarray | None:
    """Correlations of columns without nulls, 0 with a constant one; None if the last column is constant.

    Means come first. Each task then adds up the products of the distances from them with numpy.
    """
    found = complete.agg(*[F.struct(F.avg(c).alias("mean"), varies(F.col(c)).alias("varies")) for c in columns]).first()
    if not found[-1]["varies"]:
        return None
    means, n = np.array([f["mean"] for f in found]), len(columns)

    def products(batches):
        total = np.zeros((n, n))
        for pdf in batches:
            apart = pdf.to_numpy(dtype=float) - means
            total += apart.T @ apart
        yield pd.DataFrame({"cell": np.arange(n * n), "total": total.ravel()})

    sums = complete.mapInPandas(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    matrix = np.array([total for _, total in sorted(sums)]).reshape(n, n)
    changing = np.array([f["varies"] for f in found]) & (matrix.diagonal() > 0)
    spread = np.where(changing, np.sqrt(matrix.diagonal()), np.inf)
    correlation = matrix / np.outer(spread, spread)
    np.fill_diagonal(correlation, 1.0)
    return correlation


def factor_shares(spark: SparkSession, features: DataFrame, factors: dict[str, str], target: str) -> DataFrame:
    """What each factor adds to the R-squared of the linear model of ``target``, averaged over all orders of joining it.

    ``factors`` maps columns to names. The shares (Shapley values) add up to the model's R-squared, also
    when factors overlap. All models follow from one matrix of correlations, so the data are read twice in all.
    """
    columns = [*factors, target]
    complete = features.dropna(subset=columns).select(*[F.col(c).cast("double").alias(c) for c in columns])
    correlation = _correlation_matrix(complete, columns)
    if correlation is None:
        return spark.createDataFrame([(name, None, None, None) for name in factors.values()], SHARES)
    k, rows = len(factors), []
    for at, name in enumerate(factors.values()):
        others = [i for i in range(k) if i != at]
        share = sum((_explained(correlation, (*some, at)) - (_explained(correlation, some) if some else 0.0))
                    / (k * math.comb(k - 1, size)) for size in range(k) for some in combinations(others, size))
        rows.append((name, share, _explained(correlation, (at,)), _explained(correlation, tuple(range(k)))))
    return spark.createDataFrame(rows, SHARES)
