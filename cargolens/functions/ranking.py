"""Global ranks, running sums and top-k without funnelling a table through one task.

A window with an ORDER BY but no PARTITION BY sorts its whole input in a
single task. ``cumulative_sums`` instead range-partitions the rows on the
order keys (written once to the shared folder, so every later pass sees the
same partitions), computes per-partition totals (one row per partition), turns
them into offsets with a window over those few rows, and adds a running sum
inside each partition. ``rank_by`` applies it to the distinct sort keys with
their row counts and joins the ranks back to the rows; few ranks are broadcast, so
the rows stay where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.quantiles import small_side
from cargolens.session import materialize, shuffle_partitions


def order_exprs(order):
    """``order`` is a list of (column name, descending) pairs; nulls always last."""
    exprs = []
    for name, desc in order:
        c = F.col(f"`{name}`")
        exprs.append(c.desc_nulls_last() if desc else c.asc_nulls_last())
    return exprs


def cumulative_sums(df: DataFrame, order, sum_cols, index_col: str = "__index") -> DataFrame:
    """Add inclusive running sums ``cum_<c>`` of ``sum_cols`` and a 1-based position in ``order``.

    Rows with equal order keys get consecutive positions in an unspecified
    order among themselves.
    """
    parts = max(1, shuffle_partitions(df.sparkSession))
    exprs = order_exprs(order)
    # Written once: the totals and the rows must see the same range bounds.
    # Left as two plan branches, column pruning gives each its own range
    # exchange, and each samples its own bounds.
    ranged = materialize(df.repartitionByRange(parts, *exprs).withColumn("__pid", F.spark_partition_id()))
    totals = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__t_n"),
                                         *[F.sum(F.col(f"`{c}`")).alias(f"__t_{c}") for c in sum_cols])
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: this window is bounded by the partition count.
    offsets = totals.select("__pid", F.coalesce(F.sum("__t_n").over(before), F.lit(0)).alias("__o_n"),
                            *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}")
                              for c in sum_cols])
    within = Window.partitionBy("__pid").orderBy(*exprs)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(F.broadcast(offsets), "__pid")
    out = out.withColumn(index_col, (F.col("__o_n") + F.row_number().over(within)).cast("bigint"))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"__o_{c}") + F.sum(F.col(f"`{c}`")).over(running))
    return out.drop("__pid", "__o_n", *[f"__o_{c}" for c in sum_cols])


def rank_by(df: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows strictly before the row in ``order``.

    Equal keys share a rank (SQL ``RANK``); nulls sort last in every direction.
    """
    names = [n for n, _ in order]
    keys = df.groupBy(*[F.col(f"`{n}`") for n in names]).agg(F.count(F.lit(1)).alias("__n"))
    ranked = cumulative_sums(keys, order, ["__n"], "__pos")
    ranked = ranked.select(*[F.col(f"`{n}`").alias(f"__k{i}") for i, n in enumerate(names)],
                           (F.col("cum___n") - F.col("__n") + 1).cast("bigint").alias(rank_col))
    ranked = small_side(ranked, ranked.count())
    cond = reduce(lambda a, b: a & b,
                  [df[f"`{n}`"].eqNullSafe(ranked[f"__k{i}"]) for i, n in enumerate(names)])
    return df.join(ranked, cond, "left").drop(*[f"__k{i}" for i in range(len(names))])


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` (a total order: include a unique tie-break).

    ``orderBy().limit()`` plans a distributed take-ordered; the rank is then
    numbered over at most ``k`` rows.
    """
    exprs = order_exprs(order)
    top = df.orderBy(*exprs).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*exprs)).cast("int"))


def mark_top_k(df: DataFrame, order, k: int, key: str, rank_col: str,
               eligible: Column | None = None) -> DataFrame:
    """Add ``rank_col`` 1..k for the first k eligible rows in ``order``, null elsewhere.

    ``key`` must be unique per row; the k marked keys are joined back
    (a k-row broadcast).
    """
    src = df if eligible is None else df.where(eligible)
    marked = top_k(src.select(*[n for n, _ in order if n != key], key), order, k, rank_col)
    marked = marked.select(F.col(f"`{key}`").alias("__key"), rank_col)
    return (df.join(F.broadcast(marked), df[f"`{key}`"].eqNullSafe(marked["__key"]), "left")
            .drop("__key"))
