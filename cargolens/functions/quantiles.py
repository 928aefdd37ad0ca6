"""Exact quantiles that stay distributed at any table size.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which cannot hold a continuous column of billions of rows.
``exact_quantiles`` instead finds each needed order statistic by bracket
selection:

1. one pass computes the count, min and max per (group, column);
2. a (group, column) with at most COLLECT_LIMIT values is finished by one
   pass that sorts just those values on an executor and picks the ranks;
3. a larger one gets an approximate-percentile grid (rank error at most
   n / ACCURACY, well inside one grid step); each wanted rank then gets a
   value bracket a few grid steps wide. A pass over the rows inside the old
   bracket counts the rows below the new one (so the rank inside it is known
   exactly), checks that the rank falls inside and sketches the new bracket
   again, until the bracket is small enough for step 2.

Without groups the columns stay side by side (unless COLLECT_LIMIT is set too low for useful samples): ``_search_columns`` takes a bounded random sample of each bracket,
narrows the bracket around the wanted ranks and counts the rows on either side of it. The sample only decides where to look;
the counts make the result exact.

Every pass is a scan plus a partial aggregation keyed by bracket; only a few
numbers per bracket reach the driver. A refinement shrinks a bracket by
about GRID / (2 * MARGIN + 1), so 10^12 rows need about four passes. Inputs
that are expensive to recompute should be materialised first, since each
pass reads the input again.

Quantile p of n values uses linear interpolation at position p * (n - 1)
(0-based), the usual "type 7" definition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

GRID = 1000
ACCURACY = 20 * GRID
MARGIN = 2
COLLECT_LIMIT = 200_000
BROADCAST_ROWS = 200_000
#: Values of a column that reach the driver at once when whole columns are searched.
SAMPLE = 50_000

_GRID_SQL = "array(" + ", ".join(str(i / GRID) for i in range(GRID + 1)) + ")"


@dataclass
class _Bracket:
    key: tuple            # (group values..., column name)
    ranks: list           # 1-based order statistics wanted inside this bracket
    lo: float             # closed value bracket known to hold every rank
    hi: float
    below: int            # rows of the column strictly below lo
    size: int             # rows inside [lo, hi]
    grid: list = None     # approximate percentiles of the rows inside [lo, hi]
    margin: int = MARGIN
    values: dict = field(default_factory=dict)


def long_values(df: DataFrame, columns, group_cols=()) -> DataFrame:
    """Unpivot ``columns`` into (group_cols..., column_name, x) with non-null x."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    stack = f"stack({len(columns)}, {pairs}) AS (column_name, x)"
    return (df.selectExpr(*[f"`{g}`" for g in group_cols], stack)
            .where(F.col("x").isNotNull()))


def _key_cols(group_cols):
    return list(group_cols) + ["column_name"]


def _brackets_frame(spark, values, brackets, group_cols, with_next=False):
    """Small frame (bid, keys..., b_lo, b_hi, below, ranks[, n_lo, n_hi]) joined to the values."""
    keys = _key_cols(group_cols)
    fields = ([StructField("bid", LongType(), False)] + [values.schema[k] for k in keys]
              + [StructField("b_lo", DoubleType()), StructField("b_hi", DoubleType()),
                 StructField("below", LongType()), StructField("ranks", ArrayType(LongType()))])
    if with_next:
        fields += [StructField("n_lo", DoubleType()), StructField("n_hi", DoubleType())]
    rows = []
    for i, b in enumerate(brackets):
        row = [i, *b.key, float(b.lo), float(b.hi), int(b.below), [int(r) for r in b.ranks]]
        if with_next:
            row += [float(b.next_lo), float(b.next_hi)]
        rows.append(tuple(row))
    return small_side(spark.createDataFrame(rows, StructType(fields)), len(rows))


def small_side(df: DataFrame, size: int) -> DataFrame:
    """Mark a frame of ``size`` rows for broadcasting, unless many groups make it large.

    Left alone, Spark may take the large side for the smaller one and move all values instead.
    """
    return F.broadcast(df) if size <= BROADCAST_ROWS else df


def _join(values, brackets_df, group_cols):
    keys = _key_cols(group_cols)
    cond = reduce(lambda a, b: a & b, [values[k].eqNullSafe(brackets_df[k]) for k in keys])
    joined = values.join(brackets_df, cond, "inner")
    extra = [c for c in brackets_df.columns if c not in keys]
    return joined.select(values["x"], *[brackets_df[c] for c in extra])


def exact_quantiles(df: DataFrame, columns, probs, group_cols=(),
                    collect_limit: int = COLLECT_LIMIT) -> dict:
    """Exact type-7 quantiles of ``columns`` (per group) at ``probs``.

    Returns ``{(group values..., column): {"n": n, "min": .., "max": .., p: value, "around": {p: (below, above, part)}}}``
    with the values next to each quantile and how far it lies between them, for every (group, column) with at least one non-null value; columns
    without values are absent (callers treat their quantiles as null).
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    keys = _key_cols(group_cols)
    side_by_side = not group_cols and collect_limit >= SAMPLE
    if not side_by_side:
        values = long_values(df, columns, group_cols)
        stats = (values.groupBy(*keys)
                 .agg(F.count("x").alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"))
                 .collect())
    else:
        stats = _column_ranges(df, columns)
    result, brackets = {}, []
    for row in stats:
        key = tuple(row[k] for k in keys)
        n = row["n"]
        result[key] = {"n": n, "min": row["mn"], "max": row["mx"], "around": {}}
        ranks = set()
        for p in probs:
            pos = p * (n - 1)
            ranks.update((int(math.floor(pos)) + 1, int(math.ceil(pos)) + 1))
        brackets.append(_Bracket(key=key, ranks=sorted(ranks), lo=row["mn"], hi=row["mx"], below=0, size=n))

    found = (_search_columns(df, brackets, SAMPLE) if side_by_side
             else _select(spark, values, brackets, group_cols, collect_limit))
    for key, entry in result.items():
        n = entry["n"]
        for p in probs:
            pos = p * (n - 1)
            v1 = found[(key, int(math.floor(pos)) + 1)]
            v2 = found[(key, int(math.ceil(pos)) + 1)]
            entry["around"][p] = v1, v2, pos - math.floor(pos)
            entry[p] = between(*entry["around"][p])
    return result


def between(below: float, above: float, part: float) -> float:
    return below if part == 0 or below == above else below + part * (above - below)


def _double(name: str):
    return F.col(f"`{name}`").cast("double")


def _column_ranges(df: DataFrame, columns) -> list:
    """Count, smallest and largest value of every column that has values."""
    if not columns:
        return []
    row = df.agg(*[F.struct(F.count(_double(c)).alias("n"), F.min(_double(c)).alias("mn"), F.max(_double(c)).alias("mx"))
                   for c in columns]).first()
    return [{"column_name": c, **r.asDict()} for c, r in zip(columns, row) if r["n"]]


def _search_columns(df: DataFrame, brackets: list, most: int) -> dict:
    """Values at the ranks of every bracket; at most about ``most`` values per bracket reach the driver at once."""
    found, pending = {}, brackets
    while True:
        found.update({(b.key, r): b.lo for b in pending if b.lo == b.hi for r in b.ranks})
        pending = [b for b in pending if b.lo != b.hi]
        if not pending:
            return found
        samples, narrowed = _sampled_values(df, pending, most), []
        for b, sample in zip(pending, samples):
            if b.size <= most:
                found.update({(b.key, r): float(sample[r - b.below - 1]) for r in b.ranks})
            else:
                narrowed += [(b, ranks, *_likely_range(b, ranks, sample)) for ranks in _neighbours(b.ranks)]
        pending = _divide(df, narrowed, found)


def _sampled_values(df: DataFrame, brackets: list, most: int) -> list:
    """Sorted values inside each bracket: all of them if there are at most ``most``, else about so many.

    Rows whose random number is too large for every bracket are left out before their values are looked at.
    """
    largest = max(min(1.0, most / b.size) for b in brackets)
    picked = [F.when((_double(b.key[-1]) >= b.lo) & (_double(b.key[-1]) <= b.hi) & (F.col("__u") < min(1.0, most / b.size)),
                     F.struct(F.lit(i).alias("bracket"), _double(b.key[-1]).alias("x"))) for i, b in enumerate(brackets)]
    rows = (df.select("*", F.rand(11).alias("__u")).where(F.col("__u") < largest).select(F.explode(F.array_compact(F.array(*picked))).alias("p"))
            .select("p.*").toPandas())
    values = dict(iter(rows.groupby("bracket")["x"]))
    return [np.sort(values[i].to_numpy()) if i in values else np.empty(0) for i in range(len(brackets))]


def _likely_range(b: _Bracket, ranks: list, sample: np.ndarray):
    """Sampled values that have the ranks between them, but for about one search in a million."""
    ends = []
    for rank, side in ((ranks[0], -1), (ranks[-1], 1)):
        part = (rank - b.below - 0.5) / b.size
        at = part * len(sample) + side * (5 * math.sqrt(len(sample) * part * (1 - part)) + 5)
        ends.append(float(sample[int(at)]) if 0 <= at < len(sample) else b.lo if side < 0 else b.hi)
    return ends


def _divide(df: DataFrame, narrowed: list, found: dict) -> list:
    """Count around each likely range; ranks at its ends are settled, the others go on in the part that holds them."""
    if not narrowed:
        return []
    counts = df.agg(*[F.struct(*[F.count_if(c).alias(f"c{i}") for i, c in enumerate((x < lo, x <= lo, x < hi, x <= hi))])
                      for b, _, lo, hi in narrowed for x in [_double(b.key[-1])]]).first()
    pending = []
    for (b, ranks, lo, hi), (below_lo, upto_lo, below_hi, upto_hi) in zip(narrowed, counts):
        found.update({(b.key, r): lo for r in ranks if below_lo < r <= upto_lo})
        found.update({(b.key, r): hi for r in ranks if below_hi < r <= upto_hi})
        for first, last, start, end in ((b.below, below_lo, b.lo, math.nextafter(lo, -math.inf)),
                                        (upto_lo, below_hi, math.nextafter(lo, math.inf), math.nextafter(hi, -math.inf)),
                                        (upto_hi, b.below + b.size, math.nextafter(hi, math.inf), b.hi)):
            inside = [r for r in ranks if first < r <= last]
            if inside:
                pending.append(_Bracket(key=b.key, ranks=inside, lo=start, hi=end, below=first, size=last - first))
    return pending


def _select(spark, values, brackets, group_cols, collect_limit):
    found = {}
    pending = []
    for b in brackets:
        if b.lo == b.hi:
            found.update({(b.key, r): b.lo for r in b.ranks})
        else:
            pending.append(b)
    large = [b for b in pending if b.size > collect_limit]
    if large:
        _sketch_pass(spark, values, large, group_cols)
    for _ in range(64):
        small = [b for b in pending if b.size <= collect_limit]
        large = [b for b in pending if b.size > collect_limit]
        if small:
            found.update(_collect_pass(spark, values, small, group_cols))
        if not large:
            return found
        pending = _refine_pass(spark, values, large, group_cols, found)
    raise RuntimeError("exact quantile selection did not converge")


def _sketch_pass(spark, values, brackets, group_cols):
    bdf = _brackets_frame(spark, values, brackets, group_cols)
    rows = (_join(values, bdf, group_cols).groupBy("bid")
            .agg(F.expr(f"percentile_approx(x, {_GRID_SQL}, {ACCURACY})").alias("grid")).collect())
    grids = {r["bid"]: list(r["grid"]) for r in rows}
    for i, b in enumerate(brackets):
        b.grid = grids[i]


def _collect_pass(spark, values, brackets, group_cols):
    """Sort the rows of each small bracket on an executor and pick its ranks."""
    bdf = _brackets_frame(spark, values, brackets, group_cols)
    joined = _join(values, bdf, group_cols).where((F.col("x") >= F.col("b_lo")) & (F.col("x") <= F.col("b_hi")))
    sorted_x = F.sort_array(F.collect_list("x"))
    below = F.first("below")
    rows = (joined.groupBy("bid")
            .agg(F.transform(F.first("ranks"), lambda r: F.element_at(sorted_x, (r - below).cast("int")))
                 .alias("v"))
            .collect())
    got = {r["bid"]: r["v"] for r in rows}
    out = {}
    for i, b in enumerate(brackets):
        for r, v in zip(b.ranks, got[i]):
            out[(b.key, r)] = v
    return out


def _neighbours(ranks: list) -> list:
    """Sorted ranks cut into runs of consecutive ones (a quantile between two values needs both)."""
    runs = [[ranks[0]]]
    for rank in ranks[1:]:
        if rank == runs[-1][-1] + 1:
            runs[-1].append(rank)
        else:
            runs.append([rank])
    return runs


def _next_bracket(b: _Bracket, ranks: list):
    first, last = ((r - b.below - 0.5) / b.size for r in (ranks[0], ranks[-1]))
    i_lo = max(0, int(math.floor(first * GRID)) - b.margin)
    i_hi = min(GRID, int(math.ceil(last * GRID)) + b.margin)
    return b.grid[i_lo], b.grid[i_hi]


def _refine_pass(spark, values, brackets, group_cols, found):
    """Narrow every large bracket around its ranks, neighbouring ones together (one pass for all of them)."""
    parts = []
    for b in brackets:
        for ranks in _neighbours(b.ranks):
            nb = _Bracket(key=b.key, ranks=ranks, lo=b.lo, hi=b.hi, below=b.below, size=b.size,
                          grid=b.grid, margin=b.margin)
            nb.next_lo, nb.next_hi = _next_bracket(b, ranks)
            parts.append(nb)
    bdf = _brackets_frame(spark, values, parts, group_cols, with_next=True)
    rows = (_join(values, bdf, group_cols)
            .where((F.col("x") >= F.col("b_lo")) & (F.col("x") <= F.col("b_hi")))
            .groupBy("bid")
            .agg(F.count_if(F.col("x") < F.col("n_lo")).alias("skipped"),
                 F.count_if(F.col("x") == F.col("n_lo")).alias("at_lo"),
                 F.count_if((F.col("x") > F.col("n_lo")) & (F.col("x") < F.col("n_hi"))).alias("size"),
                 F.count_if((F.col("x") == F.col("n_hi")) & (F.col("n_hi") > F.col("n_lo"))).alias("at_hi"),
                 F.expr(f"percentile_approx(CASE WHEN x > n_lo AND x < n_hi THEN x END, {_GRID_SQL}, "
                        f"{ACCURACY})").alias("grid"))
            .collect())
    got = {r["bid"]: r for r in rows}
    pending = []
    for i, b in enumerate(parts):
        r = got[i]
        below = b.below + r["skipped"]
        inside = below + r["at_lo"]
        end = inside + r["size"]
        within = [rank for rank in b.ranks if inside < rank <= end]
        lost = [rank for rank in b.ranks if not below < rank <= end + r["at_hi"]]
        # Values repeated at the ends are settled, so every pass leaves a smaller bracket.
        found.update({(b.key, rank): b.next_lo for rank in b.ranks if below < rank <= inside})
        found.update({(b.key, rank): b.next_hi for rank in b.ranks if end < rank <= end + r["at_hi"]})
        if within:
            pending.append(_Bracket(key=b.key, ranks=within, lo=math.nextafter(b.next_lo, math.inf),
                                    hi=math.nextafter(b.next_hi, -math.inf), below=inside, size=r["size"],
                                    grid=list(r["grid"])))
        if lost:
            # The sketch bound was not met (it should not happen): widen and retry.
            pending.append(_Bracket(key=b.key, ranks=lost, lo=b.lo, hi=b.hi, below=b.below, size=b.size, grid=b.grid,
                                    margin=4 * b.margin))
    return pending
