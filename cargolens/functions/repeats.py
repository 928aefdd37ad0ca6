"""The different rows of a table, each with its number of copies.

Grouping by every column collects rows before the shuffle, too. Where nearly all rows differ, that saves nothing
and fills the memory of each task with its whole share of the table. ``counted_rows`` therefore deals the
rows out first, in parts of bounded size. Only rows that a quick look finds again and again are collected beforehand.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.exprs import col

ROWS_PER_PART = 250_000
#: A row is frequent if it comes up so often among one in LOOK_AT rows.
LOOK_AT, FREQUENT = 1000, 20


def counted_rows(df: DataFrame) -> DataFrame:
    """Each different row of ``df`` once, with its number of copies as ``count``. Nulls equal nulls."""
    columns = [col(c) for c in df.columns]
    parts = math.ceil(df.count() / ROWS_PER_PART)
    if parts <= 1:
        return df.groupBy(*columns).count()
    row = F.xxhash64(F.struct(*columns))
    frequent = [r[0] for r in df.where(F.rand(7) < 1 / LOOK_AT).groupBy(row.alias("row")).count()
                .where(F.col("count") >= FREQUENT).collect()]
    if not frequent:
        return df.repartition(parts, *columns).groupBy(*columns).count()
    known = F.broadcast(df.sparkSession.createDataFrame([(h,) for h in frequent], "__row long"))
    tagged = df.withColumn("__row", row)
    rest = tagged.join(known, "__row", "left_anti").select(*columns).repartition(parts, *columns)
    return (rest.groupBy(*columns).count()
            .unionAll(tagged.join(known, "__row", "left_semi").select(*columns).groupBy(*columns).count()))
