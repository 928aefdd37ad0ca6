"""Small column-expression helpers shared by the operators.

All helpers build JVM-side expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    return F.col(f"`{name}`")


def flag_is(name: str, value: int) -> Column:
    """1 when the flag equals ``value``, else 0 (null counts as 0)."""
    return F.when(col(name) == value, 1).otherwise(0)


def flag_not_one(name: str) -> Column:
    """1 when the flag is present and differs from 1 (late / inaccurate), else 0."""
    return F.when(col(name).isNotNull() & (col(name) != 1), 1).otherwise(0)


def count_where(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rows() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def round_half_up(c: Column, scale: int = 2, precision: int = 18) -> Column:
    """Round half away from zero into DECIMAL(precision, scale).

    Spark rounds a double through its shortest decimal text, so 2.675 rounds
    to 2.68 as written, not as its nearest binary value.
    """
    return F.round(c.cast("double"), scale).cast(f"decimal({precision},{scale})")


def product_or_null(a: str, b: str) -> Column:
    return col(a) * col(b)
