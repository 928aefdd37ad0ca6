"""Written intermediate tables and row selection by content, shared by the corpus operators."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.session import shared_dir

ROW_KEY = ["row_a", "row_b"]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new folder of the shared storage and read it back.

    Cuts the lineage with ordinary Parquet files that every executor can read again
    after another one was lost.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str | Column) -> list[Column]:
    """128 bits that identify a row by its content; rows equal in ``columns`` are interchangeable.

    Hashes skip nulls, so which columns are null is hashed as well.
    """
    content = [*columns, *[F.isnull(c) for c in columns]]
    return [F.xxhash64(*content).alias(ROW_KEY[0]), F.xxhash64(F.lit(1), *content).alias(ROW_KEY[1])]


def take_rows(docs: DataFrame, taken: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``docs`` whose key over ``columns`` is in ``taken``, each ``copies`` times.

    ``taken`` has one row per key (``row_a``, ``row_b``, ``copies``). Rows repeated in
    ``docs`` count once. All columns of ``docs`` come back, whatever their names.
    """
    same = Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY)
    return (docs.select(F.struct("*").alias("doc"), *row_key(*columns))
            .join(taken.select(*ROW_KEY, "copies"), ROW_KEY)
            .withColumn("nth", F.row_number().over(same)).where("nth = 1")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("doc.*"))
