"""Assign rows to shards by jump consistent hashing.

The shard follows from the row's key and the number of shards alone, without a table of
ring positions. When a shard is appended, a row either stays or moves to the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.tables import written


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key (Lamping and Veach, 2014), for all keys at once."""
    state = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64) / 2.0 ** 31
        ahead[moving] = ((shard[moving] + 1) / draw).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard number from 0 for a long key column without nulls."""

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return shard(key)


def shard_rows(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Shard, place in the shard and shard after growing by one, for every row.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``law``
    (always ``key``), ``shard``, ``slot`` (0, 1, ... without gaps in each shard) and
    ``grown_shard``. Keys are hashed first, so runs of consecutive ids spread evenly; a null
    key is a key like any other and always goes to the same shard. A null text counts as
    empty. Slots are counted per input partition and shifted by the counts of the earlier
    ones, so no shard passes through one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(key).alias("hashed"),
                       F.monotonically_increasing_id().alias("row"))
    rows = written(rows, "sharding")
    rows = rows.withColumns({"shard": shard_of(F.col("hashed"), shards),
                             "grown_shard": shard_of(F.col("hashed"), shards + 1),
                             "part": F.shiftright("row", 33)})
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "part").agg(F.count("*").alias("held"))
              .select("shard", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start")))
    nth = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (rows.withColumn("nth", nth).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("nth") - 1).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", files_per_shard: int = 8) -> None:
    """Write ``docs`` below ``path`` with one folder ``shard=<n>`` per shard."""
    placed = docs.withColumn("shard", shard_of(F.xxhash64(key), shards))
    spread = F.pmod(F.xxhash64(*docs.columns), F.lit(files_per_shard))
    placed.repartition(shards * files_per_shard, "shard", spread).write.partitionBy("shard").parquet(path)
