"""Link rows that share a bucket, and turn links into groups, without building all pairs.

Similarity joins put rows into buckets so that similar rows meet in at least one. Inside a
bucket only the links of a spanning forest are emitted: they connect the same rows as all
links would, and their number never exceeds the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.tables import written

ROWS_PER_CHUNK = 4096


def meeting_cells(members: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Deal the rows of each ``bucket`` into cells so that every two of its rows meet.

    An ordinary bucket is one cell. A large one is cut into chunks, and each two chunks get a
    cell, so no task ever holds a whole hot bucket. Adds ``cell``, ``chunk`` and ``whole`` (the
    cell holds one chunk only, whose pairs are to be looked at there and nowhere else).
    """
    large = (members.groupBy("bucket").agg(F.count("*").alias("held")).where(F.col("held") > rows_per_chunk)
             .select("bucket", F.ceil(F.col("held") / rows_per_chunk).cast("int").alias("chunks")))
    chunks = F.coalesce("chunks", F.lit(1))
    dealt = (members.join(large, "bucket", "left")
             .withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(0)), chunks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1))))
    return (dealt.withColumn("cell", F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")))
            .withColumn("whole", F.col("chunk") == F.col("other")).drop("bucket", "chunks", "other"))


def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell with at least two rows, from all batches of a partition."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    cell = table["cell"].to_numpy()
    order = np.argsort(cell, kind="stable")
    edges = np.flatnonzero(np.diff(cell[order])) + 1
    starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(cell)]])
    table = table.take(order).combine_chunks()
    for k in np.flatnonzero(ends - starts > 1):
        yield table.slice(starts[k], ends[k] - starts[k])


def forest(rows: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (from, to) of links that connect what ``near`` connects.

    ``near(row, others)`` says which of ``others`` are linked to ``row``. Rows already reached are
    not compared again, so a dense group costs little more than one pass.
    """
    left, queue, links = np.arange(1, len(rows)), [0], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        at = queue.pop()
        hit = near(rows[at], rows[left])
        if hit.any():
            links.append((np.full(hit.sum(), at), left[hit]))
            queue.extend(left[hit])
            left = left[~hit]
    if not links:
        return np.empty(0, int), np.empty(0, int)
    return tuple(np.concatenate(side) for side in zip(*links))


def link_buckets(members: DataFrame, load: Callable[[pa.Table], np.ndarray],
                 near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (``a``, ``b``) that connect near nodes sharing a bucket.

    ``members`` has the long columns ``bucket`` and ``node`` and whatever ``load`` turns into one
    array row per table row.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells_of(batches):
            a, b = forest(load(cell), near)
            if len(a):
                node = cell["node"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    cells = meeting_cells(members).drop("chunk", "whole")
    return cells.repartition("cell").mapInArrow(find, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (``node``, ``root``), roots included.

    Alternates two steps until nothing changes (Kiveris and others, 2014): every node ties its
    larger neighbours, then its smaller ones, to the smallest node next to it. Each round
    is written to shared storage; the number of rounds grows with the logarithm of the
    longest chain.
    """
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u != v").distinct())
    edges, before = written(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionAll(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
