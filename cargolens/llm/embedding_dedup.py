"""Near-duplicate embeddings by cross-polytope hashing with multiprobe buckets.

A vector is rotated by random signs and fast Hadamard transforms and hashed to the nearest
signed axis. Several such axes form a bucket; each vector also enters the buckets next to its
own, where one axis is replaced by the runner-up. Vectors that share a bucket are
compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cargolens.llm.links import cells_of, components, link_buckets, meeting_cells
from cargolens.llm.tables import written

#: Chance that two vectors with a cosine of 0.98 share an axis, counting runner-ups (measured: 0.91 to 0.96 for
#: 64 to 768 dimensions). Lower thresholds need a lower value.
SHARED_AXIS = 0.9
VECTORS_PER_BUCKET = 256
MISSED = 0.002


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation: for each row of ``signs``, flip signs, then a Hadamard transform."""
    n, width = vectors.shape
    for flips in signs:
        vectors = vectors * flips
        half = 1
        while half < width:
            pairs = vectors.reshape(n, width // (2 * half), 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
            half *= 2
        vectors = vectors / math.sqrt(width)
    return vectors


def probe_buckets(vectors: np.ndarray, tables: int, axes: int, seed: int = 11) -> np.ndarray:
    """Bucket numbers of each vector: per table its own and one for each replaced axis."""
    n, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :size] = vectors
    draw, at, out = np.random.default_rng(seed), np.arange(n), []
    for table in range(tables):
        best, second = [], []
        for _ in range(axes):
            turned = rotate(padded, draw.choice([-1.0, 1.0], (3, width)))
            top = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            swap = np.abs(turned[at, top[:, 0]]) < np.abs(turned[at, top[:, 1]])
            top[swap] = top[swap][:, ::-1]
            for found, axis in ((best, top[:, 0]), (second, top[:, 1])):
                found.append(2 * axis + (turned[at, axis] < 0))
        for changed in range(-1, axes):
            number = np.full(n, table, np.int64)
            for i in range(axes):
                number = number * 2 * width + (second if i == changed else best)[i]
            out.append(number)
    return np.stack(out, axis=1)


def hash_shape(rows: int, width: int, shared_axis: float = SHARED_AXIS) -> tuple[int, int]:
    """(tables, axes): axes so that buckets stay small at this many rows, tables so that few pairs are missed."""
    axes = max(2, math.ceil(math.log(max(rows, 1) / VECTORS_PER_BUCKET + 1) / math.log(2 * max(width, 2))))
    return math.ceil(math.log(MISSED) / math.log(1 - shared_axis ** axes)), axes


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.98, shared_axis: float = SHARED_AXIS) -> DataFrame:
    """Links and groups among vectors of equal label with a cosine of at least ``threshold``.

    Returns one row per row of ``table`` (``vec_id``, ``embedding``, ``label``): ``vec_id``, ``n_links``,
    ``component_id`` (smallest vec_id reachable) and ``kept`` (it is the row's own). A row links with nothing
    if its label is null or its vector is null, empty, zero or holds null or non-finite components.
    Equal vectors are compared once and counted as often as they occur. Hashing proposes the groups;
    the links are then counted exactly among all members of each group.
    """
    kind = "<f8" if isinstance(table.schema["embedding"].dataType.elementType, DoubleType) else "<f4"

    @F.arrow_udf("binary")
    def packed(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors:
            numbers = v.as_py()
            sound = numbers and None not in numbers
            if sound:
                numbers = np.array(numbers, kind)
                length = np.linalg.norm(numbers.astype(np.float64))
                sound = np.isfinite(length) and length > 0
            out.append(numbers.tobytes() if sound else None)
        return pa.array(out, pa.binary())

    def load(cell: pa.Table) -> np.ndarray:
        return _unit(np.frombuffer(b"".join(cell["vector"].to_pylist()), kind).reshape(len(cell), -1))

    rows = table.select("vec_id", "label", packed("embedding").alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("label").isNotNull() & F.col("vector").isNotNull(),
                                          F.xxhash64("label", "vector")))
    vectors = written(rows.where("node is not null").groupBy("node", "label", "vector")
                      .agg(F.min("vec_id").alias("lead"), F.count("*").alias("copies")), "vectors")
    size = vectors.agg(F.count("*"), F.coalesce(F.max(F.octet_length("vector")), F.lit(0))).first()
    tables, axes = hash_shape(size[0], size[1] // int(kind[-1]), shared_axis)

    @F.arrow_udf("array<long>")
    def probes(packed_vectors: pa.Array) -> pa.Array:
        # Vectors of different lengths may stand side by side; each length is hashed on its own.
        raw, found = packed_vectors.to_pylist(), [None] * len(packed_vectors)
        for length in {len(v) for v in raw}:
            at = [i for i, v in enumerate(raw) if len(v) == length]
            unit = _unit(np.frombuffer(b"".join(raw[i] for i in at), kind).reshape(len(at), -1))
            for i, numbers in zip(at, probe_buckets(unit, tables, axes)):
                found[i] = numbers
        return pa.array(found, pa.list_(pa.int64()))

    members = (vectors.select("node", "label", "vector", F.explode(probes("vector")).alias("number"))
               .select("node", "vector", F.xxhash64("label", F.octet_length("vector"), "number").alias("bucket")))
    groups = written(components(link_buckets(members, load, lambda row, others: others @ row >= threshold)), "vectors")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells_of(batches):
            unit, copies, node = load(cell), cell["copies"].to_numpy(), cell["node"].to_numpy()
            chunk, whole = cell["chunk"].to_numpy(), cell["whole"].to_numpy(zero_copy_only=False)
            links = np.zeros(len(unit), np.int64)
            for at in range(0, len(unit), 512):
                near = unit[at:at + 512] @ unit.T >= threshold
                near &= whole[at:at + 512, None] | (chunk[at:at + 512, None] != chunk)
                near[np.arange(len(near)), np.arange(at, at + len(near))] = False
                links[at:at + 512] = near @ copies
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links)], ["node", "links"])

    grouped = groups.join(vectors, "node")
    links = (meeting_cells(grouped.select("node", "vector", "copies", F.col("root").alias("bucket")))
             .repartition("cell").mapInArrow(count, "node long, links long")
             .groupBy("node").agg(F.sum("links").alias("links")))
    heads = grouped.groupBy("root").agg(F.min("lead").alias("head"))
    heads = groups.join(heads, "root").join(links, "node", "left").select("node", "head", "links")
    heads = vectors.select("node", "lead", "copies").join(heads, "node", "left")
    component = F.coalesce("head", "lead", "vec_id")
    return rows.select("vec_id", "node").join(heads, "node", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
