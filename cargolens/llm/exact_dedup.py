"""Exact de-duplication against an index of cuckoo filters in front of bucketed keys.

The index knows every live text by its SHA-256 digest. Digests are dealt into buckets; each
bucket has a cuckoo filter of 16-bit marks and the full keys behind it. Most arriving texts are
new, and the filter says so without reading the keys. Only its hits are joined with the
keys, which settles false alarms. Unlike a Bloom filter it also forgets deleted texts. A
filter that overflows is built again, twice as large, from the bucket's keys.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.tables import ROW_KEY, row_key, written

SLOTS, MAX_MOVES = 4, 200


class CuckooFilter:
    """Set of digests with deletion: each leaves a 16-bit mark in one of two rows of four slots."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks  # uint16, shape (rows, SLOTS), 0 is free; rows is a power of two

    @classmethod
    def sized(cls, digests: int) -> CuckooFilter:
        rows = 1 << max(4, (int(digests / SLOTS / 0.8)).bit_length())
        return cls(np.zeros((rows, SLOTS), np.uint16))

    def _places(self, digests: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(d[:16] for d in digests), "<u8").reshape(-1, 2)
        marks = (words[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.int64)
        first = (words[:, 1] % np.uint64(len(self.marks))).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, place, mark):
        return place ^ (mark * 0x5BD1E995 & (len(self.marks) - 1))

    def has(self, digests: list[bytes]) -> np.ndarray:
        marks, first, second = self._places(digests)
        return ((self.marks[first] == marks[:, None]) | (self.marks[second] == marks[:, None])).any(axis=1)

    def add(self, digests: list[bytes]) -> bool:
        """Insert digests that are not yet live; False if the filter overflowed and must be rebuilt."""
        for mark, place, second in zip(*(x.tolist() for x in self._places(digests))):
            for place in (place, second):
                free = np.flatnonzero(self.marks[place] == 0)
                if len(free):
                    self.marks[place, free[0]] = mark
                    break
            else:
                for move in range(MAX_MOVES):
                    slot = (mark + move) % SLOTS
                    mark, self.marks[place, slot] = int(self.marks[place, slot]), mark
                    place = self._other(place, mark)
                    free = np.flatnonzero(self.marks[place] == 0)
                    if len(free):
                        self.marks[place, free[0]] = mark
                        break
                else:
                    return False
        return True

    def remove(self, digests: list[bytes]) -> None:
        """Forget digests that are live; each clears one slot."""
        for mark, first, second in zip(*self._places(digests)):
            place = first if (self.marks[first] == mark).any() else second
            self.marks[place, np.flatnonzero(self.marks[place] == mark)[0]] = 0


def _built(digests: list[bytes], expected: int) -> CuckooFilter:
    while True:
        index = CuckooFilter.sized(expected)
        if index.add(digests):
            return index
        expected = 2 * max(expected, 1)


def _as_row(rows: pa.Table, index: CuckooFilter | None) -> pa.Table:
    """The bucket of ``rows`` with its filter; a filter that overflowed is null."""
    marks = pa.array([index.marks.tobytes() if index else None], pa.binary())
    return pa.table({"bucket": rows["bucket"].slice(0, 1), "marks": marks})


def _from(filters: pa.Table, expected: int = 0) -> CuckooFilter:
    if not len(filters):
        return CuckooFilter.sized(expected)
    return CuckooFilter(np.frombuffer(filters["marks"][0].as_py(), np.uint16).reshape(-1, SLOTS).copy())


class DigestIndex:
    """Live digests over many deliveries.

    ``keys`` has one row per live digest: ``bucket``, ``digest``, ``keep`` (the row that stands for it; the
    largest wins) and ``copies``. ``filters`` has one row per bucket. ``buckets`` bounds what one task holds:
    choose it so that a bucket has at most some hundred thousand digests.
    """

    def __init__(self, spark: SparkSession, keep_type: str, buckets: int):
        self.buckets = buckets
        self.keys = spark.createDataFrame([], f"bucket int, digest binary, keep {keep_type}, copies long")
        self.filters = spark.createDataFrame([], "bucket int, marks binary")

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(self.buckets)).cast("int"))

    def seen(self, digests: DataFrame) -> DataFrame:
        """``digests`` with ``live``: whether the digest is in the index. Only filter hits read the keys."""
        kind = digests.schema

        def probe(rows: pa.Table, filters: pa.Table) -> pa.Table:
            known = len(rows) and len(filters)
            hit = _from(filters).has(rows["digest"].to_pylist()) if known else np.zeros(len(rows), bool)
            return rows.append_column("hit", pa.array(hit))

        names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kind)
        probed = written(self._bucketed(digests).groupBy("bucket").cogroup(self.filters.groupBy("bucket"))
                         .applyInArrow(probe, f"{names}, bucket int, hit boolean"), "digests")
        live = self.keys.select("digest", F.lit(True).alias("live"))
        hits = probed.where("hit").join(live, "digest", "left")
        return (hits.select(*kind.names, F.coalesce("live", F.lit(False)).alias("live"))
                .unionAll(probed.where("not hit").select(*kind.names, F.lit(False).alias("live"))))

    def add(self, arrived: DataFrame) -> None:
        """Add a delivery with one row per digest: ``digest``, ``keep``, ``copies``."""
        arrived = written(self._bucketed(self.seen(arrived)), "digests")
        fresh = arrived.where("not live").select("bucket", "digest", "keep", "copies")
        more = arrived.where("live").select("digest", F.col("keep").alias("k"), F.col("copies").alias("c"))
        known = self.keys.join(more, "digest", "left").select(
            "bucket", "digest", F.greatest("keep", "k").alias("keep"),
            (F.col("copies") + F.coalesce("c", F.lit(0))).alias("copies"))
        keys = written(known.unionAll(fresh), "digests")

        def insert(rows: pa.Table, filters: pa.Table) -> pa.Table:
            if not len(rows):
                return filters
            index = _from(filters, len(rows))
            return _as_row(rows, index if index.add(rows["digest"].to_pylist()) else None)

        filters = written(fresh.select("bucket", "digest").groupBy("bucket").cogroup(self.filters.groupBy("bucket"))
                          .applyInArrow(insert, "bucket int, marks binary"), "digests")
        self.keys, self.filters = keys, self._resized(filters, keys)

    def remove(self, digests: DataFrame) -> None:
        """Forget the digests of deleted texts (``digest``, one row each); unknown ones are ignored."""
        gone = written(self._bucketed(self.seen(digests.select("digest").distinct())).where("live"), "digests")

        def forget(rows: pa.Table, filters: pa.Table) -> pa.Table:
            if not len(rows):
                return filters
            index = _from(filters)
            index.remove(rows["digest"].to_pylist())
            return _as_row(rows, index)

        self.filters = written(gone.groupBy("bucket").cogroup(self.filters.groupBy("bucket"))
                               .applyInArrow(forget, "bucket int, marks binary"), "digests")
        self.keys = written(self.keys.join(gone, "digest", "left_anti").select(*self.keys.columns), "digests")

    def _resized(self, filters: DataFrame, keys: DataFrame) -> DataFrame:
        """Build overflowed filters (without ``marks``) again from the stored keys."""
        full = filters.where("marks is null")
        if full.isEmpty():
            return filters

        def rebuild(rows: pa.Table) -> pa.Table:
            return _as_row(rows, _built(rows["digest"].to_pylist(), 2 * len(rows)))

        rebuilt = (keys.select("bucket", "digest").join(full, "bucket", "left_semi").groupBy("bucket")
                   .applyInArrow(rebuild, "bucket int, marks binary"))
        return written(filters.where("marks is not null").unionAll(rebuilt), "digests")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with A-Z lower-cased; null counts as empty."""

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        lowered = pc.ascii_lower(pc.fill_null(texts, ""))
        return pa.array([hashlib.sha256(t.as_buffer()).digest() for t in lowered], pa.binary())

    return digest(text)


def exact_duplicates(docs: DataFrame, deliveries: int = 2, buckets: int | None = None) -> DataFrame:
    """Group of equal texts of every document; the row with the largest doc_id stays.

    Returns one row per row of ``docs``: its row key over ``doc_id`` and ``text``, ``doc_id``, ``digest``,
    ``keep_id``, ``group_size`` and ``kept``. Copies are counted before anything is shuffled by
    digest, so a text that fills a third of the corpus is one row of the index. Rows that repeat both
    doc_id and text are the same document and get the same answer; a null doc_id stays only if
    no copy has an id. ``deliveries`` is the number of parts in which the index takes the table; the
    result doesn't depend on it.
    """
    rows = written(docs.select(*row_key("doc_id", "text"), "doc_id", text_digest(F.col("text")).alias("digest")), "exact")
    keep = F.struct("doc_id", *ROW_KEY)
    buckets = buckets or rows.count() // 100_000 + 8
    index = DigestIndex(docs.sparkSession, rows.select(keep.alias("k")).schema["k"].dataType.simpleString(), buckets)
    for part in range(deliveries):
        index.add(rows.where(F.pmod(F.col("row_a"), F.lit(deliveries)) == part)
                  .groupBy("digest").agg(F.max(keep).alias("keep"), F.count("*").alias("copies")))
    return rows.join(index.keys.drop("bucket"), "digest").select(
        *ROW_KEY, "doc_id", "digest", F.col("keep.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        ((F.col("row_a") == F.col("keep.row_a")) & (F.col("row_b") == F.col("keep.row_b"))).alias("kept"))
