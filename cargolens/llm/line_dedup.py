"""Remove lines that many documents share, with levelled sorted runs of line hashes.

The index counts in how many documents each line occurs. Documents arrive in batches. A
batch's lines are merge-joined against the settled lines (known to be frequent) and only
the others are counted and added as a new sorted run. When a level has ``fanout`` runs they are merged
into one run of the next level; lines that reach the threshold while merging are settled.
So every count is rewritten once per level, not once per batch.
"""

from __future__ import annotations

import functools

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.tables import ROW_KEY, row_key, written


def line_key(line: bytes, min_chars: int = 1) -> bytes | None:
    """128-bit hash of a UTF-8 line without white space at its ends, A-Z lower-cased; None if too short."""
    line = line.strip().lower()
    if len(line) < min_chars or (min_chars > 1 and len(line.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line)


def _keys(texts: pa.Array, min_chars: int, distinct: bool) -> pa.Array:
    found = []
    for text in texts:
        keys = [line_key(line, min_chars) for line in (text.as_py() or "").encode().split(b"\n")]
        found.append([k for k in dict.fromkeys(keys) if k] if distinct else keys)
    return pa.array(found, pa.list_(pa.binary()))


def line_keys(text, min_chars: int = 1, distinct: bool = False):
    """Array column with the key of each line, or with the document's distinct keys."""

    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        return _keys(texts, min_chars, distinct)

    return keys(text)


def without_lines(text, places):
    """Column of texts without the lines at the given places."""

    @F.arrow_udf("string")
    def rest(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept = []
        for value, gone in zip(texts, dropped):
            lines, out = (value.as_py() or "").split("\n"), set(gone.as_py() or ())
            kept.append("\n".join(line for i, line in enumerate(lines) if i not in out))
        return pa.array(kept, pa.string())

    return rest(text, places)


class LineRuns:
    """Document counts of line hashes in levelled sorted runs, and the settled frequent lines."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 2):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.settled = spark.createDataFrame([], "line binary")

    def add(self, lines: DataFrame) -> None:
        """Count a batch: ``lines`` has one row (``line``) per document and distinct line in it."""
        counts = lines.groupBy("line").agg(F.count("*").alias("docs"))
        fresh = counts.join(self.settled, "line", "left_anti")
        self.levels[0].append(written(fresh.sortWithinPartitions("line"), "lines"))
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                self._merge(level)

    def finish(self) -> DataFrame:
        """Merge what is left and return all frequent lines (``line``)."""
        self.levels = [[run for runs in self.levels for run in runs]]
        if self.levels[0]:
            self._merge(0)
        return self.settled

    def _merge(self, level: int) -> None:
        merged = functools.reduce(DataFrame.unionAll, self.levels[level])
        merged = written(merged.groupBy("line").agg(F.sum("docs").alias("docs")).sortWithinPartitions("line"), "lines")
        self.levels[level] = []
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.levels[level + 1].append(merged.where(F.col("docs") < self.min_docs))
        self.settled = written(self.settled.unionAll(merged.where(F.col("docs") >= self.min_docs).select("line")),
                               "lines")


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 8) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    Returns all columns of ``docs`` in the struct ``doc``, with ``kept_text``, ``n_lines`` (before
    dropping) and ``n_dropped``. Each row is a document, repeated rows too. A null or empty text is
    one empty line, which has no key and stays. ``batches`` only says in how many parts the
    index is fed; the result doesn't depend on it.
    """
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        runs.add(part.select(F.explode(line_keys("text", min_chars, distinct=True)).alias("line")))
    frequent = runs.finish()
    lines = docs.select(*row_key("doc_id", "text"), F.posexplode(line_keys("text", min_chars)).alias("place", "line"))
    dropped = (lines.join(frequent, "line", "left_semi").groupBy(*ROW_KEY)
               .agg(F.collect_set("place").alias("dropped")))
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return (docs.select(F.struct("*").alias("doc"), *row_key("doc_id", "text")).join(dropped, ROW_KEY, "left")
            .select("doc", without_lines("doc.text", "dropped").alias("kept_text"),
                    (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
                    F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped")))
