"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint is cut into blocks. Two fingerprints that differ in at most ``max_bits`` bits
agree on at least ``blocks - max_bits`` whole blocks, so joining on every choice of that many
blocks finds all close pairs; the Hamming distance is then checked.
"""

from __future__ import annotations

from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.links import components, link_buckets
from cargolens.llm.tables import ROW_KEY, row_key, written


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. Fewer words than
    a shingle make one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*shifted)), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Column of signed 64-bit fingerprints."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def block_keys(fp: Column, max_bits: int, blocks: int) -> Column:
    """Array of keys, one for each choice of ``blocks - max_bits`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [F.shiftrightunsigned(fp, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(n), *[parts[i] for i in chosen])
                     for n, chosen in enumerate(combinations(range(blocks), blocks - max_bits))])


def block_count(fingerprints: int, max_bits: int, per_bucket: int = 256) -> int:
    """Fewest blocks, from ``max_bits + 2``, whose keys have so many bits that chance fills a bucket with few rows."""
    return next(n for n in count(max_bits + 2)
                if fingerprints >> 64 // n * (n - max_bits) <= per_bucket or n == 64)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int | None = None) -> DataFrame:
    """Fingerprint and group of every document; links are chained into groups.

    Returns one row per row of ``docs``: its row key over ``doc_id`` and ``text``, ``doc_id``,
    ``fingerprint``, ``component_id`` (smallest doc_id of the group) and ``first`` (this row stands for the
    group). Equal fingerprints are compared once, so copies cost nothing extra. Texts without words
    have fingerprint 0 and are linked like any other. A null doc_id stands for a group only if
    all its ids are null. More ``blocks`` mean fewer chance meetings and more keys; every setting
    finds the same groups. By default they follow from the number of different fingerprints.
    """
    rows = written(docs.select(*row_key("doc_id", "text"), "doc_id",
                               fingerprints(F.col("text"), shingle_words).alias("node")), "simhash")
    lead = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", *ROW_KEY)
    distinct = written(rows.groupBy("node").agg(F.min(lead).alias("lead")), "simhash")
    blocks = blocks or block_count(distinct.count(), max_bits)
    members = distinct.select("node", F.explode(block_keys(F.col("node"), max_bits, blocks)).alias("bucket"))
    groups = components(link_buckets(
        members, lambda cell: cell["node"].to_numpy().view(np.uint64),
        lambda row, others: np.bitwise_count(others ^ row) <= max_bits))
    heads = groups.join(distinct, "node").groupBy("root").agg(F.min("lead").alias("head"))
    heads = distinct.join(groups.join(heads, "root").select("node", "head"), "node", "left")
    heads = heads.select("node", F.coalesce("head", "lead").alias("head"))
    return rows.join(heads, "node").select(
        *ROW_KEY, "doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"),
        ((F.col("row_a") == F.col("head.row_a")) & (F.col("row_b") == F.col("head.row_b"))).alias("first"))
