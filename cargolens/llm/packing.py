"""Pack token sequences of fixed capacity by Karmarkar-Karp multiway differencing.

Documents are tokenised and cut: whole sequences first, then pieces of at most ``piece_tokens``.
The pieces of a few hundred documents at a time are divided among as few sequences as their
sum allows. Differencing starts with one partial partition per piece and keeps merging the
two most uneven ones, fullest sequence against emptiest, which leaves sequences of nearly equal
length. If one still exceeds the capacity, the division is repeated with one sequence more.
"""

from __future__ import annotations

import base64
import heapq
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

#: How a byte-level vocabulary of this kind splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's only special token; where a text holds it, it is one token.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
WORDS_KEPT = 500_000


def difference(sizes: list[int], parts: int) -> list[list[int]]:
    """Divide the positions of ``sizes`` into ``parts`` lists with nearly equal sums."""
    bags: list = list(range(len(sizes)))  # an item, or the two bags that were joined
    heap = []
    for i, size in enumerate(sizes):
        sums, held = np.zeros(parts, np.int64), np.full(parts, -1)
        sums[0], held[0] = size, i
        heap.append((-size, i, sums, held))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, n, b, in_b = heapq.heappop(heap)
        sums, in_b = a + b[::-1], in_b[::-1]
        held = np.maximum(in_a, in_b)
        for i in np.flatnonzero((in_a >= 0) & (in_b >= 0)):
            bags.append((in_a[i], in_b[i]))
            held[i] = len(bags) - 1
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), n, sums, held[order]))
    out = []
    for bag in heap[0][3] if heap else []:
        items, open_bags = [], [bag] if bag >= 0 else []
        while open_bags:
            x = bags[open_bags.pop()]
            open_bags.extend(x) if isinstance(x, tuple) else items.append(x)
        out.append(items)
    return out


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """Lists of positions whose sums fit ``capacity``: as few as differencing can do."""
    parts = -(-sum(sizes) // capacity)
    while True:
        held = difference(sizes, parts)
        if all(sum(sizes[i] for i in items) <= capacity for items in held):
            return [sorted(items) for items in held if items]
        parts += 1


class TokenBytes:
    """Little-endian 32-bit token ids of texts, with the ids of frequent words kept at hand."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens=SPECIAL_TOKENS,
                                          mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        # A single space after a non-space always starts a new token, so such texts can be
        # encoded word by word. Runs of white space need the whole text.
        if re.search(r"\s ", text):
            return self.encode(text)
        first, *rest = text.split(" ")
        words, out = self.words, [self.encode(first)]
        for word in rest:
            ids = words.get(word)
            if ids is None:
                if len(words) >= WORDS_KEPT:
                    words.clear()
                ids = words[word] = self.encode(" " + word)
            out.append(ids)
        return b"".join(out)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 1, piece_tokens: int = 512,
                   docs_per_group: int = 256, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` tokens.

    ``ranks_path`` is a byte-level vocabulary as ranks (a line per token: base64, number), read by
    the driver. Every document ends with ``end_id``; a null or empty text is that token alone. A
    special token in a text keeps its one id. Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` per piece, and the token ids (``ids``) if asked. Each task packs the
    documents it reads, so nothing is shuffled; sequence numbers are unique but not
    consecutive.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *[StructField(f, LongType()) for f in fields]]
                        + [StructField("ids", ArrayType(IntegerType()))] * with_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = TokenBytes(ranks.value), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            full = [i for i, r in enumerate(rows) if r[2] == capacity]
            loose = [i for i, r in enumerate(rows) if r[2] < capacity]
            held = [[i] for i in full] + [[loose[i] for i in items] for items in fill([rows[i][2] for i in loose], capacity)]
            out = []
            for items in held:
                offset = 0
                for i in items:
                    doc_id, start, length, ids, total = rows[i]
                    out.append((doc_id, start, length, zlib.crc32(ids), total, sequence, offset)
                               + (np.frombuffer(ids, "<i4"),) * with_ids)
                    offset += length
                sequence += 1
            columns = zip(*out)
            types = [batch.schema.field("doc_id").type] + [pa.int64()] * len(fields) + [pa.list_(pa.int32())] * with_ids
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        rows, count = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                whole = total - total % capacity
                cuts = [*range(0, whole, capacity), *range(whole, total, piece_tokens), total]
                rows += [(doc_id.as_py(), a, b - a, ids[4 * a:4 * b], total) for a, b in zip(cuts, cuts[1:])]
                count += 1
                if count == docs_per_group:
                    yield packed(rows)
                    rows, count = [], 0
        if rows:
            yield packed(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
