"""Arrow batches of texts: bounded pieces of work, and their words as numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_PER_PIECE = 2 << 20


def bounded(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BYTES_PER_PIECE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``limit`` bytes of text at most; a longer text comes alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).cumsum()
        start = 0
        while start < len(size):
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Marks the bytes in the given ranges, ends included."""
    marked = np.zeros(256, bool)
    for first, last in ranges:
        marked[first:last + 1] = True
    return marked


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each begins; nulls must be filled."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def split_texts(texts: pa.Array, apart: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Runs of bytes that are not marked in ``apart`` (ASCII bytes only): the words, the text and the byte that each is at."""
    data, bounds = text_bytes(texts)
    inside = ~apart[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    begins[first] = inside[first]
    at = np.flatnonzero(begins)
    places = np.append(np.cumsum(inside, dtype=np.int32)[at] - 1, inside.sum()).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(places), pa.py_buffer(data[inside]))
    return words, np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, bounds))), at
