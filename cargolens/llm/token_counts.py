"""Count greedy word pieces in linear time, without building them.

Greedy longest match restarts at the end of every piece, so naive matching reads characters
again and again. Here the vocabulary is a trie whose nodes know where to go when no child
fits: the failure link leads to the node for what is left after taking off pieces, and the number
of pieces taken off is stored with it (Song and others, 2021). Each character is read once.
"""

from __future__ import annotations

import json
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ends a word in vocabularies that mark the last piece.
WORD_END = "</w>"
WORD = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")
WORDS_KEPT = 500_000


class PieceCounter:
    """Counts the pieces of a word under greedy longest match with a fixed vocabulary."""

    def __init__(self, vocabulary: list[str]):
        self.children: list[dict[str, int]] = [{}]
        is_piece = [False]
        for piece in vocabulary:
            at = 0
            for char in piece:
                nxt = self.children[at].get(char)
                if nxt is None:
                    nxt = self.children[at][char] = len(self.children)
                    self.children.append({})
                    is_piece.append(False)
                at = nxt
            is_piece[at] = at > 0
        self.fail: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for char, node in self.children[parent].items():
                if is_piece[node]:
                    self.fail[node], self.popped[node] = 0, 1
                else:
                    at, taken = self.fail[parent], self.popped[parent]
                    while at is not None and char not in self.children[at]:
                        taken += self.popped[at]
                        at = self.fail[at]
                    if at is not None:
                        self.fail[node], self.popped[node] = self.children[at][char], taken
                waiting.append(node)

    def count(self, word: str) -> int:
        """Number of pieces; a word that the vocabulary cannot spell is one unknown piece."""
        at, pieces = 0, 0
        for char in word:
            while char not in self.children[at]:
                pieces += self.popped[at]
                at = self.fail[at]
                if at is None:
                    return 1
            at = self.children[at][char]
        while at:
            pieces += self.popped[at]
            at = self.fail[at]
            if at is None:
                return 1
        return pieces


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from
    U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


def read_vocabulary(path: str) -> list[str]:
    """Pieces of a byte-level vocabulary file (JSON) with marked word ends."""
    with open(path, encoding="utf-8") as file:
        return list(json.load(file)["model"]["vocab"])


def count_tokens(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document.

    Texts are lower-cased and split into words, single digits and runs of other characters; white
    space has no tokens. A null or empty text has 0. The vocabulary is a file of fixed size,
    sent to the executors once.
    """
    pieces = docs.sparkSession.sparkContext.broadcast([p.replace(WORD_END, "\n") for p in vocabulary])
    letters = {b: c for b, c in byte_letters().items()}
    counters: list[PieceCounter] = []  # one per Python worker, made when its first batch arrives
    known: dict[str, int] = {}

    @F.arrow_udf("array<long>")
    def counts(texts: pa.Array) -> pa.Array:
        if not counters:
            counters.append(PieceCounter(pieces.value))
        out = []
        for text in texts:
            words, total = WORD.findall((text.as_py() or "").lower()), 0
            for word in words:
                n = known.get(word)
                if n is None:
                    if len(known) >= WORDS_KEPT:
                        known.clear()
                    spelled = word.encode().decode("latin-1").translate(letters)
                    n = known[word] = counters[0].count(spelled + "\n")
                total += n
            out.append([len(words), total])
        return pa.array(out, pa.list_(pa.int64()))

    return (docs.select("doc_id", counts("text").alias("counts"))
            .select("doc_id", F.col("counts")[0].alias("n_words"), F.col("counts")[1].alias("n_tokens")))
