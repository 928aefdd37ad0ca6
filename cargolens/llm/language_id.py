"""Identify the language of texts by cross-parsing them with labelled text of each language.

A text is cut greedily into the longest phrases that also occur in a language's labelled text
(Ziv and Merhav, 1993). Text in that language needs few long phrases, other text many short ones. A
suffix automaton of the labelled text finds each longest match in one pass. All automata lie in one
table, so a batch of texts is parsed against every language at once, a symbol of each text at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.batches import bounded

#: Phrases end here at the latest, so that long texts are parsed in parallel pieces.
PIECE = 1024
#: Labelled text is drawn in pieces of this many characters, from many documents.
DRAWN = 512
#: Texts are parsed in groups of about this size, each character of which takes some 30 bytes of memory.
BYTES_AT_ONCE = 4 << 20
UNKNOWN = "und"

_SPACED = np.array([code if chr(code).isalpha() else 32 for code in range(128)])


@dataclass
class LanguageModel:
    """Suffix automata of all languages in one table of transitions.

    ``table[state + code]`` is the next state, or ``~state`` if the phrase ends before the symbol and a new one
    starts with it. State 0 starts a phrase with any symbol that ends it again.
    """

    languages: list[str]
    starts: np.ndarray
    bits: np.ndarray
    code: np.ndarray
    table: np.ndarray


def symbols_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each lower-cased character of all texts, and the bounds of the texts.

    A run of ASCII characters other than letters is one space. Other characters share 128 codes, so every
    alphabet fits the same small table.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    bounds = np.concatenate([[0], pc.utf8_length(lowered).to_numpy(zero_copy_only=False).cumsum()]).astype(np.int64)
    points = np.frombuffer("".join(lowered.to_pylist()).encode("utf-32-le"), np.uint32)
    data = np.where(points < 128, _SPACED[points & 127], 128 + (points & 127)).astype(np.uint8)
    before = np.concatenate([[32], data[:-1]])[:len(data)]
    before[bounds[:-1][bounds[:-1] < len(data)]] = 32
    kept = (data != 32) | (before != 32)
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]


def cut(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and owners of pieces of at most ``size`` symbols; no piece holds symbols of two texts."""
    pieces = -(-np.diff(bounds) // size)
    owner = np.repeat(np.arange(len(pieces)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = bounds[owner] + nth * size
    return starts, np.minimum(size, bounds[owner + 1] - starts), owner


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of each state (Blumer and others, 1985). Every path from state 0 spells a substring of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = moves[at][symbol]
            if length[to] > length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return moves


def _drawn_text(texts: pa.Array, size: int) -> bytes:
    """About ``size`` characters of the texts, in pieces drawn by their content."""
    symbols, bounds = symbols_of(texts)
    pieces = {symbols[s:s + n].tobytes() for s, n, _ in zip(*cut(bounds, DRAWN))}
    drawn = sorted(pieces, key=lambda piece: (xxhash.xxh64_intdigest(piece), piece))
    return b"\0".join(drawn[:max(1, size // DRAWN)])


def train_languages(labelled: DataFrame, sample_chars: int = 120_000) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without a language or a letter teach nothing.

    At most ``sample_chars`` of labelled text are used, in equal parts for each language. They are drawn by
    content from pieces of many documents, so copies count once and a rerun learns the same. This bounds the
    model, which every task holds, to some 2 * ``sample_chars`` states.
    """
    rows = (labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
            .select("lang", "text", F.xxhash64("text").alias("drawn")))
    texts = rows.groupBy("lang").agg(F.approx_count_distinct("drawn").alias("texts")).collect()
    if not texts:
        return LanguageModel([], *[np.zeros(0, np.int64)] * 4)
    share = sample_chars // len(texts)
    some = labelled.sparkSession.createDataFrame(texts)
    drawn = (rows.join(F.broadcast(some), "lang").where(F.pmod("drawn", "texts") < max(4, 2 * share // DRAWN))
             .dropDuplicates(["lang", "drawn"]).select("lang", "text"))

    def build(group: pa.Table) -> pa.Table:
        moves = suffix_automaton(_drawn_text(group["text"].combine_chunks(), share))
        state, symbol, to = np.array([(s, c, t) for s, out in enumerate(moves) for c, t in out.items()]).T
        return pa.table({"lang": pa.repeat(group["lang"][0], len(state)), "state": state, "symbol": symbol, "to": to})

    moves = drawn.groupBy("lang").applyInArrow(build, "lang string, state long, symbol long, to long").toArrow()
    return _joined(moves)


def _joined(moves: pa.Table) -> LanguageModel:
    """One table of all automata; state 0 is shared and starts phrases."""
    languages = sorted(moves["lang"].unique().to_pylist())
    seen = np.unique(moves["symbol"].to_numpy())
    code = np.full(256, len(seen), np.int32)
    code[seen] = np.arange(len(seen))
    width, parts, starts, bits, first = len(seen) + 1, [], [], [], 0
    for language in languages:
        state, symbol, to = (moves.filter(pc.equal(moves["lang"], language))[c].to_numpy() for c in ("state", "symbol", "to"))
        states = max(state.max(), to.max()) + 2
        part = np.full((states, width), -1)
        root = state == 0
        # A symbol that the language's text lacks is a phrase of its own: its state, the part's last, goes nowhere.
        again = np.full(width, states - 1)
        again[code[symbol[root]]] = to[root]
        part[state, code[symbol]] = to
        parts.append(np.where(part >= 0, (first + part) * width, ~((first + again) * width)[None, :]))
        starts.append((first + states - 1) * width)
        bits.append(np.log2(states))
        first += states
    return LanguageModel(languages, np.array(starts), np.array(bits), code, np.concatenate(parts).astype(np.int32).ravel())


def phrase_counts(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Phrases that each text (column) needs in each language (row)."""
    symbols, bounds = symbols_of(texts)
    starts, lengths, owner = cut(bounds, PIECE)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, codes = starts[order], lengths[order], model.code[symbols]
    state = np.repeat(model.starts[:, None], len(starts), axis=1).astype(np.int32)
    phrases = np.zeros(state.shape, np.int32)
    left = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    for step, pieces in enumerate(left):
        to = model.table[state[:, :pieces] + codes[starts[:pieces] + step]]
        ended = to >> 31
        state[:, :pieces] = to ^ ended
        phrases[:, :pieces] -= ended
    return np.stack([np.bincount(owner[order], of, len(texts)) for of in phrases])


def language(text: Column, model: LanguageModel) -> Column:
    """Struct column (``lang``, ``score``): the language that needs the fewest phrases, and how clearly it wins.

    Phrases are weighed by the bits that name a place in the language's labelled text, which evens out languages
    with less of it. The score is 0 if two languages do equally well (the smaller name wins) and nears 1 as all others
    need many more phrases. A null text, or one without a letter, is ``und`` with score 0, and so is every
    text if nothing was learned.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def best(texts: pa.Array) -> pa.Array:
        pieces = bounded([pa.RecordBatch.from_arrays([texts], ["text"])], limit=BYTES_AT_ONCE)
        return pa.concat_arrays([pa.array([], kind), *[judged(piece["text"]) for piece in pieces]])

    kind = pa.struct({"lang": pa.string(), "score": pa.float64()})

    def judged(texts: pa.Array) -> pa.Array:
        named = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not model.languages:
            named[:] = False
        found, score = np.zeros(len(texts), int), np.zeros(len(texts))
        if named.any():
            cost = phrase_counts(texts.filter(pa.array(named)), model) * model.bits[:, None]
            found[named] = cost.argmin(axis=0)
            ranked = np.sort(cost, axis=0)
            score[named] = 1 - ranked[0] / ranked[1] if len(cost) > 1 else 1
        names = pa.array([*model.languages, UNKNOWN]).take(pa.array(np.where(named, found, len(model.languages))))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])

    return best(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` in the struct ``doc``, with ``lang_pred`` and ``score``; every row is judged by its text alone."""
    found = docs.select(F.struct("*").alias("doc"), language(F.col("text"), model).alias("found"))
    return found.select("doc", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
