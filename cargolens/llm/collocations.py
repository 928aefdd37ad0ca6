"""Mine phrases of two and three words that belong together, best first.

A phrase scores a * a / (l * r): its count against the counts of the two parts it can be cut into, at the weakest
cut. Counts of words and word pairs come from one pass. A pair is a prefix of three-word phrases, and
its count bounds them: none occurs more often than the pair, nor scores above count(pair) / count(first word).
So pairs are grown in the order of that bound, each round in one pass over the texts, until no pair left
can reach the last place of its language's list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.batches import bounded, byte_set, split_texts, text_bytes
from cargolens.llm.tables import written

SCALE = 1_000_000
BLANKS = byte_set((0x20, 0x20), (0x09, 0x09))
#: . , ; : ! ? and line ends: no phrase crosses them.
ENDS = byte_set((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])
PAIR = ["lang", "first", "second"]
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


class _Words:
    """Words of a batch as codes, with the piece that each is in and the language of its text."""

    def __init__(self, batch: pa.RecordBatch):
        texts = pc.ascii_lower(pc.fill_null(batch["text"], ""))
        words, text, at = split_texts(texts, ENDS | BLANKS)
        ended = np.cumsum(ENDS[text_bytes(texts)[0]], dtype=np.int32)[at]
        self.piece = np.cumsum((np.diff(ended, prepend=0) != 0) | (np.diff(text, prepend=0) != 0))
        coded, langs = words.dictionary_encode(), batch["lang"].dictionary_encode()
        self.names, self.langs = coded.dictionary, langs.dictionary
        self.word = coded.indices.to_numpy().astype(np.int64)
        self.lang = langs.indices.to_numpy().astype(np.int64)[text]

    def runs(self, length: int) -> np.ndarray:
        """Positions where ``length`` words of one piece begin."""
        return np.flatnonzero(self.piece[length - 1:] == self.piece[:len(self.piece) - length + 1])

    def counted(self, at: np.ndarray, length: int, columns: list[str]) -> pa.RecordBatch:
        """How often each run of ``length`` words occurs among those beginning at ``at``; columns beyond it are null."""
        key = self.lang[at]
        for nth in range(length):
            if nth:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.names) + self.word[at + nth]
        _, one, n = np.unique(key, return_index=True, return_counts=True)
        words = [self.names.take(pa.array(self.word[at[one] + k])) if k < length else pa.nulls(len(one), pa.string())
                 for k in range(len(columns))]
        return pa.RecordBatch.from_arrays([self.langs.take(pa.array(self.lang[at[one]])), *words, pa.array(n)],
                                          ["lang", *columns, "n"])


def _pair_keys(lang: pa.Array, names: pa.Array, of: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """64-bit keys of word pairs; ``of``, ``first`` and ``second`` are places in ``lang`` and ``names``."""
    word = np.array([xxhash.xxh3_64_intdigest(w) for w in names.to_pylist()], np.uint64)
    tongue = np.array([xxhash.xxh3_64_intdigest(w) for w in lang.to_pylist()], np.uint64)
    left = word[first] * _MIX[0] + tongue[of]
    return ((left ^ (left >> np.uint64(31))) * _MIX[1] + word[second]) * _MIX[2]


def _pair_key(*pair: str) -> Column:
    @F.arrow_udf("long")
    def key(lang: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        names, n = pa.concat_arrays([first, second]), len(lang)
        return pa.array(_pair_keys(lang, names, np.arange(n), np.arange(n), np.arange(n, 2 * n)).view(np.int64))

    return key(*pair)


def _count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        words = _Words(batch)
        if len(words.word):
            yield words.counted(words.runs(1), 1, ["first", "second"])
            yield words.counted(words.runs(2), 2, ["first", "second"])


def _floor_score(a: str, l: str, r: str) -> Column:
    """floor(SCALE * a * a / (l * r)); the products have up to 37 digits."""
    return F.expr(f"({SCALE}BD * cast({a} as decimal(15,0)) * cast({a} as decimal(15,0)))"
                  f" div (cast({l} as decimal(15,0)) * cast({r} as decimal(15,0)))")


def _grown(texts: DataFrame, frontier: DataFrame, min_count: int) -> DataFrame:
    """Counts of the three-word phrases that begin or end with a pair of ``frontier``."""
    keys = np.sort(frontier.select("key").toArrow()["key"].to_numpy())
    shared = texts.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = shared.value
        for batch in bounded(batches):
            words = _Words(batch)
            pairs = words.runs(2)
            if not len(pairs):
                continue
            of = _pair_keys(words.langs, words.names, words.lang[pairs], words.word[pairs], words.word[pairs + 1]).view(np.int64)
            wanted = np.zeros(len(words.word), bool)
            wanted[pairs] = keys[np.searchsorted(keys, of).clip(max=len(keys) - 1)] == of
            at = words.runs(3)
            yield words.counted(at[wanted[at] | wanted[at + 1]], 3, ["first", "second", "third"])

    found = texts.mapInArrow(count, "lang string, first string, second string, third string, n long")
    return found.groupBy(*PAIR, "third").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)


def _scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both cuts of each three-word phrase; the lower score counts, the first cut if they are equal."""
    head = pairs.select(*PAIR, F.col("a").alias("head"), F.col("l").alias("one"))
    tail = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"),
                        F.col("a").alias("tail"), F.col("r").alias("last"))
    cuts = (triples.join(head, PAIR).join(tail, ["lang", "second", "third"])
            .withColumn("early", _floor_score("a", "one", "tail")).withColumn("late", _floor_score("a", "head", "last")))
    early = F.col("early") <= F.col("late")
    return cuts.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a",
                       F.when(early, F.col("one")).otherwise(F.col("head")).alias("l"),
                       F.when(early, F.col("tail")).otherwise(F.col("last")).alias("r"), F.least("early", "late").alias("score"))


def _first_by_score(phrases: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` phrases of each language with their ``rank``; parts of a language are cut down first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    some = phrases.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= limit)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= limit)


def mine_phrases(docs: DataFrame, min_count: int = 10, keep_percent: int = 50, limit: int = 2000,
                 pairs_per_round: int = 200_000) -> DataFrame:
    """The ``limit`` best phrases of two or three words in each language.

    Reads ``text`` and ``lang``. A-Z count as a-z; phrases don't cross ``. , ; : ! ?`` or line ends. Null texts are
    empty, a null language is ``und``, and every row counts, repeated ones too. Phrases occur at least
    ``min_count`` times. A pair gives way to a longer phrase around it that has at least ``keep_percent`` of its
    occurrences. Returns lang, rank, phrase, a (its count), l and r (counts of its parts at the
    weakest cut), n (words of the language) and score (in millionths). ``pairs_per_round`` bounds what every task
    holds at a time; the result doesn't depend on it.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = (texts.mapInArrow(_count_words_and_pairs, "lang string, first string, second string, n long")
              .groupBy(*PAIR).agg(F.sum("n").alias("n")))
    counts = written(counts.where((F.col("n") >= min_count) | F.col("second").isNull()), "phrase-counts")
    words = counts.where("second is null").select("lang", "first", "n")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= min_count)
    pairs = (counts.where("second is not null").select(*PAIR, F.col("n").alias("a"))
             .join(words.withColumnRenamed("n", "l"), ["lang", "first"])
             .join(words.select("lang", F.col("first").alias("second"), F.col("n").alias("r")), ["lang", "second"]))
    pairs = written(pairs.select(*PAIR, "a", "l", "r", _floor_score("a", "l", "r").alias("score"),
                                 _floor_score("a", "l", "a").alias("bound"),
                                 _pair_key(*PAIR).alias("key"), F.concat_ws(" ", "first", "second").alias("phrase")), "phrase-pairs")

    grown, triples = pairs.limit(0), None
    # About half of the best pairs may give way to longer phrases, so the first round reaches for twice the limit.
    best, last = _first_by_score(pairs.select("lang", "phrase", "a", "l", "r", "score"), 2 * limit), 2 * limit
    while True:
        bar = best.where(F.col("rank") == last).select("lang", F.struct("score", "a").alias("bar"))
        open_pairs = (pairs.join(grown.select(*PAIR), PAIR, "left_anti").join(bar, "lang", "left")
                      .where(F.col("bar").isNull() | (F.struct(F.col("bound").alias("score"), "a") >= F.col("bar"))))
        frontier = written(open_pairs.drop("bar").orderBy(F.desc("bound"), F.desc("a")).limit(pairs_per_round), "phrase-frontier")
        if frontier.isEmpty():
            return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        found = _grown(texts, frontier, min_count)
        triples = written(found if triples is None else triples.unionAll(found).distinct(), "phrase-triples")
        grown = grown.unionAll(frontier)
        around = (triples.select("lang", F.explode(F.array(F.struct("first", "second"), F.struct(
            F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"), F.col("a").alias("longer"))
            .groupBy("lang", "pair.first", "pair.second").agg(F.max("longer").alias("longer")))
        alone = (grown.join(around, PAIR, "left")
                 .where(F.col("longer").isNull() | (100 * F.col("longer") < keep_percent * F.col("a"))))
        best = written(_first_by_score(alone.select("lang", "phrase", "a", "l", "r", "score")
                                       .unionByName(_scored_triples(triples, pairs)), limit), "phrase-best")
        last = limit
