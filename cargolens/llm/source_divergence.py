"""Audit how far the word use of each source departs from the other sources of its language.

Documents become sparse count vectors over the words of their language that enough documents use. Sums of
these vectors by source give each source's word shares, and the shares of two sources are compared word by
word. Words that a source lacks all have the same smoothed share, so only words that both sources use are
visited as pairs; the others follow from how often each count occurs.

The steps are those of Spark's ``CountVectorizer`` without a limit to the vocabulary. That class collects the
vocabulary on the driver and sends it to every task, which a large corpus outgrows, so here it stays a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.batches import bounded, byte_set, split_texts
from cargolens.llm.tables import written

SHARE = 1_000_000_000
NOT_LETTERS = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def count_vectors(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Sparse vectors of all texts: the words, and (row, word, count) of each entry."""
    words, row, _ = split_texts(pc.ascii_lower(texts), NOT_LETTERS)
    coded = words.dictionary_encode()
    entry, n = np.unique(row * len(coded.dictionary) + coded.indices.to_numpy(), return_counts=True)
    return coded.dictionary, *np.divmod(entry, max(1, len(coded.dictionary))), n


def _vector_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the documents' vectors by language and source: occurrences and documents of each word."""
    for batch in bounded(batches):
        words, row, word, n = count_vectors(batch["text"])
        lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        key, of, docs = np.unique(group[row] * len(words) + word, return_inverse=True, return_counts=True)
        group, word = np.divmod(key, max(1, len(words)))
        lang_at, source_at = np.divmod(group, len(source.dictionary))
        yield pa.RecordBatch.from_arrays([
            lang.dictionary.take(pa.array(lang_at)), source.dictionary.take(pa.array(source_at)), words.take(pa.array(word)),
            pa.array(np.bincount(of, n, len(key)).astype(np.int64)), pa.array(docs)], ["lang", "source", "word", "n", "docs"])


def count_words(docs: DataFrame, min_docs: int) -> DataFrame:
    """Occurrences ``n`` of each word in each source, and ``word_n`` in its language, if ``min_docs`` documents there use it."""
    found = docs.select("text", "lang", "source").mapInArrow(
        _vector_sums, "lang string, source string, word string, n long, docs long")
    in_lang = Window.partitionBy("lang", "word")
    return (found.groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("word_n", F.sum("n").over(in_lang)).withColumn("docs", F.sum("docs").over(in_lang))
            .where(F.col("docs") >= min_docs).drop("docs"))


def _share(n: Column | int, total: Column, words: Column) -> Column:
    """1 + floor(SHARE * (n + 1) / (total + words)); the product has up to 29 digits."""
    whole = F.lit(SHARE).cast("decimal(10,0)") * (F.lit(n) + 1 if isinstance(n, int) else n + 1).cast("decimal(19,0)")
    return 1 + F.call_function("div", whole, (total + words).cast("decimal(19,0)"))


def _distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q); shares stay below 2^31, so the square fits in 64 bits."""
    return F.call_function("div", (p - q) * (p - q), q)


def _whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by language and word, in tables that never part the rows of a word."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        last = pc.and_(pc.equal(table["lang"], table["lang"][-1]), pc.equal(table["word"], table["word"][-1]))
        ready = len(table) - pc.sum(last).as_py()
        if ready:
            yield table.slice(0, ready)
        held = table.slice(ready)
    if held is not None:
        yield held


def _both_use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What words used by two sources add to their distance beyond what each source's counts tell.

    The k-th step pairs every source of a word with its k-th next one, for all words of a table at once.
    """
    f = lambda p, q: (p - q) * (p - q) // q
    for table in _whole_words(batches):
        lang, word, source = (table[c].combine_chunks().dictionary_encode() for c in ("lang", "word", "source"))
        p, base = table["p"].to_numpy(), table["base"].to_numpy()
        tongue, term = lang.indices.to_numpy().astype(np.int64), word.indices.to_numpy()
        wide, source_at = len(source.dictionary), source.indices.to_numpy()
        group, step = tongue * wide + source_at, 1
        while len(a := np.flatnonzero((term[step:] == term[:-step]) & (tongue[step:] == tongue[:-step]))):
            x, y = np.concatenate([a, a + step]), np.concatenate([a + step, a])
            more = f(p[x], p[y]) - f(p[x], base[y]) - f(base[x], p[y]) + f(base[x], base[y])
            key, of = np.unique(group[x] * wide + source_at[y], return_inverse=True)
            total = np.zeros(len(key), np.int64)
            np.add.at(total, of, more)
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(key // wide // wide)), source.dictionary.take(pa.array(key // wide % wide)),
                source.dictionary.take(pa.array(key % wide)), pa.array(total)], ["lang", "source", "item", "value"])
            step += 1


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the words that set each source apart.

    Reads ``text``, ``lang`` and ``source``; nulls count as empty, and every row is a document. Words are
    runs of letters and of characters beyond ASCII; A-Z count as a-z. A language keeps the words of at least ``min_docs`` documents.
    A source's share p of a word is 1 + floor(SHARE * (n + 1) / (all n + kept words)).

    Returns lang, source, part, item, value and rank (by value, then item). Part ``pair`` has every other source of the
    language, with the sum of floor((p - q)^2 / q) over all kept words, q being the other source's share. Part ``term``
    has the ``top`` words that the source uses more than its language does.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = written(count_words(docs, min_docs), "word-counts")
    groups = written(_source_groups(docs, counts), "source-groups")
    return _source_pairs(counts, groups).unionByName(_telling_words(counts, groups, top)).select(
        "lang", "source", "part", "item", "value", "rank")


def _source_groups(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Every occurring language and source, with the totals that shares are taken of."""
    kept = counts.groupBy("lang", "word").agg(F.first("word_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("words"), F.sum("n").alias("lang_n"))
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    groups = (docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(kept, "lang", "left")
              .na.fill(0, ["words", "lang_n", "source_n"]))
    base = F.when(F.col("words") > 0, _share(0, F.col("source_n"), F.col("words"))).otherwise(1)
    return groups.withColumn("base", base)


def _source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance of each source from every other source of its language."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("base").alias("item_base"))
    p, base, item_base = F.col("p"), F.col("base"), F.col("item_base")
    none = (groups.join(other, "lang").where("source != item")
            .select("lang", "source", "item", (F.col("words") * _distance(base, item_base)).alias("value")))
    shares = (counts.join(groups, ["lang", "source"])
              .select("lang", "word", "source", "base", _share(F.col("n"), F.col("source_n"), F.col("words")).alias("p")))
    same = (shares.groupBy("lang", "source", "p", "base").agg(F.count("*").alias("held"))
            .join(other, "lang").where("source != item"))
    one = same.select("lang", F.explode(F.array(
        F.struct("source", "item", (F.col("held") * (_distance(p, item_base) - _distance(base, item_base))).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                 (F.col("held") * (_distance(item_base, p) - _distance(item_base, base))).alias("value")))).alias("of"))
    both = (shares.repartition("lang", "word").sortWithinPartitions("lang", "word")
            .mapInArrow(_both_use, "lang string, source string, item string, value long"))
    total = none.unionByName(one.select("lang", "of.*")).unionByName(both).groupBy("lang", "source", "item")
    return _ranked(total.agg(F.sum("value").alias("value"))).withColumn("part", F.lit("pair"))


def _telling_words(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The first ``top`` words of each source by how far its share exceeds that of the language."""
    used = counts.join(groups, ["lang", "source"])
    p, q = (_share(F.col(n), F.col(total), F.col("words")) for n, total in (("n", "source_n"), ("word_n", "lang_n")))
    above = used.select("lang", "source", F.col("word").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    found = _ranked(above.select("lang", "source", "item", _distance(F.col("p"), F.col("q")).alias("value")))
    return found.where(F.col("rank") <= top).withColumn("part", F.lit("term"))
