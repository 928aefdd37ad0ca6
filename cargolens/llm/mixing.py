"""Mix sources to target weights with weighted sampling in whole and partial epochs.

Each source gets a share of the total size by its weight, but never more than
``max_epochs`` times what it holds; what a capped source cannot take is shared among the
others. Every source is then taken in complete epochs, and the rest of its target is
filled by weighted sampling without replacement (Efraimidis and Spirakis): each document
draws an exponential key divided by its quality weight, and in the order of their keys all
documents are taken that still fit into the rest.

Running sums are split into buckets of the key, so a source that holds most of the corpus is
summed by many tasks. Only the bucket in which a document doesn't fit is gone through one by one.
Where a key lies among those of its source follows from the quality weights there, so buckets are about equally full.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.tables import ROW_KEY, row_key, written

WORD = r"[^\x20\x09-\x0D]+"
#: Two capitals or symbols in a row.
SHOUTED = r"[A-Z!-/:-@\[-`{-~]{2}"
#: A word that the next one repeats.
REPEATED = r"\s(\S++)(?=\s++\1(?!\S))"
ROWS_PER_BUCKET = 5_000
#: Quality weights count in steps of one twentieth, from one step to 1.
QUALITY_STEPS = 20


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_measures(text: Column) -> list[Column]:
    """What tells junk from prose: pairs of ASCII capitals or symbols, and repeated words, both per word and 1 at most."""
    words = F.greatest(word_count(text), F.lit(1))
    return [F.coalesce(F.least(F.regexp_count(text, F.lit(p)) / words, F.lit(1.0)), F.lit(0.0)) for p in (SHOUTED, REPEATED)]


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Column:
    """Expected quality of the column ``text``, by least squares from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    About ``max_rows`` labelled documents at most, drawn by a hash of their id, are measured; only the sums of
    products of their measures reach the driver. Labels that are null, or whose document is missing, are ignored.
    Without any, all documents are equally good.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    draw = F.pmod(F.xxhash64(F.lit(6), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = F.broadcast(labels.where(draw < max_rows / max(1, labels.count())))  # about max_rows, whatever the size of the corpus
    measures = [F.lit(1.0), *text_measures(F.col("text"))]
    size = len(measures)
    known = docs.select("doc_id", "text").join(sample, "doc_id").select(F.array(*measures, F.col("quality").cast("double")).alias("x"))
    sums = known.agg(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(size + 1)]).first()
    if sums[0] is None:
        return F.lit(1.0)
    products = np.array(sums, float).reshape(size, size + 1)
    factors = np.linalg.lstsq(products[:, :size], products[:, size], rcond=1e-9)[0]
    # Rounded, so that the order of summation doesn't matter.
    return functools.reduce(Column.__add__, [F.lit(round(float(f), 4)) * m for f, m in zip(factors, measures)])


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """``sizes`` with the ``target`` of each source. It has one row per source (``source``, ``source_size``, others).

    Sources in order of their names, null last, get the weights in turn. Filling up by
    weight has a closed form: with sources sorted by cap over weight, those before a certain
    one are at their cap and the others share what remains.
    """
    every = Window.partitionBy()
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    order = every.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * float(max_epochs))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", left / sharing)
            .withColumn("level", F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), True).over(
                order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select(*sizes.columns,
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _fill(drawn: DataFrame) -> DataFrame:
    """``drawn`` with ``sampled``: in key order, each document that fits into what is left of its source's ``rest``.

    Every pass sums the buckets of the documents that still fit. Those before the first bucket that is too large are
    taken whole, and that bucket is gone through document by document. What is left then is so small that few later
    documents fit, so a few passes do.
    """
    same = F.col("source").eqNullSafe(F.col("of"))
    fits = (F.col("size") > 0) & (F.col("size") <= F.col("gap"))

    def walk(state: Column, doc: Column) -> Column:
        """``turns`` has the places at which taking begins or ends."""
        take = doc["size"] <= state["left"]
        return F.struct(F.when(take, state["left"] - doc["size"]).otherwise(state["left"]).alias("left"), take.alias("taking"),
                        F.when(take != state["taking"], F.concat(state["turns"], F.array(doc["nth"])))
                        .otherwise(state["turns"]).alias("turns"))

    open_ = drawn.groupBy(F.col("source").alias("of")).agg(F.lit(-1).cast("long").alias("after"), F.max("rest").alias("gap"))
    passes = []
    while not passes or not open_.isEmpty():
        held = (drawn.join(open_, same).where(fits & (F.col("bucket") > F.col("after")))
                .groupBy("of", "after", "gap", "bucket").agg(F.sum("size").alias("held"))
                .withColumn("reach", F.sum("held").over(Window.partitionBy("of").orderBy("bucket"))))
        over = F.col("reach") > F.col("gap")
        step = written(held.groupBy("of", "after", "gap").agg(
            F.min(F.when(over, F.col("bucket"))).alias("stop"),
            (F.col("gap") - F.coalesce(F.max(F.when(~over, F.col("reach"))), F.lit(0))).alias("left")), "mix")
        start = F.struct("left", F.lit(False).alias("taking"), F.array().cast("array<int>").alias("turns"))
        walked = written(drawn.join(step, same & (F.col("bucket") == F.col("stop"))).where(fits)
                         .groupBy("of", "after", "gap", "stop", "left")
                         .agg(F.sort_array(F.collect_list(F.struct("nth", "size"))).alias("docs"))
                         .select("of", "after", "gap", "stop", F.aggregate("docs", start, walk).alias("end")), "mix")
        passes += [step.where("stop is null").select("of", "after", "gap", F.lit(None).cast("long").alias("stop"),
                                                     F.lit(None).cast("array<int>").alias("turns")),
                   walked.select("of", "after", "gap", "stop", "end.turns")]
        open_ = walked.select("of", F.col("stop").alias("after"), F.col("end.left").alias("gap"))

    spans = (functools.reduce(DataFrame.unionAll, passes).groupBy("of")
             .agg(F.collect_list(F.struct("after", "gap", "stop", "turns")).alias("spans")))

    def taken(span: Column) -> Column:
        whole = (F.col("bucket") > span["after"]) & (span["stop"].isNull() | (F.col("bucket") < span["stop"]))
        turns = F.size(F.filter(span["turns"], lambda place: place <= F.col("nth")))
        return (F.col("size") <= span["gap"]) & (whole | ((F.col("bucket") == span["stop"]) & (turns % 2 == 1)))

    return written(drawn.join(spans, same, "left").withColumn(
        "sampled", F.coalesce((F.col("size") > 0) & F.exists("spans", taken), F.lit(False))).drop("of", "spans"), "mix")


def in_buckets(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``bucket`` of their ``key``: it rises with the key and holds about ``ROWS_PER_BUCKET`` rows.

    Keys of one quality weight are exponential, so the share of a source's keys below one follows from how many rows
    have each weight (``weights``).
    """
    below = F.aggregate("weights", F.lit(0.0), lambda total, w: total + w["rows"] * (1 - F.exp(-F.col("key") * w["weight"])))
    return rows.withColumn("bucket", F.floor(below / ROWS_PER_BUCKET)).drop("weights")


def mix_sources(docs: DataFrame, size: Column, quality: Column, weights: tuple[int, ...] = (1, 2, 3),
                max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """How often each document is taken so that every source comes near its target.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns may have any name.
    Returns one row per document: its row key over those three columns, ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` and ``copies``. Keys are hashes of the row, so reruns
    agree. A null source is a source of its own; a null or empty text has size 0 and
    is taken in complete epochs only. ``quality`` is rounded to twentieths from 0.05 to 1, null counts as 1. An empty
    table gives an empty result.
    """
    names = ["doc_id", "text", "source"]
    steps = F.least(F.greatest(F.round(F.coalesce(quality, F.lit(1.0)) * QUALITY_STEPS), F.lit(1.0)), F.lit(float(QUALITY_STEPS)))
    rows = docs.select(*row_key(*names), "doc_id", "source", size.alias("size"), (steps / QUALITY_STEPS).alias("weight"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ROW_KEY), 11) + 0.5) / float(2 ** 53)
    rows = written(rows.withColumn("key", -F.log(draw) / F.col("weight")), "mix")

    sizes = (rows.groupBy("source", "weight").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).groupBy("source")
             .agg(F.sum("size").alias("source_size"), F.sort_array(F.collect_list(F.struct("weight", "rows"))).alias("weights")))
    targets = source_targets(sizes, weights, max_epochs)
    targets = (targets.withColumn("epochs", F.when(F.col("source_size") > 0,
                                                   F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
               .withColumnRenamed("source", "of"))
    along = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size")
    rows = in_buckets(rows.drop("weight").join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    drawn = _fill(written(rows.withColumn("nth", F.row_number().over(along)), "mix"))

    # One more document per source may bring it nearer to its target than the sample alone.
    gaps = (drawn.groupBy("source", "rest").agg(F.sum(F.when(F.col("sampled"), F.col("size")).otherwise(0)).alias("got"))
            .select(F.col("source").alias("of"), (F.col("rest") - F.col("got")).alias("gap")))
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (drawn.where(~F.col("sampled")).join(gaps, F.col("source").eqNullSafe(F.col("of")))
               .where(off < F.col("gap")).groupBy("source")
               .agg(F.min(F.struct(off.alias("off"), "key", "bucket", "nth")).alias("last"))
               .select(F.col("source").alias("of"), F.col("last.bucket").alias("b"), F.col("last.nth").alias("n")))
    chosen = (F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("b")) & (F.col("nth") == F.col("n")))
    copies = F.col("epochs") + F.col("sampled").cast("long") + F.col("n").isNotNull().cast("long")
    return drawn.join(closing, chosen, "left").select(
        *ROW_KEY, "doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))
