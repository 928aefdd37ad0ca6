"""The stages of the corpus pipeline over odd, empty and clashing rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(docs, tmp_path_factory):
    """A data folder with the odd rows, some of them made toxic with a made-up rude word, and labels for half of them."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rude = (F.col("doc_id") % 5 == 0) & (F.length("text") > 20)
    rows = docs.withColumn("text", F.when(rude, F.concat("text", F.lit(" zzgrub"))).otherwise(F.col("text")))
    rows.write.parquet(f"{folder}/documents.parquet")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", rude.cast("int").alias("toxic"), F.lit(None).cast("int").alias("quality"))
    labels.dropDuplicates(["doc_id"]).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_acts_on_what_the_one_before_kept(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    before = docs.collect()

    clean = stages["toxicity"](spark, docs, corpus)
    rows = clean.collect()
    assert clean.columns == docs.columns
    assert Counter(rows) == Counter(r for r in before if "zzgrub" not in (r.text or ""))

    once = stages["exact dedup"](spark, clean, corpus)
    kept = once.collect()
    assert once.columns == docs.columns and not Counter(kept) - Counter(rows)
    assert Counter(lower_ascii(r.text) for r in kept) == Counter({lower_ascii(r.text) for r in rows})

    far = stages["SimHash near-dedup"](spark, once, corpus)
    apart = far.collect()
    assert far.columns == docs.columns and not Counter(apart) - Counter(kept) and 0 < len(apart) < len(kept)

    mixed = stages["mixing sources"](spark, far, corpus)
    copies = Counter(mixed.collect())
    assert mixed.columns == docs.columns and set(copies) <= set(apart) and max(copies.values()) <= 3

    packed = stages["packing"](spark, mixed, corpus).collect()
    assert Counter(r.doc_id for r in packed if r.start == 0) == sum(
        (Counter({r.doc_id: n}) for r, n in copies.items()), Counter())


def test_pipeline_over_empty_tables(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
