"""Prepare a document corpus for training: filter, de-duplicate, mix and pack.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return the
columns of ``documents``; each is written and read again before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm import exact_dedup, mixing, packing, simhash, toxicity
from cargolens.llm.tables import take_rows, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the severity model, trained on the labelled ones among them, finds clean."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where("not toxic").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").withColumn("copies", F.lit(1))
    return take_rows(docs, kept.dropDuplicates(["row_a", "row_b"]), "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    kept = simhash.near_duplicates(docs).where("first").withColumn("copies", F.lit(1))
    return take_rows(docs, kept.dropDuplicates(["row_a", "row_b"]), "doc_id", "text")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target shares."""
    quality = mixing.learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    taken = mixing.mix_sources(docs, mixing.word_count(F.col("text")), quality)
    copies = taken.groupBy("row_a", "row_b").agg(F.sum("copies").alias("copies")).where("copies > 0")
    return take_rows(docs, copies, "doc_id", "text", "source")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2048 tokens; one row per piece, with its token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, ranks, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
