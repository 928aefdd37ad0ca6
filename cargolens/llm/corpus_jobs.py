"""Corpus jobs over the tables of one data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm import (collocations, embedding_dedup, exact_dedup, language_id, line_dedup, mixing, packing, sharding,
                           simhash, source_divergence, token_counts, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found in at least 10 documents are dropped everywhere; what is left of each document, as a digest."""
    found = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents"))
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the whole corpus takes from each document, sources weighing 1, 2, 3 in turn."""
    docs = _table(spark, data_dir, "documents")
    quality = mixing.learn_quality(docs, _table(spark, data_dir, "labels"))
    mix = mixing.mix_sources(docs, mixing.word_count(F.col("text")), quality)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for A-Z against a-z; the largest id of each stays."""
    found = exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc.doc_id", "severity", "toxic")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document, to budget training by tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), token_counts.read_vocabulary(path))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups among embeddings of equal label."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in 8 shards, and its shard if a ninth is added."""
    return sharding.shard_rows(_table(spark, data_dir, "documents"), 8)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pieces of every document, packed into training sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(_table(spark, data_dir, "documents"), ranks)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each source departs from the other sources of its language, and its telling words."""
    return source_divergence.audit_sources(_table(spark, data_dir, "documents"))


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.mine_phrases(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the others show how well it works."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_id.train_languages(docs.where("not held_out").select("text", "lang"))
    return language_id.identify_languages(docs, model).select("doc.doc_id", "doc.held_out", "lang_pred", "score")
