"""Exactly-once file sinks for ``foreachBatch`` and a run-until-caught-up driver.

A micro-batch is written under ``<table>/batch_id=<id>`` with overwrite: if a
batch is replayed after a failure (the checkpoint had not recorded it yet),
the replay replaces its own folder instead of adding rows a second time.
Tables that are replaced as a whole per batch (current state, running
counts) are written as versions ``<root>/v=<id>``; readers take the newest
complete version. A large table can write only the buckets that a batch touches;
readers then take the newest version of each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_source_path(data_dir: str, name: str) -> str:
    """Glob for a table of the data folder: matches ``<name>.parquet`` as a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """All committed batches of an append table (the batch_id folder level is dropped)."""
    if not _exists(spark, table_path):
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", table_path).schema(schema).parquet(f"{table_path}/batch_id=*")
    return df.select(*[f.name for f in schema.fields])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, root: str) -> list:
    """Committed version numbers under ``root`` (folders v=<n> holding _SUCCESS)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            marker, _ = _fs(spark, f"{root}/{name}/_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={version}")


def read_latest(spark: SparkSession, root: str, schema, before: int | None = None):
    """Newest committed version (optionally older than ``before``), or None."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    if not vs:
        return None
    return spark.read.schema(schema).parquet(f"{root}/v={vs[-1]}")


def newest_buckets(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """Folder with the newest committed content of each ``bucket`` of a table written in versions of touched buckets."""
    newest = {}
    for version in versions(spark, root):
        if before is None or version < before:
            p, fs = _fs(spark, f"{root}/v={version}")
            for st in fs.listStatus(p):
                name = st.getPath().getName()
                if name.startswith("bucket="):
                    newest[int(name[len("bucket="):])] = f"{root}/v={version}/{name}"
    return newest


def run_until_caught_up(stream: DataFrame, batch_fn, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop; the checkpoint makes reruns resume."""
    query = (stream.writeStream.foreachBatch(batch_fn).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
