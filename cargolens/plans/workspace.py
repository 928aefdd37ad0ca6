"""Where the jobs of one data folder keep what they write.

There are two kinds of results. *Caches* (clean tables, fences, models) follow from the raw
``plants``, ``shipments`` and ``stock_levels`` alone. They are written once under a fingerprint of those
files (path, size and modification time), which is taken anew on every call, so a changed input is never
answered from an old copy. *Lasting tables* (daily costs, the quality log, streamed tables and their
progress) collect rows over many runs and stay at a fixed path per data folder. Nothing is
ever deleted here.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from cargolens.session import shared_dir
from cargolens.sources.tables import table_path
from cargolens.streaming.sinks import read_latest, versions, write_version

CACHED_FROM = ("plants", "shipments", "stock_levels")
_SOURCE_FILES = "path string, length long, modified long, generation int"
_VALUES: dict = {}


def _file_statuses(spark: SparkSession, path: str):
    """(path, length, modification time) of every file below ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        yield st.getPath().toString(), st.getLen(), st.getModificationTime()


def fingerprint(spark: SparkSession, paths) -> str:
    """Digest of the files below ``paths``, whatever order they are listed in."""
    total = 0
    for path in paths:
        for status in _file_statuses(spark, path):
            total += int.from_bytes(hashlib.sha1(json.dumps(status).encode()).digest()[:16], "big")
    return f"{total % (1 << 128):032x}"


class Workspace:
    """Caches and lasting tables of one data folder. ``also`` names more paths that the caches follow from."""

    def __init__(self, spark: SparkSession, data_dir: str, also=()):
        self.spark = spark
        self.data_dir = data_dir
        home = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
        self.home = f"{shared_dir(spark)}/cargolens/{home}"
        inputs = [table_path(data_dir, t) for t in CACHED_FROM]
        self.version = fingerprint(spark, [*inputs, *also])
        self.root = f"{self.home}/cache/{self.version}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def lasting(self, name: str) -> str:
        """Path of a table that keeps its rows when the inputs change."""
        return f"{self.home}/tables/{name}"

    def stream(self, name: str, table: str) -> str:
        """Folder for the output and progress of a stream over ``table``.

        It stays the same while files are only added. If a file that was there before has changed or
        gone, its rows can't be told from new ones, and the stream starts anew in a new folder.
        """
        root = self.lasting(f"streams/{name}")
        now = set(_file_statuses(self.spark, table_path(self.data_dir, table)))
        known = read_latest(self.spark, f"{root}/files", _SOURCE_FILES)
        rows = known.collect() if known is not None else []
        before, generation = {tuple(r)[:3] for r in rows}, max((r.generation for r in rows), default=0)
        if before != now:
            generation += not before <= now
            number = max(versions(self.spark, f"{root}/files"), default=-1) + 1
            files = self.spark.createDataFrame([(*f, generation) for f in sorted(now)], _SOURCE_FILES)
            write_version(files.coalesce(1), f"{root}/files", number)
        return f"{root}/generation={generation}"

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/_SUCCESS")
        return p.getFileSystem(conf).exists(p)

    def table(self, name: str, build) -> DataFrame:
        """Read ``name`` if it was written before, else build, write and read it."""
        if not self.exists(name):
            build().write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def text_copy(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` as delimited text with a header beside the Parquet table ``name``, unless that was done before."""
        if not self.exists(name + "_csv"):
            table.write.mode("overwrite").option("header", True).csv(self.path(name + "_csv"))
        return table

    def value(self, name: str, compute):
        """A small JSON-able value (fill values, fences) cached next to the tables."""
        key = self.path(name)
        if key in _VALUES:
            return _VALUES[key]
        if self.exists(name + "_json"):
            text = self.spark.read.text(self.path(name + "_json")).collect()[0][0]
            result = json.loads(text)
        else:
            result = compute()
            self.spark.createDataFrame([(json.dumps(result),)], "value string") \
                .coalesce(1).write.mode("overwrite").text(self.path(name + "_json"))
        _VALUES[key] = result
        return result


def workspace(spark: SparkSession, data_dir: str, also=()) -> Workspace:
    return Workspace(spark, data_dir, also)
