"""Session settings and the shared folder for materialised tables.

Jobs that cut lineage (clean tables, samples, model inputs) write into the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must point
at shared storage; it is read from the session and never overridden. Only a
local session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cargolens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables that cut lineage: the session's ``spark.checkpoint.dir``.

    A local session without the setting gets a new private folder (as tests
    do); a cluster session without it is an error, since a machine-local
    folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage visible to all executors")
    folder = tempfile.mkdtemp(prefix="cargolens-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df):
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used before a small derived table is scanned several times (for example
    by the exact-quantile passes), so its inputs are not recomputed per pass.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
