"""Import delivered text files into a data folder that all other jobs can use."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cargolens.sources.tables import read_delimited_table, table_path

SOURCE_TABLES = ("plants", "shipments", "stock_levels")


def import_delimited(spark: SparkSession, text_dir: str, data_dir: str) -> None:
    """Store the source tables found as ``<text_dir>/<table>.csv`` (files or folders) as typed tables in ``data_dir``.

    Running it again replaces the tables.
    """
    for name in SOURCE_TABLES:
        read_delimited_table(spark, f"{text_dir}/{name}.csv", name).write.mode("overwrite").parquet(table_path(data_dir, name))
