"""Readers for the raw tables, always with a declared schema.

A data directory holds one Parquet dataset per table (``<dir>/<name>.parquet``,
a file or a folder of part files). Delimited-text copies are read with the same
schemas and can be imported into such a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cargolens.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


#: Comma-separated text with quotes doubled inside quoted fields. An empty field is null and a quoted empty one is empty
#: text; for that, the marker for null must be something else that no text holds (U+FFFF is not a character).
DELIMITED = {"header": True, "multiLine": True, "escape": '"', "lineSep": "\n", "nullValue": "\uffff", "emptyValue": "",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "dateFormat": "yyyy-MM-dd"}


def read_delimited_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a delimited-text copy of a table with its declared types.

    Columns are found by the names in the header line, in any order; a per cent sign stands for ``Pct``.
    A field that cannot be read as its type becomes null, and its row stays. Fields may hold line breaks, so a
    file is read by one task: deliver large tables as many files.
    """
    fields = {f.name.lower(): f for f in RAW_SCHEMAS[name].fields}
    header = [c.strip().replace("%", "Pct") for c in spark.read.options(**DELIMITED).csv(path).columns]
    missing = [f.name for f in fields.values() if f.name.lower() not in {c.lower() for c in header}]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    found = StructType([fields.get(c.lower(), StructField(c, StringType())) for c in header])
    return spark.read.options(**DELIMITED).schema(found).csv(path).select(*RAW_SCHEMAS[name].names)


def read_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plants")


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipments")


def read_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_levels")


def read_cost_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cost_run_requests")


def read_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_changes")


def read_shipment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_feed")
