"""Scans of the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null
from tickwise.schemas import LANDED_TABLES

PRICE_COLUMNS = ("open", "high", "low", "close")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(LANDED_TABLES[name]).parquet(table_path(folder, name))


def clean_prices(landed: DataFrame) -> DataFrame:
    """NaN prices become NULL at the scan; zero and negative values stay."""
    return landed.select(
        *[nan_to_null(c).alias(c) if c in PRICE_COLUMNS else F.col(c) for c in landed.columns]
    )


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan an append-only log; an absent path is an empty log.

    Only absence counts as empty. A log that exists but cannot be read is an
    error, so a later append never overwrites a history it failed to read.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that Spark would read it from."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
