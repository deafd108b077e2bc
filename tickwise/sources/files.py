"""Scans of landed history files into the landing-table layouts.

The forecasting service lands one CSV per symbol, ``<SYMBOL>_history.csv``
(the market and volatility indices as ``SP500_history.csv`` and
``VIX_history.csv``), with a header and the columns Date (a timestamp with
UTC offset), Open, High, Low, Close, Volume, and optionally Dividends and
Stock Splits. Each file version is one download: its symbol comes from the
file name, its landing time from the file's modification time, and its
download id from a hash of path and modification time.

Company-information snapshots land as JSON lines, one lookup per line with
a ``ticker`` key; every line becomes one raw response body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sources.market import MARKET_INDEX, VOLATILITY_INDEX

HISTORY_CSV = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
    T.StructField("Dividends", T.DoubleType()),
    T.StructField("Stock Splits", T.DoubleType()),
])
HISTORY_FILE = r"^(.+)_history\.csv$"
INDEX_SYMBOLS = (MARKET_INDEX, VOLATILITY_INDEX)


def read_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All ``*_history.csv`` files of ``folder`` in the bar_landing layout (indices included)."""
    raw = (
        spark.read.schema(HISTORY_CSV).option("header", "true").option("pathGlobFilter", "*_history.csv")
        .option("mode", "PERMISSIVE").csv(folder)
        .select("*", "_metadata.file_name", "_metadata.file_path", "_metadata.file_modification_time")
    )
    return raw.select(
        F.xxhash64("file_path", "file_modification_time").alias("fetch_id"),
        F.regexp_extract("file_name", HISTORY_FILE, 1).alias("symbol"),
        F.col("file_modification_time").alias("fetched_at"),
        F.to_timestamp("Date", "yyyy-MM-dd HH:mm:ssXXX").alias("bar_ts"),
        F.col("Open").alias("open"), F.col("High").alias("high"), F.col("Low").alias("low"),
        F.col("Close").alias("close"), F.col("Volume").alias("volume"),
        F.coalesce(F.col("Dividends"), F.lit(0.0)).alias("dividends"),
        F.coalesce(F.col("Stock Splits"), F.lit(0.0)).alias("stock_splits"),
    ).filter(F.col("bar_ts").isNotNull())


def read_bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker history files: every symbol except the two indices, which match the same file pattern."""
    return read_history_csv(spark, folder).filter(~F.col("symbol").isin(*INDEX_SYMBOLS))


def read_index_files(spark: SparkSession, folder: str) -> DataFrame:
    """The market-index and volatility-index history files."""
    return read_history_csv(spark, folder).filter(F.col("symbol").isin(*INDEX_SYMBOLS))


def read_info_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed company-information lookups (JSON lines with a ``ticker`` key) in the info_landing layout."""
    lines = spark.read.text(folder).select(
        "value", "_metadata.file_path", "_metadata.file_modification_time")
    return lines.filter(F.length(F.trim("value")) > 0).select(
        F.xxhash64("file_path", "file_modification_time", "value").alias("snapshot_id"),
        F.from_json("value", "ticker string")["ticker"].alias("symbol"),
        F.col("file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("info_json"),
    ).filter(F.col("symbol").isNotNull())
