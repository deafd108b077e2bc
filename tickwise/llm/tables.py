"""Reading corpus tables, and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans.inputs import work_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the written rows instead of computing them again, also
    after executors were lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of ids that are broadcast at most; of 8-byte ids, about 100 MB in memory.
BROADCAST_ROWS = 2_000_000


def small(df: DataFrame) -> DataFrame:
    """``df`` (short stored rows), to be sent to every task if there are few; beyond ``BROADCAST_ROWS`` Spark joins as usual."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def only(df: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``column`` is among ``ids`` (one column of numbers, stored rows); ``left_anti``: is not.

    Few ids go to every task, so that ``df`` need not be shuffled.
    """
    return df.join(small(ids.select(F.col(ids.columns[0]).alias(column))), column, how)
