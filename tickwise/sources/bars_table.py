"""Tables that are replaced one ticker at a time and never half."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise.sources.store import Store

TICKER_PARTITION = "ticker"
#: Commits after which all tickers are written together again, so that readers look at few folders.
EVERY = 20


def _last_whole(store: Store) -> str:
    return max((name for name in store.commits() if name.endswith("whole")), default="")


def write_ticker_partitions(rows: DataFrame, path: str, gather: bool = True) -> None:
    """Replace the tickers present in ``rows``; other tickers stay untouched.

    A ticker with nothing new keeps its old history (a landed download that
    came back empty never wipes a ticker). A job that dies while writing
    leaves the table as it was. Without ``gather`` rows are written where
    they are, for large rows that lie together by ticker anyway.
    """
    store = Store(rows.sparkSession, path)
    names, whole = list(store.commits()), _last_whole(store)
    number = f"{len(names):08d}"
    if sum(name > whole for name in names) >= EVERY:
        kept = store.newest("rows", rows.schema, TICKER_PARTITION, whole)
        rows = rows.unionByName(kept.join(rows.select(TICKER_PARTITION).distinct(), TICKER_PARTITION, "left_anti"))
        number += "-whole"
    change = store.begin(number)
    change.write("rows", rows, TICKER_PARTITION if gather else None)
    change.commit()


def read_ticker_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of all tickers; none if nothing was written yet."""
    store = Store(spark, path)
    return store.newest("rows", schema, TICKER_PARTITION, _last_whole(store))
