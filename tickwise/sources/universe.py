"""Run universes: which tickers a scheduled run works on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The ticker a run works on when its list is not set at all.
DEFAULT_TICKER = "KZM"


def ticker_array(raw, default: str = DEFAULT_TICKER):
    """The raw comma-separated setting as an array of distinct tickers, first occurrence first.

    Entries are trimmed of surrounding white space and empty ones dropped.
    NULL means the default ticker; an empty or blank-only string means none.
    Case is kept.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    parts = F.transform(F.split(raw, ","), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    kept = F.array_distinct(F.filter(parts, lambda x: x != ""))
    return F.when(raw.isNull(), F.array(F.lit(default))).otherwise(kept)


def parse_universe(runs: DataFrame, default: str = DEFAULT_TICKER) -> DataFrame:
    """run_id, job, list_pos, ticker: one row per run and distinct listed ticker.

    Runs are independent rows, so this is a narrow transformation with no
    shuffle; list_pos is the 1-based rank of the entry's first occurrence.
    """
    return runs.select(
        "run_id", "job", F.posexplode(ticker_array("ticker_list", default)).alias("pos", "ticker")
    ).select("run_id", "job", (F.col("pos") + 1).cast("int").alias("list_pos"), "ticker")
