"""Market-wide inputs: the index series and company fundamentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import div, finite_or_null
from tickwise.sources.snapshot import dedupe_bars, latest_fetches

MARKET_INDEX = "SP500"
VOLATILITY_INDEX = "VIX"

# Fallbacks used in training when a whole index series is absent.
DEFAULT_MARKET_RETURN = 0.0
DEFAULT_VIX_LEVEL = 15.0


def index_closes(index_landed: DataFrame) -> DataFrame:
    """symbol, trade_date, close from each index's newest fetch (repeats once, NaN NULL)."""
    chosen = latest_fetches(index_landed).select("fetch_id")
    rows = index_landed.join(chosen, "fetch_id", "left_semi")
    # The index table is one row per date per symbol: bounded by the calendar,
    # so it is deduplicated without a dedicated repartition.
    return dedupe_bars(rows, key="symbol", partition=False).select("symbol", "trade_date", "close")


def index_series(index_landed: DataFrame, closes: DataFrame | None = None) -> DataFrame:
    """trade_date, sp500_close, sp500_return, vix_close: one row per date in either series.

    The return is taken on the market index's own dates, before any date is
    matched with VIX or with a ticker. ``closes`` (from :func:`index_closes`,
    possibly restricted to a period) replaces the landed table when given.
    """
    if closes is None:
        closes = index_closes(index_landed)
    closes = closes.filter(F.col("symbol").isin(MARKET_INDEX, VOLATILITY_INDEX))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("close").over(w)
    closes = closes.withColumn(
        "ret", F.when(F.col("symbol") == MARKET_INDEX, div(F.col("close"), prev) - 1)
    )
    is_sp = F.col("symbol") == MARKET_INDEX
    return closes.groupBy("trade_date").agg(
        F.max(F.when(is_sp, F.col("close"))).alias("sp500_close"),
        F.max(F.when(is_sp, F.col("ret"))).alias("sp500_return"),
        F.max(F.when(~is_sp, F.col("close"))).alias("vix_close"),
    )


INFO_VALUES = T.StructType([
    T.StructField("trailingEps", T.DoubleType()),
    T.StructField("revenuePerShare", T.DoubleType()),
    T.StructField("revenueGrowth", T.DoubleType()),
])


def company_fundamentals(info_landed: DataFrame, by: tuple = ()) -> DataFrame:
    """ticker, snapshot_id, ok, trailing_eps, revenue_per_share, revenue_growth.

    The latest lookup of each symbol is used even when it failed. A lookup
    fails on a non-200 status, a NULL body, or a body that is not a JSON
    object; NaN and Infinity tokens are numbers, not errors. Of the three
    top-level keys, an absent key, null, a non-number or a non-finite number
    is missing. Defaults: EPS and revenue per share become 1 when missing or
    0; growth becomes 0 when missing. Negative values stay.
    """
    latest = info_landed.groupBy("symbol", *by).agg(
        F.max_by(F.struct("snapshot_id", "http_status", "info_json"),
                 F.struct("fetched_at", "snapshot_id")).alias("s")
    )
    body = F.col("s.info_json")
    # As the only entry of an array, so that text after the object makes it invalid.
    entries = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    is_object = (F.size(entries) == 1) & F.get(entries, F.lit(0)).isNotNull()
    ok = (F.col("s.http_status") == 200) & body.isNotNull() & F.coalesce(is_object, F.lit(False))
    parsed = F.from_json(body, INFO_VALUES)

    def value(key: str):
        return F.when(ok, finite_or_null(parsed[key]))

    eps, rps, growth = value("trailingEps"), value("revenuePerShare"), value("revenueGrowth")
    return latest.select(
        F.col("symbol").alias("ticker"), *by,
        F.col("s.snapshot_id").alias("snapshot_id"),
        ok.alias("ok"),
        F.coalesce(F.nullif(eps, F.lit(0.0)), F.lit(1.0)).alias("trailing_eps"),
        F.coalesce(F.nullif(rps, F.lit(0.0)), F.lit(1.0)).alias("revenue_per_share"),
        F.coalesce(growth, F.lit(0.0)).alias("revenue_growth"),
    )
