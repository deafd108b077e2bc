"""Filling the days that a ticker's newest download lacks from its older downloads.

The landed bars are shuffled once, by ticker and date. That puts the bars of all
downloads of one day side by side, spreads a ticker with very many downloads,
and serves the removal of repeats as well as the comparison with the newest
download. Everything else works on one row per download.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import div, finite_or_null, utc_date
from tickwise.sources.snapshot import BAR_VALUES, latest_fetches

PRICES = ["open", "high", "low", "close"]


def _product(values: Column) -> Column:
    return F.coalesce(F.product(values), F.lit(1.0))


def bars_by_day(landed: DataFrame) -> DataFrame:
    """One row per ticker and date with an array ``bars``, one bar for each download: of several, the last ``bar_ts``."""
    rows = landed.select(F.col("symbol").alias("ticker"), utc_date("bar_ts").alias("trade_date"), "fetch_id", "fetched_at",
                         "bar_ts", *BAR_VALUES, finite_or_null("stock_splits").alias("split"))
    one = rows.repartition("ticker", "trade_date").groupBy("ticker", "trade_date", "fetch_id").agg(
        F.max_by(F.struct("fetched_at", "fetch_id", *BAR_VALUES, "split"), "bar_ts").alias("bar"))
    return one.groupBy("ticker", "trade_date").agg(F.collect_list("bar").alias("bars"))


def repaired_history(landed: DataFrame, days: DataFrame) -> DataFrame:
    """The newest download of every ticker, its missing days filled; ``filled_from`` names the download a bar is from.

    ``days`` is :func:`bars_by_day` of ``landed``, best stored. A day is missing
    if it lies within the newest download's dates and has no close there. Of
    the older downloads with a close on that day, the one fetched last fills
    it, but never with its own last bar, which may be provisional. Its prices
    are multiplied by the ratio of both downloads' closes on their latest
    common day before either ends, its volume by the splits since.
    """
    newest = latest_fetches(landed).select(F.col("symbol").alias("ticker"), F.col("fetch_id").alias("newest"))
    # Each bar beside the newest download's bar of the same day, if there is one.
    pairs = days.join(newest, "ticker").withColumn(
        "new", F.get(F.filter("bars", lambda b: b.fetch_id == F.col("newest")), F.lit(0))).select(
        "ticker", "trade_date", "new", F.explode("bars").alias("old"))
    own = F.col("old.fetch_id") == F.col("new.fetch_id")

    spans = landed.groupBy("symbol", "fetch_id").agg(F.min("bar_ts").alias("first"), F.max("bar_ts").alias("last"))
    spans = spans.select(F.col("symbol").alias("ticker"), "fetch_id", utc_date("first").alias("first"), utc_date("last").alias("last"))
    ends = spans.join(newest.withColumnRenamed("newest", "fetch_id"), ["ticker", "fetch_id"]).select(
        "ticker", F.col("first").alias("new_first"), F.col("last").alias("new_last"))
    spans = spans.drop("first").join(ends, "ticker")

    older = pairs.where(~F.coalesce(own, F.lit(False))).withColumn("fetch_id", F.col("old.fetch_id")).join(
        spans, ["ticker", "fetch_id"])
    ratio = F.when((F.col("new.close") != 0) & (F.col("old.close") != 0) & (F.col("trade_date") < F.least("last", "new_last")),
                   div("new.close", "old.close"))
    # max_by skips rows without a date, so the ratio is that of the latest usable day.
    factors = older.groupBy("ticker", "fetch_id", "last").agg(
        F.max_by(ratio, F.when(ratio.isNotNull(), F.col("trade_date"))).alias("factor"),
        _product(F.when((F.col("old.split") > 0) & (F.col("trade_date") > F.col("new_last")), F.col("old.split"))).alias("undone"))
    splits = pairs.where(own & (F.col("new.split") > 0)).select("ticker", F.col("trade_date").alias("day"), F.col("new.split").alias("split"))
    since = factors.select("ticker", "fetch_id", "last").join(splits, "ticker").where(F.col("day") > F.col("last")).groupBy(
        "ticker", "fetch_id").agg(_product(F.col("split")).alias("since"))
    factors = factors.where("factor is not null").join(since, ["ticker", "fetch_id"], "left").select(
        "ticker", "fetch_id", "factor", (F.coalesce("since", F.lit(1.0)) / F.col("undone")).alias("shares"))

    missing = older.where(F.col("new.close").isNull() & F.col("old.close").isNotNull() & (F.col("trade_date") < F.col("last"))
                          & F.col("trade_date").between(F.col("new_first"), F.col("new_last")))
    best = missing.join(factors, ["ticker", "fetch_id"]).groupBy("ticker", "trade_date").agg(
        F.max_by(F.struct("old", "factor", "shares"), F.struct("old.fetched_at", "fetch_id")).alias("b"))
    filled = best.select(
        "ticker", "trade_date", *[(F.col(f"b.old.{c}") * F.col("b.factor")).alias(c) for c in PRICES],
        F.round(F.col("b.old.volume") * F.col("b.shares")).cast("long").alias("volume"),
        F.col("b.old.fetch_id").alias("filled_from"))
    present = pairs.where(own).select("ticker", "trade_date", *[f"new.{c}" for c in BAR_VALUES], F.lit(None).cast("long").alias("filled_from"))
    return present.join(filled, ["ticker", "trade_date"], "left_anti").unionByName(filled)
