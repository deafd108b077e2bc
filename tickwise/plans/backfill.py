"""Nightly inference re-created for a range of past days, as one Spark plan.

For day d only data that had landed before d + 1 day (UTC) counts. A
fetch, index fetch, company lookup or model is what its ticker (or symbol)
uses from its UTC landing day until the day before a newer one lands; each
is expanded to the days of the range it covers (an ``explode`` over its
validity interval, never a cross join), which gives every (ticker, day) its
inputs. The trailing window of each day is then a separate series keyed by
(ticker, as_of), so warm-up and the index return restart exactly as a run
on that day would. The work grows with days x tickers x window rows, the
same as running the nightly inference once per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import date_lit, div, utc_date
from tickwise.operators import features as feat
from tickwise.operators import forest
from tickwise.plans.inputs import Tables
from tickwise.plans.models import INFERENCE_MONTHS
from tickwise.sources import market
from tickwise.sources.snapshot import dedupe_bars

BY = ("as_of",)


def validity_days(versions: DataFrame, key: str, version: str, landed_at: str, first_day, last_day,
                  weekdays_only: bool = True) -> DataFrame:
    """(key, version, as_of) for every day of the range on which ``version`` is the newest landed one."""
    first, last = date_lit(first_day), date_lit(last_day)
    w = Window.partitionBy(key).orderBy(landed_at, version)
    v = versions.select(
        key, version, utc_date(landed_at).alias("valid_from"),
        F.date_sub(utc_date(F.lead(landed_at).over(w)), 1).alias("valid_to"),
    )
    lo = F.greatest(F.col("valid_from"), first)
    hi = F.least(F.coalesce(F.col("valid_to"), last), last)
    days = v.filter(lo <= hi).select(key, version, F.explode(F.sequence(lo, hi)).alias("as_of"))
    return days.filter(F.weekday("as_of") < 5) if weekdays_only else days


def in_window(df: DataFrame, months: int) -> DataFrame:
    d = F.col("trade_date")
    return df.filter((d > F.add_months(F.col("as_of"), -months)) & (d <= F.col("as_of")))


def forecast_backfill(spark: SparkSession, folder: str, first_day: str = "2026-12-01",
                      last_day: str = "2026-12-31", months: int = INFERENCE_MONTHS) -> DataFrame:
    """as_of, ticker, model_id, prediction_date, current_price, pred_1d, pred_5d per weekday and ticker."""
    t = Tables(spark, folder)

    bar_fetches = t.bar_landing.groupBy("symbol", "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    bar_days = validity_days(bar_fetches, "symbol", "fetch_id", "fetched_at", first_day, last_day)
    daily = dedupe_bars(t.bar_landing.join(bar_days.select("fetch_id").distinct(), "fetch_id", "left_semi"),
                        key=["symbol", "fetch_id"], partition=False)
    bars = in_window(daily.join(bar_days.select("fetch_id", "as_of"), "fetch_id"), months).select(
        F.col("symbol").alias("ticker"), "as_of", "trade_date", "open", "high", "low", "close", "volume")

    idx_fetches = t.index_landing.groupBy("symbol", "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    idx_days = validity_days(idx_fetches, "symbol", "fetch_id", "fetched_at", first_day, last_day)
    idx_daily = dedupe_bars(t.index_landing.join(idx_days.select("fetch_id").distinct(), "fetch_id", "left_semi"),
                            key=["symbol", "fetch_id"], partition=False)
    closes = in_window(idx_daily.join(idx_days.select("fetch_id", "as_of"), "fetch_id"), months).filter(
        F.col("symbol").isin(market.MARKET_INDEX, market.VOLATILITY_INDEX))
    w = Window.partitionBy("symbol", "as_of").orderBy("trade_date")
    is_sp = F.col("symbol") == market.MARKET_INDEX
    series = closes.withColumn("ret", F.when(is_sp, div(F.col("close"), F.lag("close").over(w)) - 1)).groupBy(
        "as_of", "trade_date").agg(
        F.max(F.when(is_sp, F.col("ret"))).alias("sp500_return"),
        F.max(F.when(~is_sp, F.col("close"))).alias("vix_close"),
    )
    present = closes.groupBy("as_of").agg(
        F.count_if(is_sp).alias("sp_rows"), F.count_if(~is_sp).alias("vix_rows")
    ).filter((F.col("sp_rows") > 0) & (F.col("vix_rows") > 0)).select("as_of")

    info_days = validity_days(t.info_landing, "symbol", "snapshot_id", "fetched_at", first_day, last_day)
    info = t.info_landing.join(info_days, ["symbol", "snapshot_id"])
    fundamentals = market.company_fundamentals(info, by=BY)

    model_versions = t.forest_models.groupBy("ticker", "model_id").agg(F.max("trained_at").alias("trained_at"))
    model_days = validity_days(model_versions, "ticker", "model_id", "trained_at", first_day, last_day)
    trees = t.forest_models.dropDuplicates(["model_id", "tree_id"]).select("model_id", "tree_id", "nodes")
    forests = forest.forest_arrays(trees, keys=["model_id"])
    day_forests = model_days.join(forests, "model_id").select("ticker", "as_of", "model_id", "trees")

    rows = feat.feature_rows(bars.join(present, "as_of", "left_semi"), series, None, fundamentals, by=BY)
    rows = rows.filter(F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull())
    complete = feat.complete_rows(rows, by=BY).join(model_days.select("ticker", "as_of"), ["ticker", "as_of"],
                                                    "left_semi")
    latest = feat.latest_rows(complete, ["ticker", "as_of"])
    scored = forest.score_rows(latest, day_forests, on=["ticker", "as_of"])
    return scored.select(
        "as_of", "ticker", "model_id", F.col("trade_date").alias("prediction_date"),
        F.col("close").alias("current_price"),
        (F.col("close") * (1 + F.col("pred_return_1d"))).alias("pred_1d"),
        (F.col("close") * (1 + F.col("pred_return_5d"))).alias("pred_5d"),
    )
