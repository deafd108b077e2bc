"""Reports on landed data and on scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_date
from tickwise.schemas import FEATURES
from tickwise.sources.snapshot import dedupe_bars, rank_fetches

LANDED_COLUMNS = ["fetch_id", "symbol", "fetched_at", "bar_ts", "open", "high", "low", "close",
                  "volume", "dividends", "stock_splits"]


def bar_quality_report(landed_raw: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol: fetches, landed and repeated rows, NaN/NULL prices, zero opens, NULL volumes,
    and what the snapshot keeps.

    ``landed_raw`` is bar_landing as landed (NaN not yet converted).
    """
    prices = ["open", "high", "low", "close"]
    bad_price = None
    for c in prices:
        cond = F.col(c).isNull() | F.isnan(F.col(c))
        bad_price = cond if bad_price is None else bad_price | cond
    per_symbol = landed_raw.groupBy("symbol").agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct(F.struct(*LANDED_COLUMNS)).alias("_distinct"),
        F.count_if(bad_price).alias("nan_price_rows"),
        F.count_if(F.col("open") == 0).alias("zero_open_rows"),
        F.count_if(F.col("volume").isNull()).alias("null_volume_rows"),
    )
    kept = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
    )
    out = per_symbol.withColumnRenamed("symbol", "ticker").join(kept, "ticker", "left")
    return out.select(
        "ticker", F.col("fetches").cast("long"), "landed_rows",
        (F.col("landed_rows") - F.col("_distinct")).alias("repeated_rows"),
        "nan_price_rows", "zero_open_rows", "null_volume_rows",
        F.coalesce("snapshot_rows", F.lit(0)).cast("long").alias("snapshot_rows"),
        "first_date", "last_date",
    )


def restated_history(landed: DataFrame) -> DataFrame:
    """Per symbol with two fetches or more: how the latest fetch rewrote the closes of the one before.

    Only the two newest fetches of each symbol are read back (a semi join on
    their ids), then deduplicated per date and compared date by date.
    """
    ranked = rank_fetches(landed).filter(F.col("fetch_rank") <= 2)
    pairs = ranked.groupBy("symbol").agg(
        F.max(F.when(F.col("fetch_rank") == 1, F.col("fetch_id"))).alias("latest_fetch_id"),
        F.max(F.when(F.col("fetch_rank") == 2, F.col("fetch_id"))).alias("previous_fetch_id"),
    ).filter(F.col("previous_fetch_id").isNotNull())
    two = ranked.select("fetch_id", "fetch_rank")
    rows = landed.join(two, "fetch_id", "inner").withColumnRenamed("fetch_rank", "rank")
    daily = dedupe_bars(rows, key=["symbol", "rank"], partition=False)
    both = daily.groupBy("symbol", "trade_date").agg(
        F.max(F.when(F.col("rank") == 1, F.col("close"))).alias("cl"),
        F.max(F.when(F.col("rank") == 2, F.col("close"))).alias("cp"),
    ).filter(F.col("cl").isNotNull() & F.col("cp").isNotNull())
    rel = F.abs(F.try_divide(F.col("cl"), F.col("cp")) - 1)
    cmp = both.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("common_dates"),
        F.count_if(F.abs(F.col("cl") - F.col("cp")) > 1e-6 * F.abs(F.col("cp"))).alias("changed_dates"),
        F.max(rel).alias("max_rel_change"),
    )
    out = pairs.join(cmp, "symbol", "left")
    return out.select(
        F.col("symbol").alias("ticker"), "latest_fetch_id", "previous_fetch_id",
        F.coalesce("common_dates", F.lit(0)).cast("long").alias("common_dates"),
        F.coalesce("changed_dates", F.lit(0)).cast("long").alias("changed_dates"),
        "max_rel_change",
    )


def dated_history(bars: DataFrame) -> DataFrame:
    """ticker, dates: each ticker's sorted snapshot dates as one array (bounded by its lookback)."""
    return bars.groupBy("ticker").agg(F.array_sort(F.collect_list("trade_date")).alias("dates"))


def ingest_summary(runs: DataFrame, universe: DataFrame, bars: DataFrame, months: int = 60) -> DataFrame:
    """Per fetch run: requested tickers, tickers with bars in its lookback, their bars, and the missing.

    Bars are counted once per distinct (ticker, run date) on the ticker's
    date array, not per run: many runs share a night and a default ticker,
    so the counts are joined back to the (run, ticker) pairs afterwards.
    """
    fetch_runs = runs.filter(F.col("job") == "fetch").select("run_id", utc_date("started_at").alias("as_of"))
    wanted = universe.join(fetch_runs, "run_id", "inner").select("run_id", "ticker", "as_of")
    hist = dated_history(bars)
    lo = F.add_months(F.col("as_of"), -months)
    n_bars = F.coalesce(
        F.size(F.filter("dates", lambda d: (d > lo) & (d <= F.col("as_of")))), F.lit(0)
    )
    counts = wanted.select("ticker", "as_of").distinct().join(hist, "ticker", "left").select(
        "ticker", "as_of", n_bars.alias("n"))
    per_ticker = wanted.join(counts, ["ticker", "as_of"], "left")
    per_run = per_ticker.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("n") > 0).alias("loaded"),
        F.sum("n").alias("bars"),
        F.array_sort(F.collect_list(F.when(F.col("n") == 0, F.col("ticker")))).alias("missing"),
    )
    out = fetch_runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("requested", F.lit(0)).cast("int").alias("requested"),
        F.coalesce("loaded", F.lit(0)).cast("int").alias("loaded"),
        F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
        F.coalesce("missing", F.array().cast("array<string>")).alias("missing"),
    )


def train_run_report(runs: DataFrame, universe: DataFrame, log: DataFrame) -> DataFrame:
    """Per train run: requested tickers, tickers it logged a forecast for, and those it did not."""
    train_runs = runs.filter(F.col("job") == "train").select("run_id", "desk")
    logged = log.select("run_id", "ticker").distinct()
    forecast = logged.groupBy("run_id").agg(F.count(F.lit(1)).alias("forecast"))
    wanted = universe.join(train_runs.select("run_id"), "run_id", "inner")
    missing = wanted.join(logged, ["run_id", "ticker"], "left_anti")
    req = wanted.groupBy("run_id").agg(F.count(F.lit(1)).alias("requested"))
    miss = missing.groupBy("run_id").agg(F.array_sort(F.collect_list("ticker")).alias("not_forecast"))
    out = train_runs.join(req, "run_id", "left").join(forecast, "run_id", "left").join(miss, "run_id", "left")
    return out.select(
        "run_id", "desk",
        F.coalesce("requested", F.lit(0)).cast("int").alias("requested"),
        F.coalesce("forecast", F.lit(0)).cast("int").alias("forecast"),
        F.coalesce("not_forecast", F.array().cast("array<string>")).alias("not_forecast"),
    )


def inference_status(universe: DataFrame, rows: DataFrame, models: DataFrame) -> DataFrame:
    """Per ticker any run lists: how many runs list it and whether inference can forecast it.

    ``rows`` is every snapshot row with its 19 features, so whether a ticker
    has bars and whether it has a complete feature row come from one
    aggregate.
    """
    complete = None
    for c in FEATURES:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    listed = universe.groupBy("ticker").agg(F.count_distinct("run_id").alias("runs"))
    present = rows.groupBy("ticker").agg(F.lit(True).alias("has_bars"), F.max(complete).alias("has_features"))
    modelled = models.select("ticker").distinct().withColumn("has_model", F.lit(True))
    out = listed.join(present, "ticker", "left").join(modelled, "ticker", "left")
    status = (
        F.when(F.col("has_bars").isNull(), "no_bars")
        .when(~F.coalesce(F.col("has_features"), F.lit(False)), "no_features")
        .when(F.col("has_model").isNull(), "no_model")
        .otherwise("ok")
    )
    return out.select("ticker", F.col("runs").cast("long"), status.alias("status"))
