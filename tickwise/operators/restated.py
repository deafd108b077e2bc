"""What dividends and splits do to stored prices, and reports that undo it.

A new download restates a ticker's whole history for every dividend and split, so prices
that older downloads, forecasts and audits hold no longer fit today's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import div, nan_to_null, utc_date
from tickwise.operators.audit import first_audits
from tickwise.sources.snapshot import dedupe_bars, rank_fetches, rows_of


def _usable(price: str) -> Column:
    return F.coalesce(F.col(price) != 0, F.lit(False))


def corporate_actions(landed: DataFrame) -> DataFrame:
    """Dividend and split days of each ticker's newest download, and how its older downloads lag behind them.

    Columns: ``ticker``, ``action_date``, ``dividend``, ``split_ratio``, ``outdated_downloads`` (older ones that end before
    the action), ``price_factor`` (today's price over that of the latest of these, on the last day before its final,
    perhaps provisional bar that both hold) and ``actions_since`` (actions that together cause this factor).

    Actions and the last days of older downloads are sorted together and swept once, so a ticker with many
    downloads needs no pairs of them.
    """
    action = [F.nullif(nan_to_null(c), F.lit(0.0)).alias(c) for c in ("dividends", "stock_splits")]
    landed = landed.select(*[c for c in landed.columns if c not in ("dividends", "stock_splits")], *action)
    ranked = rank_fetches(landed)
    newest = dedupe_bars(rows_of(landed, ranked.where("fetch_rank = 1")).withColumnRenamed("symbol", "ticker"),
                         values=["close", "dividends", "stock_splits"])
    actions = newest.where("dividends is not null or stock_splits is not null").select(
        "ticker", F.col("trade_date").alias("day"), F.lit(0).alias("kind"), "dividends", "stock_splits")
    ends = landed.groupBy("symbol", "fetch_id").agg(utc_date(F.max("bar_ts")).alias("day"))
    older = ends.join(ranked.where("fetch_rank > 1").drop("symbol"), "fetch_id").select(
        F.col("symbol").alias("ticker"), "day", F.lit(1).alias("kind"), "fetched_at", "fetch_id")

    # On one day actions come first: a download that ends on the day of an action knows it.
    line = Window.partitionBy("ticker").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    events = actions.unionByName(older, allowMissingColumns=True).withColumn("actions", F.sum(1 - F.col("kind")).over(line))
    download = F.when(F.col("kind") == 1, F.struct("day", "fetched_at", "fetch_id", "actions"))
    swept = events.select(
        "ticker", "day", "kind", "dividends", "stock_splits", F.sum("kind").over(line).alias("outdated"),
        F.max(download).over(line).alias("last"), F.sum(1 - F.col("kind")).over(Window.partitionBy("ticker")).alias("all"))
    found = swept.where("kind = 0")

    compared = found.where("last is not null").select("ticker", "last.fetch_id", F.col("last.day").alias("end")).distinct()
    old = dedupe_bars(rows_of(landed, compared).withColumnRenamed("symbol", "ticker"), ["ticker", "fetch_id"], values=["close"])
    both = old.withColumnRenamed("close", "old").join(compared, ["ticker", "fetch_id"]).where("trade_date < end").join(
        newest.select("ticker", "trade_date", "close"), ["ticker", "trade_date"]).where(_usable("old") & _usable("close"))
    factors = both.groupBy("ticker", "fetch_id").agg(F.max_by(div("close", "old"), "trade_date").alias("price_factor"))
    return found.withColumn("fetch_id", F.col("last.fetch_id")).join(factors, ["ticker", "fetch_id"], "left").select(
        "ticker", F.col("day").alias("action_date"), F.col("dividends").alias("dividend"),
        F.col("stock_splits").alias("split_ratio"), F.col("outdated").cast("long").alias("outdated_downloads"),
        "price_factor", (F.col("all") - F.col("last.actions")).cast("long").alias("actions_since"))


def _with_closes(rows: DataFrame, bars: DataFrame, how: str) -> DataFrame:
    """``rows`` with today's closes on their prediction date (``before``) and target date (``after``)."""
    for date, name in (("prediction_date", "before"), ("target_date", "after")):
        closes = bars.select("ticker", F.col("trade_date").alias(date), F.col("close").alias(name))
        rows = rows.join(closes, ["ticker", date], how)
    return rows


def reaudit_history(audit_log: DataFrame, bars: DataFrame) -> DataFrame:
    """Each audited forecast as it would have been audited on today's restated prices.

    The predicted return stays, and prices follow today's closes. An audit without both closes, or with a price of 0,
    keeps its values and has no ``restated``, which otherwise says whether its prices changed.
    """
    rows = _with_closes(first_audits(audit_log), bars, "left")
    able = _usable("before") & _usable("after") & _usable("current_price")
    flat = F.coalesce("predicted_price", "current_price")
    moved = lambda new, old: F.abs(F.col(new) - F.col(old)) > 1e-6 * F.abs(old)
    predicted = F.col("predicted_price") * F.col("before") / F.col("current_price")
    error = F.abs(F.col("after") - predicted)
    new = {
        "current_price": F.col("before"), "predicted_price": predicted, "actual_price": F.col("after"),
        "mae_usd": error, "mae_pct": div(error, "after") * 100,
        "direction_correct": (F.signum(F.col("after") - F.col("before")) == F.signum(flat - F.col("current_price"))).cast("int"),
    }
    return rows.select(
        "eval_id", "prediction_date", "target_date", "ticker", "horizon",
        *[F.when(able, value).otherwise(F.col(name)).alias(name) for name, value in new.items()],
        F.when(able, moved("before", "current_price") | moved("after", "actual_price")).alias("restated"))


def follow_forecasts(first: DataFrame, bars: DataFrame, series: DataFrame) -> DataFrame:
    """What buying at each one-day forecast of a rise would have earned, per target date and in all.

    ``first`` holds first forecasts with ``logged_at``; those logged after their target date don't count. ``growth`` and
    ``market_growth`` multiply up the days' returns; a day without one leaves them as they are. Costs are ignored.
    """
    rows = first.where((F.col("horizon") == "1d") & F.col("predicted_price").isNotNull()
                       & (utc_date("logged_at") <= F.col("target_date")))
    priced = _with_closes(rows, bars.where(_usable("close")), "inner")
    earned = div("after", "before") - 1
    pick = F.col("predicted_price") > F.col("current_price")
    days = priced.groupBy("target_date").agg(
        F.count("*").alias("forecasts"), F.count_if(pick).alias("picks"),
        F.avg(F.when(pick, earned)).alias("picked_return"), F.avg(earned).alias("all_return"))
    days = days.join(series.select(F.col("trade_date").alias("target_date"), F.col("sp500_return").alias("market_return")),
                     "target_date", "left")
    # One row per day, so this window stays as small as the calendar.
    so_far = Window.orderBy("target_date").rowsBetween(Window.unboundedPreceding, 0)
    grown = lambda r: F.product(1 + F.coalesce(r, F.lit(0.0))).over(so_far)
    return days.select("*", grown("picked_return").alias("growth"), grown("market_return").alias("market_growth"))


def desk_accuracy(audit_log: DataFrame, first: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored audit accuracy per desk and horizon, each forecast counting for the desk whose training run logged it first."""
    owners = first.select("eval_id", "run_id").join(runs.where("job = 'train'").select("run_id", "desk"), "run_id")
    return first_audits(audit_log).join(owners, "eval_id").groupBy("desk", "horizon").agg(
        F.count("*").alias("evaluated"), F.avg("mae_pct").alias("avg_mae_pct"),
        (F.avg("direction_correct") * 100).alias("win_rate"))
