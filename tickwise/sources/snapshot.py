"""The bar snapshot: each ticker's most recently landed fetch replaces all older ones.

Landed history is back-adjusted as of each download, so two fetches of one
ticker disagree on old prices; the newest fetch is the truth for every date
it holds, and rows of older fetches are ignored even for dates it lacks.

Plan shape, chosen for a hot ticker that holds a large share of all rows:

1. A fetch-level aggregate picks, per symbol, the fetch with the latest
   ``fetched_at`` (ties to the larger ``fetch_id``). It is partially
   aggregated before its shuffle, so its size is the number of fetches,
   not rows.
2. Landed rows are semi-joined to the chosen fetch ids, one for each ticker.
   Up to a million ids are sent to every task, so landed rows aren't
   shuffled to find the few that stay. Beyond that the join shuffles by
   fetch id, which spreads a hot symbol's many fetches over tasks.
3. The surviving rows (one fetch per ticker, at most its lookback of bars)
   are shuffled once by ticker. Repeats and two bars on one UTC date are
   resolved by an aggregate that reuses that partitioning, and every
   per-ticker window downstream reuses it too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import date_lit, instant, utc_date

BAR_VALUES = ["open", "high", "low", "close", "volume"]


#: Fetch ids (8 bytes each) that are broadcast at most.
FEW = 1_000_000
#: Downloads (a ticker's bars of some years) that a task works on at once, about.
AT_ONCE = 200


def rows_of(landed: DataFrame, chosen: DataFrame, by: str | None = None) -> DataFrame:
    """Landed rows of the downloads whose ``fetch_id`` is in ``chosen``.

    With ``by``, rows are shuffled by that column. Many downloads are spread over more tasks than
    the session's usual number, so that a task's memory doesn't grow with the table.
    """
    spark = landed.sparkSession
    ids = chosen.select("fetch_id").limit(FEW + 1).toArrow()
    few = ids.num_rows <= FEW
    rows = landed.join(F.broadcast(spark.createDataFrame(ids)) if few else chosen.select("fetch_id"), "fetch_id", "left_semi")
    if by is None:
        return rows
    tasks = -(-(ids.num_rows if few else chosen.count()) // AT_ONCE)
    return rows.repartition(tasks, by) if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else rows.repartition(by)


def latest_fetches(landed: DataFrame, key: str = "symbol") -> DataFrame:
    """One row per ``key``: the fetch with the latest fetched_at, ties to the larger fetch_id."""
    fetches = landed.groupBy(key, "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    return fetches.groupBy(key).agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"),
        F.max("fetched_at").alias("fetched_at"),
    )


def rank_fetches(landed: DataFrame, key: str = "symbol") -> DataFrame:
    """Every distinct fetch with ``fetch_rank`` 1 for the newest, 2 for the one before, ...

    Works on the fetch-level aggregate only, so the window sorts fetches,
    never rows.
    """
    fetches = landed.groupBy(key, "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    w = Window.partitionBy(key).orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return fetches.withColumn("fetch_rank", F.row_number().over(w))


def dedupe_bars(rows: DataFrame, key: str | list[str] = "ticker", partition: bool = True,
                values: list[str] = BAR_VALUES) -> DataFrame:
    """One row per key and UTC trade date: the bar with the latest bar_ts wins.

    Exact repeats collapse. ``rows`` must hold one fetch per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = rows.withColumn("trade_date", utc_date("bar_ts"))
    if partition:
        rows = rows.repartition(*keys)
    best = F.max_by(F.struct(*values), F.col("bar_ts"))
    return rows.groupBy(*keys, "trade_date").agg(best.alias("b")).select(
        *keys, "trade_date", *[F.col(f"b.{c}").alias(c) for c in values]
    )


def snapshot_rows(landed: DataFrame) -> DataFrame:
    """Landed rows of each symbol's newest fetch, still at bar level, with ``ticker``."""
    return rows_of(landed, latest_fetches(landed)).withColumnRenamed("symbol", "ticker")


def current_bars(landed: DataFrame) -> DataFrame:
    """The bar snapshot: ticker, trade_date, open, high, low, close, volume.

    ``landed`` is bar_landing after :func:`clean_prices` (NaN already NULL).
    """
    return dedupe_bars(rows_of(landed, latest_fetches(landed), "symbol").withColumnRenamed("symbol", "ticker"), partition=False)


def current_bars_near(landed: DataFrame, as_of, months: int, tickers: DataFrame | None = None) -> DataFrame:
    """The bar snapshot restricted to roughly ``months`` before ``as_of``, reading only those bars.

    The newest download of each ticker is still chosen among all downloads
    (a scan of three small columns), but bar rows are read through a
    conservative ``bar_ts`` range that Parquet pushes down to the scan. The
    caller applies the exact window on ``trade_date``. With ``tickers`` only
    the downloads of the tickers listed there are read.
    """
    day = dt.date.fromisoformat(str(as_of)[:10])
    start = day - dt.timedelta(days=31 * months + 2)
    end = day + dt.timedelta(days=2)
    chosen = latest_fetches(landed)
    if tickers is not None:
        chosen = chosen.join(tickers.select(F.col("ticker").alias("symbol")).distinct(), "symbol", "left_semi")
    rows = landed.filter((F.col("bar_ts") >= instant(start)) & (F.col("bar_ts") < instant(end)))
    return dedupe_bars(rows_of(rows, chosen).withColumnRenamed("symbol", "ticker"))


def landed_before(landed: DataFrame, cutoff, inclusive: bool = True) -> DataFrame:
    """Landed rows whose fetch had arrived by ``cutoff`` (an instant); a filter pushed to the scan."""
    cutoff = instant(cutoff)
    cond = F.col("fetched_at") <= cutoff if inclusive else F.col("fetched_at") < cutoff
    return landed.filter(cond)


def bars_as_of(landed: DataFrame, as_of_time) -> DataFrame:
    """The snapshot as it stood at ``as_of_time``: only fetches landed by then count."""
    return current_bars(landed_before(landed, as_of_time, inclusive=True))


def trailing_period(df: DataFrame, as_of, months: int, date_col: str = "trade_date") -> DataFrame:
    """Rows with date after ``as_of`` minus ``months`` calendar months and not after ``as_of``."""
    as_of = date_lit(as_of)
    d = F.col(date_col)
    return df.filter((d > F.add_months(as_of, -months)) & (d <= as_of))
