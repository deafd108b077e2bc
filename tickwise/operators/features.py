"""The 19 forecast inputs per ticker and trading day.

All rolling values count rows, not calendar days, include the current row
and are NULL until their window is full of non-NULL values. Every window is
``partitionBy("ticker").orderBy("trade_date")``, so after the snapshot's one
shuffle by ticker Spark evaluates them all without another exchange; the
index series and fundamentals are joined afterwards (the index series is
bounded by the calendar, one row per date, and is broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import div, mean_of_means, rolling
from tickwise.schemas import FEATURES
from tickwise.sources.market import DEFAULT_MARKET_RETURN, DEFAULT_VIX_LEVEL

KEY = ["ticker", "trade_date"]
COMPANY_FIGURES = ["trailing_eps", "revenue_per_share", "revenue_growth"]


def _w(by: tuple = ()):
    return Window.partitionBy("ticker", *by).orderBy("trade_date")


def rolling_means(bars: DataFrame) -> DataFrame:
    """ma_5, ma_20, ma_200 of close and volume_ma15 of volume."""
    w = _w()
    short = bars.select(
        *KEY,
        rolling(F.avg, "close", 5, w).alias("ma_5"),
        rolling(F.avg, "close", 20, w).alias("ma_20"),
        rolling(F.avg, "volume", 15, w).alias("volume_ma15"),
    )
    return short.select(*KEY, "ma_5", "ma_20", mean_of_means("ma_20", 20, 10, w).alias("ma_200"), "volume_ma15")


def return_features(bars: DataFrame) -> DataFrame:
    """daily_return, volatility_5 (sample deviation over 5 rows) and gap."""
    w = _w()
    prev = F.lag("close").over(w)
    step = bars.select(
        *KEY,
        (div("close", prev) - 1).alias("daily_return"),
        div(F.col("open") - prev, prev).alias("gap"),
    )
    return step.select(
        *KEY, "daily_return", rolling(F.stddev_samp, "daily_return", 5, w).alias("volatility_5"), "gap"
    )


def rsi_14(bars: DataFrame) -> DataFrame:
    """Relative strength index on simple 14-row means of up and down moves.

    A move is 0 on the first row and wherever either close is NULL; a zero
    mean loss is replaced by 1e-9, so a flat series gives 0.
    """
    w = _w()
    frame = w.rowsBetween(-13, 0)
    move = F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0))
    moves = bars.select(*KEY, move.alias("move"))
    full = F.count(F.lit(1)).over(frame) == 14
    gain = F.avg(F.when(F.col("move") > 0, F.col("move")).otherwise(0.0)).over(frame)
    loss = F.avg(F.when(F.col("move") < 0, -F.col("move")).otherwise(0.0)).over(frame)
    scored = moves.select(*KEY, F.when(full, gain).alias("gain"), F.when(full, loss).alias("loss"))
    denom = F.when(F.col("loss") == 0, F.lit(1e-9)).otherwise(F.col("loss"))
    return scored.select(*KEY, (100 - 100 / (1 + F.col("gain") / denom)).alias("rsi_14"))


def session_columns():
    return [
        div(F.col("close") - F.col("open"), F.col("open")).alias("intraday_return"),
        div(F.col("high") - F.col("low"), F.col("low")).alias("day_range"),
        F.weekday("trade_date").cast("int").alias("day_of_week"),
        F.month("trade_date").isin(1, 4, 7, 10).cast("int").alias("earnings_season"),
    ]


def session_features(bars: DataFrame) -> DataFrame:
    """intraday_return, day_range (relative to the low), day_of_week (Monday 0), earnings_season."""
    return bars.select(*KEY, *session_columns())


def relative_features(bars: DataFrame) -> DataFrame:
    """volume_ratio (volume over its 15-row mean, today included) and distance_to_ma200."""
    w = _w()
    short = bars.select(*KEY, "close", "volume", rolling(F.avg, "close", 20, w).alias("ma_20"),
                        rolling(F.avg, "volume", 15, w).alias("volume_ma15"))
    long = short.select("*", mean_of_means("ma_20", 20, 10, w).alias("ma_200"))
    return long.select(
        *KEY,
        div(F.col("volume"), F.col("volume_ma15")).alias("volume_ratio"),
        div(F.col("close") - F.col("ma_200"), F.col("ma_200")).alias("distance_to_ma200"),
    )


def market_presence(index_landed: DataFrame) -> tuple:
    """Scalar columns: whether any SP500 row and any VIX row exists at all."""
    sp = index_landed.filter(F.col("symbol") == "SP500").exists()
    vix = index_landed.filter(F.col("symbol") == "VIX").exists()
    return sp, vix


def market_context(bars: DataFrame, series: DataFrame, index_landed: DataFrame, strict: bool = False) -> DataFrame:
    """sp500_return and vix_close of exactly the same trade_date, NULL where the series lacks it.

    A whole series that is absent gives return 0 and VIX 15.0, or an error
    when ``strict``. One missing date never triggers the defaults.
    """
    return attach_market(bars.select(*KEY), series, index_landed, strict).select(*KEY, "sp500_return", "vix_close")


def attach_market(df: DataFrame, series: DataFrame, index_landed: DataFrame | None, strict: bool = False,
                  by: tuple = ()) -> DataFrame:
    """Left-join the index values of the same date onto ``df`` (broadcast: one row per date).

    With ``by`` (extra key columns, e.g. an as-of day), ``series`` holds one
    row per key and date and the caller handles absent series.
    """
    s = series.select(*by, "trade_date", "sp500_return", "vix_close")
    if by:
        return df.join(s, [*by, "trade_date"], "left")
    sp_present, vix_present = market_presence(index_landed)
    joined = df.join(F.broadcast(s), "trade_date", "left")
    if strict:
        sp_missing = F.raise_error(F.lit("index series SP500 is absent"))
        vix_missing = F.raise_error(F.lit("index series VIX is absent"))
        sp = F.when(sp_present, F.col("sp500_return")).otherwise(sp_missing.cast("double"))
        vix = F.when(vix_present, F.col("vix_close")).otherwise(vix_missing.cast("double"))
    else:
        sp = F.when(sp_present, F.col("sp500_return")).otherwise(F.lit(DEFAULT_MARKET_RETURN))
        vix = F.when(vix_present, F.col("vix_close")).otherwise(F.lit(DEFAULT_VIX_LEVEL))
    others = [c for c in joined.columns if c not in ("sp500_return", "vix_close")]
    return joined.select(*others, sp.alias("sp500_return"), vix.alias("vix_close"))


def attach_fundamentals(df: DataFrame, fundamentals: DataFrame, by: tuple = ()) -> DataFrame:
    """Each row gets its ticker's fundamentals; a ticker without any gets 1, 1 and 0."""
    f = fundamentals.select("ticker", *by, "trailing_eps", "revenue_per_share", "revenue_growth")
    joined = df.join(f, ["ticker", *by], "left")
    return joined.select(
        *[c for c in df.columns],
        F.coalesce("trailing_eps", F.lit(1.0)).alias("trailing_eps"),
        F.coalesce("revenue_per_share", F.lit(1.0)).alias("revenue_per_share"),
        F.coalesce("revenue_growth", F.lit(0.0)).alias("revenue_growth"),
    )


def valuation_features(bars: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """pe_ratio and ps_ratio from today's fundamentals applied to all dates, and revenue_growth.

    Using the current snapshot for the whole history is a look-ahead: the
    ratios are scaled closes.
    """
    joined = attach_fundamentals(bars.select(*KEY, "close"), fundamentals)
    return joined.select(
        *KEY,
        div("close", "trailing_eps").alias("pe_ratio"),
        div("close", "revenue_per_share").alias("ps_ratio"),
        "revenue_growth",
    )


def feature_rows(bars: DataFrame, series: DataFrame, index_landed: DataFrame | None, fundamentals: DataFrame | None,
                 strict: bool = False, by: tuple = ()) -> DataFrame:
    """All 19 features for every snapshot row, before incomplete rows are dropped.

    Keeps open, high and low too, for callers that filter on them. ``by``
    names extra key columns: each (ticker, *by) is a separate series. Without
    ``fundamentals``, ``bars`` must carry the company figures of each day.
    """
    by = tuple(by)
    extra = [] if fundamentals is not None else COMPANY_FIGURES
    keys = ["ticker", *by, "trade_date"]
    w = _w(by)
    prev = F.lag("close").over(w)
    f14 = w.rowsBetween(-13, 0)
    # Lagged values first: Spark does not nest one window function in another.
    lagged = bars.select(
        *keys, "open", "high", "low", "close", "volume",
        (div("close", prev) - 1).alias("daily_return"),
        div(F.col("open") - prev, prev).alias("gap"),
        F.coalesce(F.col("close") - prev, F.lit(0.0)).alias("move"),
        *session_columns(), *extra,
    )
    move = F.col("move")
    full14 = F.count(F.lit(1)).over(f14) == 14
    rolled = lagged.select(
        *keys, "open", "high", "low", "close", "volume", "daily_return", "gap",
        "intraday_return", "day_range", "day_of_week", "earnings_season", *extra,
        rolling(F.avg, "close", 5, w).alias("ma_5"),
        rolling(F.avg, "close", 20, w).alias("ma_20"),
        rolling(F.avg, "volume", 15, w).alias("volume_ma15"),
        rolling(F.stddev_samp, "daily_return", 5, w).alias("volatility_5"),
        F.when(full14, F.avg(F.when(move > 0, move).otherwise(0.0)).over(f14)).alias("gain"),
        F.when(full14, F.avg(F.when(move < 0, -move).otherwise(0.0)).over(f14)).alias("loss"),
    )
    loss = F.when(F.col("loss") == 0, F.lit(1e-9)).otherwise(F.col("loss"))
    step = rolled.withColumn("ma_200", mean_of_means("ma_20", 20, 10, w)).select(
        *keys, "open", "high", "low", "close", "volume", "ma_5", "ma_20", "daily_return",
        "volatility_5", "intraday_return", "day_range", "gap", "day_of_week",
        div(F.col("volume"), F.col("volume_ma15")).alias("volume_ratio"),
        (100 - 100 / (1 + F.col("gain") / loss)).alias("rsi_14"),
        div(F.col("close") - F.col("ma_200"), F.col("ma_200")).alias("distance_to_ma200"),
        "earnings_season", *extra,
    )
    step = attach_market(step, series, index_landed, strict, by)
    if fundamentals is not None:
        step = attach_fundamentals(step, fundamentals, by)
    return step.select(
        *keys, "open", "high", "low",
        *[
            div("close", "trailing_eps").alias("pe_ratio") if c == "pe_ratio"
            else div("close", "revenue_per_share").alias("ps_ratio") if c == "ps_ratio"
            else F.col(c)
            for c in FEATURES
        ],
    )


def complete_rows(rows: DataFrame, by: tuple = ()) -> DataFrame:
    """Rows with all 19 features present, projected to the key and the features in order."""
    cond = None
    for c in FEATURES:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return rows.filter(cond).select("ticker", *by, "trade_date", *FEATURES)


def build_features(bars: DataFrame, series: DataFrame, index_landed: DataFrame, fundamentals: DataFrame,
                   strict: bool = False) -> DataFrame:
    """ticker, trade_date and the 19 features, for rows where all 19 are present."""
    return complete_rows(feature_rows(bars, series, index_landed, fundamentals, strict))


def latest_rows(df: DataFrame, key: str | list = "ticker", order: str = "trade_date") -> DataFrame:
    """Each key's row with the greatest ``order`` value.

    A top-1 row_number filter: Spark plans a WindowGroupLimit below the
    shuffle, so only one row per key and partition is exchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_features(features: DataFrame) -> DataFrame:
    """Each ticker's most recent complete feature row, the current price of its forecasts."""
    return latest_rows(features)


def feature_coverage(rows: DataFrame) -> DataFrame:
    """Per ticker: bars, feature rows, rows without market data, warm-up rows, first and last feature date.

    ``rows`` is :func:`feature_rows` output (every snapshot row with its 19
    features), so all counts come from one aggregate over one pipeline.
    """
    complete = None
    for c in FEATURES:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    out = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(complete).alias("feature_rows"),
        F.count_if(F.col("sp500_return").isNull() | F.col("vix_close").isNull()).alias("no_market_rows"),
        F.min(F.when(complete, F.col("trade_date"))).alias("first_feature_date"),
        F.max(F.when(complete, F.col("trade_date"))).alias("last_feature_date"),
    )
    return out.select(
        "ticker", "bars", F.col("feature_rows").cast("long"), F.col("no_market_rows").cast("long"),
        F.least(F.col("bars"), F.lit(199)).cast("long").alias("warmup_rows"),
        "first_feature_date", "last_feature_date",
    )


def feature_distribution(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feature: rows, exact min, max and mean, and approximate p01, p50 and p99.

    One aggregate pass over the feature table; the percentiles are
    mergeable sketches (relative rank error 1/accuracy), so nothing is
    sorted globally.
    """
    aggs = []
    for c in FEATURES:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
            F.avg(x).alias(f"{c}__mean"),
            F.percentile_approx(x, [0.01, 0.5, 0.99], accuracy).alias(f"{c}__p"),
        ]
    wide = features.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("feature"), F.col(f"{c}__n").cast("long").alias("row_count"),
            F.col(f"{c}__min").alias("minimum"), F.col(f"{c}__max").alias("maximum"),
            F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__p")[0].alias("p01"),
            F.col(f"{c}__p")[1].alias("p50"), F.col(f"{c}__p")[2].alias("p99"),
        )
        for c in FEATURES
    ])
    return wide.select(F.inline(rows))
