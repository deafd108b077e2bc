"""Feature, label and training-status queries over the bar snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import features as feat
from tickwise.operators import drift, labels
from tickwise.operators.reported import bars_as_reported
from tickwise.plans.inputs import Tables, work_path
from tickwise.sources.snapshot import snapshot_rows


def build_features(spark: SparkSession, folder: str, persist: bool = True, path: str | None = None) -> DataFrame:
    """The 19 forecast inputs for every ticker and day with complete data, persisted for training and inference."""
    features = Tables(spark, folder).features
    return persist_features(spark, features, path) if persist else features


def persist_features(spark: SparkSession, features: DataFrame, path: str | None = None) -> DataFrame:
    """Persist the feature table for training and inference.

    A Parquet table at ``path`` (by default a new one in the shared
    checkpoint folder), which replaces an older one there. It survives lost
    executors, cuts the lineage back to the landed files, and later jobs can
    read it.
    """
    path = path or work_path(spark, "features")
    features.write.mode("overwrite").parquet(path)
    return spark.read.schema(features.schema).parquet(path)


def features_as_reported(spark: SparkSession, folder: str, persist: bool = True, path: str | None = None) -> DataFrame:
    """The 19 forecast inputs with the company figures published by each day, persisted for training.

    Training on :func:`build_features` sees today's figures on all past days; here it sees only what was known.
    """
    t = Tables(spark, folder)
    bars = bars_as_reported(snapshot_rows(t.bar_landing), t.raw("company_reports"))
    features = feat.complete_rows(feat.feature_rows(bars, t.index_series, t.index_landing, None))
    return persist_features(spark, features, path) if persist else features


def rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """ma_5, ma_20, ma_200 and volume_ma15 per ticker and day."""
    return feat.rolling_means(Tables(spark, folder).bars)


def return_features(spark: SparkSession, folder: str) -> DataFrame:
    """daily_return, volatility_5 and gap per ticker and day."""
    return feat.return_features(Tables(spark, folder).bars)


def rsi_14(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen-row relative strength index per ticker and day."""
    return feat.rsi_14(Tables(spark, folder).bars)


def session_features(spark: SparkSession, folder: str) -> DataFrame:
    """intraday_return, day_range, day_of_week and earnings_season per bar."""
    return feat.session_features(Tables(spark, folder).bars)


def relative_features(spark: SparkSession, folder: str) -> DataFrame:
    """volume_ratio and distance_to_ma200 per ticker and day."""
    return feat.relative_features(Tables(spark, folder).bars)


def market_context(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """The market-index return and VIX level of the same date for every bar."""
    t = Tables(spark, folder)
    return feat.market_context(t.bars, t.index_series, t.index_landing, strict)


def valuation_features(spark: SparkSession, folder: str) -> DataFrame:
    """pe_ratio, ps_ratio and revenue_growth per ticker and day."""
    t = Tables(spark, folder)
    return feat.valuation_features(t.bars, t.fundamentals)


def latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's latest complete feature row."""
    return Tables(spark, folder).latest_features


def feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, bars that became feature rows and why the others dropped."""
    return feat.feature_coverage(Tables(spark, folder).feature_rows)


def feature_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of each feature over all rows, to watch for drift and bad data."""
    return feat.feature_distribution(Tables(spark, folder).features)


def feature_drift(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """How far each month's inputs have moved from the year before, from daily summaries that are stored at ``path``."""
    path = path or work_path(spark, "summaries")
    days = drift.daily_summaries(Tables(spark, folder).features)
    days.write.parquet(path)
    return drift.monthly_drift(spark.read.schema(days.schema).parquet(path))


def forward_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Forward 1-day and 5-day returns of each complete feature row."""
    return Tables(spark, folder).labelled


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's last 20 labelled rows are validation rows."""
    return labels.holdout_split(Tables(spark, folder).labelled).select("ticker", "trade_date", "holdout")


def history_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each ticker has enough history to train, for snapshot and requested tickers."""
    t = Tables(spark, folder)
    requested = t.universe.filter(F.col("job") == "train").select("ticker")
    return labels.history_status(labels.status_rows(t.feature_rows), requested)
