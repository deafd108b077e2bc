"""Reports over stored prices, forecasts and audits that dividends and splits have overtaken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import audit, repair, restated
from tickwise.plans.inputs import Tables, work_path


def corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Dividends and splits of every ticker, and how far its older downloads are behind them."""
    return restated.corporate_actions(Tables(spark, folder).bar_landing)


def reaudit_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The stored audits on today's prices, written as a table of their own; the audit log stays as it is."""
    t = Tables(spark, folder)
    path = path or work_path(spark, "reaudited")
    rows = restated.reaudit_history(t.audit_log, t.bars)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def follow_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and total returns of following the logged forecasts, of all forecast tickers and of the market."""
    t = Tables(spark, folder)
    horizons = audit.forecast_horizons(audit.forecast_log_sequenced(t.forecast_log), keep=("logged_at",))
    return restated.follow_forecasts(horizons.where("run_seq = 1"), t.bars, t.index_series)


def desk_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How accurate the forecasts of each desk were."""
    t = Tables(spark, folder)
    first = audit.first_forecasts(audit.forecast_horizons(audit.forecast_log_sequenced(t.forecast_log)))
    return restated.desk_accuracy(t.audit_log, first, t.run_universes)


def repair_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The current bars with missing days filled from older downloads, written as a table of their own."""
    landed = Tables(spark, folder).bar_landing
    days = repair.bars_by_day(landed)
    stored = work_path(spark, "bars-by-day")
    days.write.parquet(stored)
    rows = repair.repaired_history(landed, spark.read.schema(days.schema).parquet(stored))
    path = path or work_path(spark, "repaired")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
