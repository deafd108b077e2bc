"""Audit forecasts continuously as landed price files arrive.

The audit log is the state: for each micro-batch of landed bars (files
arrive in fetched_at order, the bars of a download by date), the pending horizons are the first forecasts
whose eval_id is not yet in the log; each is scored by the first fetch in
the batch that holds a usable close of its target date, and the new rows
are appended. An eval_id already in the log is never scored again, so a
replayed batch appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import audit
from tickwise.plans.audit import first_landed_audits
from tickwise.schemas import AUDIT_LOG, BAR_LANDING
from tickwise.sources.landing import clean_prices, read_log
from tickwise.streaming.common import materialise, read_landing_stream, run_available


def audit_batch(spark: SparkSession, batch: DataFrame, first: DataFrame, audit_log_path: str,
                months: int = 1) -> None:
    log = read_log(spark, audit_log_path, AUDIT_LOG)
    pending = first.join(log.select("eval_id"), "eval_id", "left_anti")
    scored = first_landed_audits(pending, clean_prices(batch), months)
    new_rows = materialise(spark, scored.withColumnRenamed("fetched_at", "audited_at").select(*AUDIT_LOG.fieldNames()))
    if not new_rows.isEmpty():
        new_rows.write.mode("append").parquet(audit_log_path)


def run(spark: SparkSession, landing_folder: str, forecast_log: DataFrame, audit_log_path: str,
        checkpoint: str, max_files_per_trigger: int | None = None, months: int = 1, timeout_s: float | None = None) -> DataFrame:
    """Audit against every landed file available now, or until the time is up; return the whole audit log."""
    first = audit.first_forecasts(audit.forecast_horizons(audit.forecast_log_sequenced(forecast_log)))
    first = materialise(spark, first)
    stream = read_landing_stream(spark, landing_folder, BAR_LANDING, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        audit_batch(spark, batch, first, audit_log_path, months)

    run_available(stream, apply_batch, checkpoint, timeout_s)
    return read_log(spark, audit_log_path, AUDIT_LOG)
