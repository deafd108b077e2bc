"""Forecast-log and audit queries and jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import instant, utc_date
from tickwise.operators import audit, forest
from tickwise.plans.inputs import Tables, ensure_checkpoint_dir
from tickwise.schemas import AUDIT_LOG
from tickwise.sources import landing
from tickwise.sources.snapshot import current_bars_near, dedupe_bars

DEFAULT_AS_OF = "2026-12-31"


def _first(t: Tables) -> DataFrame:
    """The first-logged forecast of every audit id."""
    return audit.first_forecasts(audit.forecast_horizons(audit.forecast_log_sequenced(t.forecast_log)))


def _recent_bars(t: Tables, as_of, months: int) -> DataFrame:
    """The bars an audit can need: those of logged tickers, near the lookback that ends at ``as_of``."""
    return t.bars if t.bars_path else current_bars_near(t.bar_landing, as_of, months, t.forecast_log)


def forecast_log_sequenced(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast log with run_seq replacing file order."""
    return audit.forecast_log_sequenced(Tables(spark, folder).forecast_log)


def forecast_horizons(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged forecast as a 1d and a 5d row with audit id and target date."""
    return audit.forecast_horizons(audit.forecast_log_sequenced(Tables(spark, folder).forecast_log))


def first_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The first-logged forecast of every audit id."""
    return _first(Tables(spark, folder))


def pending_audits(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, months: int = 1) -> DataFrame:
    """Every forecast horizon not yet audited, with its status."""
    t = Tables(spark, folder)
    p = audit.pending_audits(_first(t), t.audit_log, _recent_bars(t, as_of, months), as_of, months)
    return p.select("eval_id", "ticker", "horizon", "prediction_date", "target_date", "status")


def audit_forecasts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, months: int = 1) -> DataFrame:
    """New audit rows for every matured, not yet audited forecast."""
    t = Tables(spark, folder)
    return audit.audit_forecasts(_first(t), t.audit_log, _recent_bars(t, as_of, months), as_of, months)


def horizon_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean percent error and win rate per horizon of the newly audited forecasts."""
    return audit.horizon_summary(audit_forecasts(spark, folder, as_of))


def audit_digest(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The audit report as a table, ranked and summarised from new rows that are computed once."""
    ensure_checkpoint_dir(spark)
    return audit.audit_digest(audit_forecasts(spark, folder, as_of).checkpoint())


def run_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Log size, tickers logged, ids already audited, new rows and stored models, as one row.

    Each count is a scalar subquery over its own table; no join is needed.
    """
    t = Tables(spark, folder)
    new_rows = audit_forecasts(spark, folder, as_of)
    models = forest.latest_models(t.forest_models)
    one = spark.range(1)
    return one.select(
        t.forecast_log.agg(F.count(F.lit(1))).scalar().alias("log_rows"),
        t.forecast_log.agg(F.count_distinct("ticker")).scalar().alias("logged_tickers"),
        t.audit_log.agg(F.count_distinct("eval_id")).scalar().alias("audited_ids"),
        new_rows.agg(F.count(F.lit(1))).scalar().alias("new_rows"),
        models.agg(F.count_distinct("ticker")).scalar().alias("models"),
    )


def audit_log_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Audit ids stored more than once, and whether the copies disagree."""
    return audit.audit_log_conflicts(Tables(spark, folder).audit_log)


def accuracy_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast quality per ticker and horizon over the stored audit history."""
    return audit.accuracy_by_ticker(Tables(spark, folder).audit_log)


def accuracy_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast quality per horizon and target month over the stored audit history."""
    return audit.accuracy_by_month(Tables(spark, folder).audit_log)


def worst_forecasts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k largest percent errors per horizon in the stored audit history."""
    return audit.worst_forecasts(Tables(spark, folder).audit_log, k)


def accuracy_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per training run and horizon, the stored audit accuracy of the forecasts the run logged first."""
    t = Tables(spark, folder)
    return audit.accuracy_by_run(t.audit_log, _first(t))


def accuracy_drift(spark: SparkSession, folder: str, recent: int = 20) -> DataFrame:
    """Per ticker and horizon, recent against whole-history accuracy, flagging decaying models."""
    return audit.accuracy_drift(Tables(spark, folder).audit_log, recent)


def audit_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and tail of percent error per horizon."""
    return audit.audit_error_quantiles(Tables(spark, folder).audit_log)


def duplicate_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates and tickers forecast by several runs, and how far the forecasts disagree."""
    return audit.duplicate_forecasts(Tables(spark, folder).forecast_log)


def latest_logged_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent first-logged forecast of every ticker."""
    return audit.latest_logged_forecast(Tables(spark, folder).forecast_log)


def restated_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged forecasts whose current price no longer matches today's restated close."""
    t = Tables(spark, folder)
    return audit.restated_forecasts(t.forecast_log, t.bars)


def run_audit(spark: SparkSession, folder: str, audit_log_path: str, as_of=DEFAULT_AS_OF, months: int = 1,
              audited_at=None, report_path: str | None = None, bars_path: str | None = None,
              forecast_log_path: str | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """The audit job: append every due, not yet audited forecast to the audit log at ``audit_log_path``.

    Reads forecasts and bars from ``folder`` and the log from its own path
    (absent: empty; unreadable: error, the log stays untouched). New rows
    are materialised by a reliable checkpoint before the append, because
    they are computed from the very log they are appended to. No write
    happens when there are none, and a rerun adds nothing. The run's
    horizon summary and digest are written under ``report_path`` (default:
    beside the log), from the materialised rows. Returns the new rows.
    ``bars_path`` audits against a bars table written by the ingest job, and
    ``forecast_log_path`` adds the forecasts that the training job logged
    there. ``earlier`` holds audit rows kept elsewhere; their forecasts are
    not audited again.
    """
    t = Tables(spark, folder, bars_path, forecast_log_path=forecast_log_path)
    log = landing.read_log(spark, audit_log_path, AUDIT_LOG)
    if earlier is not None:
        log = log.unionByName(earlier)
    new_rows = audit.audit_forecasts(_first(t), log, _recent_bars(t, as_of, months), as_of, months)
    if audited_at is None:
        audited_at = dt.datetime.now(dt.timezone.utc)
    stamp = instant(audited_at)
    ensure_checkpoint_dir(spark)
    fresh = new_rows.withColumn("audited_at", stamp).checkpoint(eager=True)
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(audit_log_path)
        report_path = report_path or f"{audit_log_path.rstrip('/')}_reports"
        new_rows = fresh.drop("audited_at")
        audit.horizon_summary(new_rows).withColumn("audited_at", stamp).write.mode("append").parquet(
            f"{report_path}/horizon_summary")
        audit.audit_digest(new_rows).withColumn("audited_at", stamp).write.mode("append").parquet(
            f"{report_path}/audit_digest")
    return fresh.drop("audited_at")


def audit_log_after(spark: SparkSession, audit_log_path: str) -> DataFrame:
    """The audit log at ``audit_log_path`` as it stands, with its declared schema."""
    return spark.read.schema(AUDIT_LOG).parquet(audit_log_path)


def audit_replay(spark: SparkSession, folder: str, first_day: str = "2026-12-01", last_day: str = "2026-12-31",
                 months: int = 1) -> DataFrame:
    """The audit backfilled day by day, each day seeing the data landed by then and earlier days' rows.

    Solved as one plan instead of a loop over days: a download is the
    snapshot of its ticker from its UTC landing day until the day before a
    newer download lands, so a pending horizon is added on the first day
    that (a) is within the range, (b) is not before its target date nor a
    month or more after it, and (c) falls in the validity interval of a
    download holding a non-NULL close on the target date. Only downloads
    valid at some day of the range are read back, and each pending horizon
    meets only the downloads of its own ticker that hold its date.
    """
    t = Tables(spark, folder)
    first = F.lit(first_day).cast("date")
    last = F.lit(last_day).cast("date")
    pending = _first(t).join(t.audit_log.select("eval_id"), "eval_id", "left_anti")
    fetches = t.bar_landing.groupBy("symbol", "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    w = Window.partitionBy("symbol").orderBy("fetched_at", "fetch_id")
    valid = fetches.select(
        "fetch_id", utc_date("fetched_at").alias("valid_from"),
        F.coalesce(F.date_sub(utc_date(F.lead("fetched_at").over(w)), 1), last).alias("valid_to"),
    ).filter((F.col("valid_to") >= F.greatest(F.col("valid_from"), first)) & (F.col("valid_from") <= last))
    rows = t.bar_landing.join(valid.select("fetch_id"), "fetch_id", "left_semi").withColumnRenamed("symbol", "ticker")
    daily = dedupe_bars(rows, key=["ticker", "fetch_id"], partition=False).filter(F.col("close").isNotNull())
    cand = daily.join(valid, "fetch_id").select(
        "ticker", F.col("trade_date").alias("target_date"), F.col("close").alias("actual_price"),
        "valid_from", "valid_to",
    )
    m = pending.join(cand, ["ticker", "target_date"], "inner")
    day = F.greatest(first, F.col("target_date"), F.col("valid_from"))
    m = m.withColumn("audited_on", day).filter(
        (F.col("audited_on") <= F.least(last, F.col("valid_to")))
        & (F.add_months(F.col("audited_on"), -months) < F.col("target_date"))
    )
    best = m.groupBy("eval_id").agg(F.min_by(F.struct(*m.columns), F.col("audited_on")).alias("r")).select("r.*")
    return audit.score_forecasts(best, keep=("audited_on",))


def first_landed_closes(landed: DataFrame, months: int = 1) -> DataFrame:
    """ticker, target_date, fetched_at, actual_price: the first landed usable close of each ticker and date.

    A landed bar qualifies when its close is present and its UTC date is
    after its download's UTC landing date minus ``months``. Whether a bar
    qualifies depends on the bar alone, so the choice of the first
    (least fetched_at, then fetch_id; within it the earliest bar, which lands
    first, so that it never matters how files are grouped into batches) is a
    partially aggregated reduction to one row per ticker and date before
    any join: a ticker downloaded many times adds no join rows.
    """
    rows = landed.filter(F.col("close").isNotNull()).select(
        F.col("symbol").alias("ticker"), utc_date("bar_ts").alias("target_date"), "fetch_id", "fetched_at",
        "bar_ts", "close",
    ).filter(F.col("target_date") > F.add_months(utc_date("fetched_at"), -months))
    order = F.struct("fetched_at", "fetch_id", "bar_ts")
    first = rows.groupBy("ticker", "target_date").agg(F.min_by(F.struct("fetched_at", "close"), order).alias("f"))
    return first.select("ticker", "target_date", F.col("f.fetched_at").alias("fetched_at"),
                        F.col("f.close").alias("actual_price"))


def first_landed_audits(pending: DataFrame, landed: DataFrame, months: int = 1) -> DataFrame:
    """Pending horizons scored by the first landed download holding a usable close of their target date."""
    matched = pending.join(first_landed_closes(landed, months), ["ticker", "target_date"], "inner")
    return audit.score_forecasts(matched, keep=("fetched_at",))


def audit_by_first_landed(spark: SparkSession, folder: str, months: int = 1) -> DataFrame:
    """Batch form of the streaming audit: every pending horizon scored by its first usable landed close."""
    t = Tables(spark, folder)
    pending = _first(t).join(t.audit_log.select("eval_id"), "eval_id", "left_anti")
    return first_landed_audits(pending, t.bar_landing, months).drop("fetched_at")

