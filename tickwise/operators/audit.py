"""Forecast log reading, the forecast audit, and reports over the stored audit history.

Training runs append forecasts to a log; reruns and several desks log the
same date and ticker more than once. The audit always uses the first logged
forecast of an id (``<date>_<ticker>_<horizon>``), scores it once against
the close of exactly its target date, and appends the result to the audit
log, so a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import add_business_days, direction_correct, iso_date, round_half_away

HORIZONS = (("1d", "pred_1d", 1), ("5d", "pred_5d", 5))
AUDIT_COLUMNS = [
    "eval_id", "prediction_date", "target_date", "ticker", "horizon", "current_price",
    "predicted_price", "actual_price", "mae_usd", "mae_pct", "direction_correct",
]
LOOKBACK_MONTHS = 1


def _date(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast("date")


def forecast_log_sequenced(log: DataFrame) -> DataFrame:
    """Distinct log rows with ``run_seq``: 1 for the earliest logged_at of a date and ticker.

    Ties on logged_at go to the smaller run_id. A (date, ticker) group holds
    one row per run that forecast it, so the window is small. The log is
    clustered once by (date, ticker): removing exact repeats and the window
    both reuse that one shuffle.
    """
    w = Window.partitionBy("prediction_date", "ticker").orderBy("logged_at", "run_id")
    unique = log.repartition("prediction_date", "ticker").distinct()
    return unique.withColumn("run_seq", F.row_number().over(w))


def eval_id(prediction_date, ticker, horizon) -> Column:
    """``yyyy-MM-dd_<ticker>_<horizon>``."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return F.concat_ws("_", iso_date(c(prediction_date)), c(ticker), c(horizon))


def forecast_horizons(sequenced: DataFrame, keep: tuple = ()) -> DataFrame:
    """Two rows per sequenced forecast: '1d' and '5d', with eval_id and business-day target date.

    ``keep`` names extra columns of ``sequenced`` to carry along.
    """
    rows = F.array(*[
        F.struct(
            F.lit(h).alias("horizon"), F.col(p).alias("predicted_price"),
            add_business_days("prediction_date", n).alias("target_date"),
        )
        for h, p, n in HORIZONS
    ])
    out = sequenced.select("*", F.inline(rows))
    return out.select(
        eval_id("prediction_date", "ticker", "horizon").alias("eval_id"), "run_id", "run_seq",
        "prediction_date", "target_date", "ticker", "horizon", "current_price", "predicted_price", *keep,
    )


def first_forecasts(horizons: DataFrame) -> DataFrame:
    """The run_seq 1 row of every eval_id: later forecasts of an id are never audited."""
    return horizons.filter(F.col("run_seq") == 1).select(
        "eval_id", "run_id", "prediction_date", "target_date", "ticker", "horizon",
        "current_price", "predicted_price",
    )


def pending_audits(first: DataFrame, audit_log: DataFrame, bars: DataFrame, as_of,
                   months: int = LOOKBACK_MONTHS) -> DataFrame:
    """First forecasts not in the audit log, with status future, expired, due or missing.

    due: the snapshot has a non-NULL close of the ticker on exactly the
    target date, within the lookback. ``actual_price`` carries that close.
    """
    as_of = _date(as_of)
    done = audit_log.select("eval_id")
    pending = first.join(done, "eval_id", "left_anti")
    closes = bars.filter(F.col("close").isNotNull()).select(
        "ticker", F.col("trade_date").alias("target_date"), F.col("close").alias("actual_price")
    )
    joined = pending.join(closes, ["ticker", "target_date"], "left")
    status = (
        F.when(F.col("target_date") > as_of, "future")
        .when(F.col("target_date") <= F.add_months(as_of, -months), "expired")
        .when(F.col("actual_price").isNotNull(), "due")
        .otherwise("missing")
    )
    return joined.withColumn("status", status)


def score_forecasts(due: DataFrame, keep: tuple = ()) -> DataFrame:
    """Audit columns (and the ``keep`` columns) for forecasts matched with their realised ``actual_price``."""
    mae_usd = F.abs(F.col("actual_price") - F.col("predicted_price"))
    return due.select(
        "eval_id", "prediction_date", "target_date", "ticker", "horizon", "current_price",
        "predicted_price", "actual_price",
        mae_usd.alias("mae_usd"),
        (F.try_divide(mae_usd, F.col("actual_price")) * 100).alias("mae_pct"),
        direction_correct("current_price", "predicted_price", "actual_price").alias("direction_correct"),
        *keep,
    )


def audit_forecasts(first: DataFrame, audit_log: DataFrame, bars: DataFrame, as_of,
                    months: int = LOOKBACK_MONTHS) -> DataFrame:
    """New audit rows: every due forecast scored against the close of its target date."""
    pending = pending_audits(first, audit_log, bars, as_of, months)
    return score_forecasts(pending.filter(F.col("status") == "due"))


def horizon_summary(new_rows: DataFrame) -> DataFrame:
    """Per horizon with new rows: evaluated, avg_mae_pct and win_rate (percent of correct directions)."""
    return new_rows.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.avg("mae_pct").alias("avg_mae_pct"),
        (F.avg("direction_correct") * 100).alias("win_rate"),
    )


def ranked_within(df: DataFrame, group: str, first: str, then: str, name: str) -> DataFrame:
    """``name`` = 1-based rank within ``group`` ordered by (first, then).

    Computed in two levels so no task holds a whole group: counts per
    (group, first) give running offsets on a small table (one row per
    value of ``first``), and rows are ranked only within (group, first).
    """
    counts = df.groupBy(group, first).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = Window.partitionBy(group, first).orderBy(then)
    ranked = df.join(offsets, [group, first], "left").withColumn(
        name, (F.col("_off") + F.row_number().over(inner)).cast("int")
    )
    return ranked.drop("_off")


def audit_digest(new_rows: DataFrame) -> DataFrame:
    """The audit report as a table: hit or miss per new audit row, rounded, with the horizon win rate."""
    summary = horizon_summary(new_rows).select("horizon", round_half_away("win_rate", 1).alias("win_rate"))
    ranked = ranked_within(new_rows, "horizon", "prediction_date", "ticker", "line_no")
    return ranked.join(summary, "horizon", "left").select(
        "horizon", "line_no", "ticker", "prediction_date",
        (F.col("direction_correct") == 1).alias("hit"),
        round_half_away("actual_price", 2).alias("actual_price"),
        round_half_away("predicted_price", 2).alias("predicted_price"),
        round_half_away("mae_pct", 2).alias("mae_pct"),
        "win_rate",
    )


def audit_log_conflicts(audit_log: DataFrame) -> DataFrame:
    """eval_ids stored more than once, how many distinct copies, and whether they disagree.

    Most ids are stored once. They are sorted out by counting ids alone, so
    that whole rows are compared for repeated ids only.
    """
    values = [c for c in audit_log.columns if c != "audited_at"]
    repeated = (audit_log.groupBy(F.col("eval_id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("times"))
                .filter(F.col("times") > 1))
    rows = audit_log.join(repeated, F.col("eval_id").eqNullSafe(F.col("repeated_id")), "left_semi")
    per_id = rows.groupBy("eval_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*audit_log.columns)).alias("distinct_rows"),
        F.count_distinct(F.struct(*values)).alias("_distinct_values"),
        F.min("audited_at").alias("first_audited_at"),
    )
    return per_id.select(
        "eval_id", "row_count", "distinct_rows",
        (F.col("_distinct_values") > 1).alias("conflicting"), "first_audited_at",
    )


def first_audits(audit_log: DataFrame) -> DataFrame:
    """One row per eval_id: its earliest audit, ties to the smaller predicted then actual price.

    An aggregate with map-side combine rather than a window over all rows;
    NULL prices sort after numbers.
    """
    key = F.struct(
        "audited_at",
        F.col("predicted_price").isNull(), "predicted_price",
        F.col("actual_price").isNull(), "actual_price",
    )
    best = audit_log.groupBy("eval_id").agg(F.min_by(F.struct(*audit_log.columns), key).alias("r"))
    return best.select("r.*")


def accuracy_by(audits: DataFrame, *keys: Column | str) -> DataFrame:
    """evaluated, avg_mae_pct and win_rate per key over one-row-per-eval_id audits."""
    return audits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.avg("mae_pct").alias("avg_mae_pct"),
        (F.avg("direction_correct") * 100).alias("win_rate"),
    )


def accuracy_by_ticker(audit_log: DataFrame) -> DataFrame:
    audits = first_audits(audit_log)
    return audits.groupBy("ticker", "horizon").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.avg("mae_pct").alias("avg_mae_pct"),
        (F.avg("direction_correct") * 100).alias("win_rate"),
        F.max("target_date").alias("last_target_date"),
    )


def accuracy_by_month(audit_log: DataFrame) -> DataFrame:
    audits = first_audits(audit_log).withColumn("target_month", F.trunc("target_date", "month"))
    return accuracy_by(audits, "horizon", "target_month")


def worst_forecasts(audit_log: DataFrame, k: int = 10) -> DataFrame:
    """Per horizon, the k eval_ids with the largest mae_pct (ties to the smaller eval_id).

    A top-k row_number filter: Spark plans a WindowGroupLimit below the
    shuffle, so each map task sends at most k rows per horizon.
    """
    audits = first_audits(audit_log).filter(F.col("mae_pct").isNotNull())
    w = Window.partitionBy("horizon").orderBy(F.col("mae_pct").desc(), F.col("eval_id"))
    top = audits.withColumn("place", F.row_number().over(w)).filter(F.col("place") <= k)
    return top.select("horizon", F.col("place").cast("int"), "eval_id", "ticker", "target_date", "mae_pct")


def audit_error_quantiles(audit_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per horizon: eval_ids with a mae_pct, and approximate p50, p90 and p99 of it (mergeable sketches)."""
    audits = first_audits(audit_log).filter(F.col("mae_pct").isNotNull())
    q = audits.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.percentile_approx("mae_pct", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("horizon", "evaluated", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def duplicate_forecasts(log: DataFrame) -> DataFrame:
    """Dates and tickers forecast by more than one run, and the spread of their forecasts."""
    seq = forecast_log_sequenced(log)
    out = seq.groupBy("prediction_date", "ticker").agg(
        F.count_distinct("run_id").alias("runs"),
        F.min_by("run_id", "run_seq").alias("first_run_id"),
        F.min("pred_1d").alias("pred_1d_min"), F.max("pred_1d").alias("pred_1d_max"),
        F.min("pred_5d").alias("pred_5d_min"), F.max("pred_5d").alias("pred_5d_max"),
    )
    return out.filter(F.col("runs") > 1).withColumn("runs", F.col("runs").cast("long"))


def latest_logged_forecast(log: DataFrame) -> DataFrame:
    """Per ticker, the first-logged forecast of its greatest prediction_date."""
    first = forecast_log_sequenced(log).filter(F.col("run_seq") == 1)
    best = first.groupBy("ticker").agg(
        F.max_by(F.struct("prediction_date", "current_price", "pred_1d", "pred_5d", "run_id", "logged_at"),
                 F.col("prediction_date")).alias("r")
    )
    return best.select("ticker", "r.*")


def restated_forecasts(log: DataFrame, bars: DataFrame) -> DataFrame:
    """First-logged forecasts whose current price differs from today's restated close of that date."""
    first = forecast_log_sequenced(log).filter(F.col("run_seq") == 1)
    closes = bars.filter(F.col("close").isNotNull()).select(
        "ticker", F.col("trade_date").alias("prediction_date"), F.col("close").alias("snapshot_close")
    )
    joined = first.join(closes, ["ticker", "prediction_date"], "inner")
    ratio = F.try_divide(F.col("snapshot_close"), F.col("current_price"))
    return joined.select(
        "prediction_date", "ticker", F.col("current_price").alias("logged_price"), "snapshot_close",
        ratio.alias("ratio"), (F.abs(ratio - 1) > 1e-6).alias("restated"),
    )


def accuracy_drift(audit_log: DataFrame, recent: int = 20, ratio: float = 1.5) -> DataFrame:
    """Per ticker and horizon: whole-history accuracy against the last ``recent`` audits.

    Over one row per eval_id (as in the accuracy reports), the most recent
    audits by target date (ties to the larger eval_id) are compared with the
    whole history; ``drifting`` is true when the recent mean percent error
    exceeds ``ratio`` times the overall one. The window per (ticker, horizon)
    holds that pair's audits only, a few hundred a year.
    """
    audits = first_audits(audit_log)
    w = Window.partitionBy("ticker", "horizon").orderBy(F.col("target_date").desc(), F.col("eval_id").desc())
    ranked = audits.withColumn("_recent", F.row_number().over(w) <= recent)
    recent_col = F.col("_recent")
    out = ranked.groupBy("ticker", "horizon").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(recent_col).alias("recent_evaluated"),
        F.avg("mae_pct").alias("avg_mae_pct"),
        F.avg(F.when(recent_col, F.col("mae_pct"))).alias("recent_avg_mae_pct"),
        (F.avg("direction_correct") * 100).alias("win_rate"),
        (F.avg(F.when(recent_col, F.col("direction_correct"))) * 100).alias("recent_win_rate"),
    )
    return out.withColumn(
        "drifting", F.coalesce(F.col("recent_avg_mae_pct") > F.col("avg_mae_pct") * ratio, F.lit(False)))


def accuracy_by_run(audit_log: DataFrame, first: DataFrame) -> DataFrame:
    """Per training run and horizon: how its first-logged forecasts fared in the stored audit history.

    Audit rows carry no run id; each eval_id is attributed to the run whose
    forecast was logged first for it (the one the audit scores), through
    ``first`` (first_forecasts). One row per eval_id counts, as in the other
    accuracy reports.
    """
    audits = first_audits(audit_log).join(first.select("eval_id", "run_id"), "eval_id", "inner")
    return audits.groupBy("run_id", "horizon").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.avg("mae_pct").alias("avg_mae_pct"),
        (F.avg("direction_correct") * 100).alias("win_rate"),
        F.min("target_date").alias("first_target_date"),
        F.max("target_date").alias("last_target_date"),
    )
