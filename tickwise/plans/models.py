"""Model queries and jobs: stored forests, scoring, training, inference and forecast logging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import add_business_days, day_label, instant, round_half_away, trend
from tickwise.operators import features as feat
from tickwise.operators import explain, forest, labels, quality
from tickwise.plans.features import persist_features
from tickwise.plans.ingest import latest_run
from tickwise.plans.inputs import Tables, work_path
from tickwise.schemas import FORECAST_LOG, FOREST_MODELS
from tickwise.sources import landing, market, snapshot
from tickwise.sources.bars_table import read_ticker_partitions, write_ticker_partitions

INFERENCE_MONTHS = 24
DEFAULT_AS_OF = "2026-12-31"


def latest_models(spark: SparkSession, folder: str) -> DataFrame:
    """Every tree of each ticker's newest stored model."""
    return forest.latest_models(Tables(spark, folder).forest_models)


def model_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker, stored models and the shape of the newest."""
    return forest.model_inventory(Tables(spark, folder).forest_models)


def latest_features_for(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's latest complete feature row (the current price of its forecasts)."""
    return Tables(spark, folder).latest_features


def _stored_forests(t: Tables) -> DataFrame:
    """Each ticker's newest stored forest as one row of tree arrays."""
    return forest.forest_arrays(forest.latest_models(t.forest_models))


def score_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete feature row scored with its ticker's newest stored model."""
    t = Tables(spark, folder)
    scored = forest.score_rows(t.features, _stored_forests(t))
    return scored.select("ticker", "trade_date", "model_id", "pred_return_1d", "pred_return_5d")


def _holdout_scored(t: Tables, forests: DataFrame) -> DataFrame:
    return forest.score_rows(labels.split_roles(t.features).filter("holdout"), forests)


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's validation rows with targets and stored-model predictions."""
    t = Tables(spark, folder)
    scored = _holdout_scored(t, _stored_forests(t))
    return scored.select("ticker", "trade_date", "target_1d", "target_5d", "pred_return_1d", "pred_return_5d")


def holdout_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Validation error per ticker and horizon for the stored models."""
    t = Tables(spark, folder)
    roles = labels.split_roles(t.features)
    scored = forest.score_rows(roles.filter(F.col("latest") | F.col("holdout")), _stored_forests(t))
    summary = forest.with_error_units(forest.forecast_summary(scored).filter(F.col("holdout_rows") > 0))
    return summary.select(
        "ticker", "mae_1d", "mae_5d", "mae_1d_pct", "mae_5d_pct", F.col("close").alias("current_price"),
        "mae_1d_usd", "mae_5d_usd",
    )


def _forecast(latest: DataFrame, forests: DataFrame) -> DataFrame:
    """Forecasts of the latest rows; a ticker whose forest is broken keeps its row, with NULL forecasts."""
    return _priced(forest.score_rows(latest, forests))


def with_prices(summary: DataFrame) -> DataFrame:
    """Adds prediction_date, current_price, forecast prices and target dates to a forecast summary."""
    return summary.select(
        "*",
        F.col("trade_date").alias("prediction_date"), F.col("close").alias("current_price"),
        (F.col("close") * (1 + F.col("pred_return_1d"))).alias("pred_1d"),
        (F.col("close") * (1 + F.col("pred_return_5d"))).alias("pred_5d"),
        add_business_days("trade_date", 1).alias("target_date_1d"),
        add_business_days("trade_date", 5).alias("target_date_5d"),
    )


def _priced(scored: DataFrame) -> DataFrame:
    """Forecast prices and target dates from scored latest feature rows."""
    return with_prices(scored).select(
        "ticker", *(["model_id"] if "model_id" in scored.columns else []),
        "prediction_date", "current_price", "pred_return_1d", "pred_return_5d", "pred_1d", "pred_5d",
        "target_date_1d", "target_date_5d",
    )


def forecast_from_models(spark: SparkSession, folder: str) -> DataFrame:
    """Price forecasts 1 and 5 business days after each ticker's latest feature row."""
    t = Tables(spark, folder)
    return _forecast(t.latest_features, _stored_forests(t))


def explain_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """How much each input raised or lowered the stored models' forecasts."""
    t = Tables(spark, folder)
    return explain.explain_forecasts(t.latest_features, t.forest_models)


def digest(summary: DataFrame) -> DataFrame:
    """Two report rows per ticker (1d, 5d): day label, trend, rounded prices and validation error.

    ``summary`` is :func:`forest.forecast_summary` output; tickers without
    validation rows are left out.
    """
    priced = with_prices(forest.with_error_units(summary.filter(F.col("holdout_rows") > 0)))
    rows = F.array(*[
        F.struct(
            F.lit(h).alias("horizon"), day_label(f"target_date_{h}").alias("day_label"),
            trend("current_price", f"pred_{h}").alias("trend"),
            F.col(f"pred_{h}").alias("predicted_price"),
            F.col(f"mae_{h}_pct").alias("mae_pct"), F.col(f"mae_{h}_usd").alias("mae_usd"),
        )
        for h in ("1d", "5d")
    ])
    out = priced.select("ticker", "current_price", F.inline(rows))
    return out.select(
        "ticker", "horizon", "day_label", "trend",
        round_half_away("current_price", 2).alias("current_price"),
        round_half_away("predicted_price", 2).alias("predicted_price"),
        round_half_away("mae_pct", 2).alias("mae_pct"),
        round_half_away("mae_usd", 2).alias("mae_usd"),
    )


def forecast_digest(spark: SparkSession, folder: str) -> DataFrame:
    """The per-ticker forecast report of the stored models as a table."""
    t = Tables(spark, folder)
    roles = labels.split_roles(t.features)
    scored = forest.score_rows(roles.filter(F.col("latest") | F.col("holdout")), _stored_forests(t))
    return digest(forest.forecast_summary(scored))


def training_roles(features: DataFrame) -> DataFrame:
    """Feature rows flagged as training, holdout and latest rows, for tickers that can train.

    A ticker can train when it has a labelled row outside its holdout (its
    history status is 'ok'); the flags come from one window pass.
    """
    roles = labels.split_roles(features)
    trains = F.max((F.col("labelled") & ~F.col("holdout")).cast("int")).over(Window.partitionBy("ticker")) == 1
    return roles.withColumn("can_train", trains).filter("can_train").withColumn(
        "train", F.col("labelled") & ~F.col("holdout"))


def training_rows(features: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training rows, holdout rows, latest rows) of the tickers that can train."""
    roles = training_roles(features)
    return roles.filter("train"), roles.filter("holdout"), roles.filter("latest")


def store_models(fitted: DataFrame, path: str, run_id: int | None, trained_at: Column) -> DataFrame:
    """Write fitted trees to the models table at ``path``, replacing only the retrained tickers; return the table."""
    rows = fitted.withColumns({"run_id": F.lit(run_id).cast("long"), "trained_at": trained_at})
    write_ticker_partitions(rows.withColumn("model_id", F.xxhash64("ticker", "trained_at")), path, gather=False)
    return read_ticker_partitions(fitted.sparkSession, path, FOREST_MODELS)


def fit_forests(spark: SparkSession, folder: str, trees: int = 200, max_depth: int = 12, min_leaf: int = 3,
                seed: int = 42, models_path: str | None = None) -> DataFrame:
    """One two-output random forest per ticker whose history is sufficient, written to the models table.

    Only the models of retrained tickers are replaced there. Returns the written forests (ticker, tree_id, nodes).
    """
    t = Tables(spark, folder)
    train, _, _ = training_rows(persist_features(spark, t.features))
    models_path = models_path or work_path(spark, "models")
    fitted = forest.fit_forests(train, trees, max_depth, min_leaf, seed)
    written = store_models(fitted, models_path, None, instant(dt.datetime.now(dt.timezone.utc)))
    return written.join(train.select("ticker").distinct(), "ticker", "left_semi").select("ticker", "tree_id", "nodes")


def train_and_forecast(spark: SparkSession, folder: str, trees: int = 200, max_depth: int = 12,
                       min_leaf: int = 3, seed: int = 42, run_id: int | None = None,
                       logged_at=None, output: str | None = None, models_path: str | None = None,
                       forecast_log_path: str | None = None, bars_path: str | None = None) -> DataFrame:
    """The nightly training job.

    Builds and persists features, labels them, fits a forest per ticker
    whose status is ok, writes the models table (replacing only retrained
    tickers), scores the validation rows and the latest row, appends the
    forecasts to the forecast log and writes the digest and the status of
    skipped tickers. Returns one row per trained ticker. ``bars_path``
    trains on a bars table written by the ingest job instead of the
    snapshot of the landed downloads. ``run_id`` is by default that of the
    latest scheduled training run; a retry of a run that is already in the
    forecast log appends nothing to it.
    """
    t = Tables(spark, folder, bars_path)
    if run_id is None:
        run_id = latest_run(t.run_universes, "train")
    output = output or work_path(spark, "train")
    rows = persist_features(spark, t.feature_rows, f"{output}/features")
    features = feat.complete_rows(rows)
    requested = t.universe.filter(F.col("job") == "train").select("ticker")
    status = labels.history_status(labels.status_rows(rows), requested)
    status.write.mode("overwrite").parquet(f"{output}/history_status")
    train, holdout, latest = training_rows(features)

    fitted = forest.fit_forests(train, trees, max_depth, min_leaf, seed)
    models_path = models_path or f"{output}/models"
    forecast_log_path = forecast_log_path or f"{output}/forecast_log"
    stamp = instant(logged_at if logged_at is not None else dt.datetime.now(dt.timezone.utc))
    stored = store_models(fitted, models_path, run_id, stamp).select("ticker", "tree_id", "nodes").join(
        train.select("ticker").distinct(), "ticker", "left_semi")

    scored = forest.score_by_ticker(latest.unionByName(holdout), stored)
    summary = forest.forecast_summary(scored)
    summary.write.mode("overwrite").parquet(f"{output}/summary")
    summary = spark.read.parquet(f"{output}/summary")
    result = with_prices(forest.with_error_units(summary)).select(
        "ticker", "prediction_date", "current_price", "pred_1d", "pred_5d",
        "mae_1d_pct", "mae_5d_pct", "mae_1d_usd", "mae_5d_usd",
    )
    result.write.mode("overwrite").parquet(f"{output}/forecasts")
    done = spark.read.parquet(f"{output}/forecasts")
    log_rows = done.select(
        "prediction_date", "ticker", "current_price", "pred_1d", "pred_5d",
        F.lit(run_id).cast("long").alias("run_id"), stamp.alias("logged_at"),
    )
    _append_run(log_rows, forecast_log_path, run_id)
    digest(summary).write.mode("overwrite").parquet(f"{output}/forecast_digest")
    return done


def _append_run(rows: DataFrame, log_path: str, run_id: int) -> None:
    """Append a run's forecasts to the log, unless the log has that run already."""
    log = landing.read_log(rows.sparkSession, log_path, FORECAST_LOG)
    if log.filter(F.col("run_id") == F.lit(run_id)).isEmpty():
        rows.write.mode("append").parquet(log_path)


def inference_inputs(t: Tables, as_of, months: int, bars: DataFrame | None = None,
                     index_landed: DataFrame | None = None, fundamentals: DataFrame | None = None) -> DataFrame:
    """Complete feature rows on the trailing window only, strict about the index series."""
    if bars is None:
        bars = t.bars if t.bars_path else snapshot.current_bars_near(t.bar_landing, as_of, months)
    index_landed = t.index_landing if index_landed is None else index_landed
    fundamentals = t.fundamentals if fundamentals is None else fundamentals
    window_bars = snapshot.trailing_period(bars, as_of, months)
    closes = snapshot.trailing_period(market.index_closes(index_landed), as_of, months)
    series = market.index_series(index_landed, closes)
    rows = feat.feature_rows(window_bars, series, closes, fundamentals, strict=True)
    complete = rows.filter(F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull())
    return feat.complete_rows(complete)


def labelled_forecasts(forecasts: DataFrame) -> DataFrame:
    """Inference output: prices with an up/down trend and a weekday label of each target date."""
    return forecasts.select(
        "ticker", "prediction_date", "current_price", "pred_1d", "pred_5d",
        trend("current_price", "pred_1d").alias("trend_1d"), trend("current_price", "pred_5d").alias("trend_5d"),
        day_label("target_date_1d").alias("label_1d"), day_label("target_date_5d").alias("label_5d"),
    )


def infer_forecasts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, months: int = INFERENCE_MONTHS,
                    run_id: int | None = None, models_path: str | None = None, bars_path: str | None = None
                    ) -> DataFrame:
    """Inference: score the latest row of fresh history of the requested tickers with stored models.

    Fails when a whole index series is absent from the window; a ticker
    without a model or without complete rows is skipped alone.
    ``models_path`` and ``bars_path`` name tables that the training and
    ingest jobs wrote; by default the landed ones are used.
    """
    t = Tables(spark, folder, bars_path, models_path)
    models = t.forest_models
    if run_id is not None:
        wanted = t.universe.filter(F.col("run_id") == F.lit(run_id)).select("ticker").distinct()
        models = models.join(wanted, "ticker", "left_semi")
    return infer(t, models, as_of, months)


def infer(t: Tables, stored: DataFrame, as_of, months: int) -> DataFrame:
    """Labelled forecasts for every ticker of the models table ``stored``, with its newest model."""
    models = forest.latest_models(stored)
    rows = inference_inputs(t, as_of, months).join(models.select("ticker").distinct(), "ticker", "left_semi")
    latest = feat.latest_features(rows)
    return labelled_forecasts(_forecast(latest, forest.forest_arrays(models)))


def inference_status(spark: SparkSession, folder: str) -> DataFrame:
    """For every ticker any run lists, whether inference can forecast it and why not."""
    t = Tables(spark, folder)
    return quality.inference_status(t.universe, t.feature_rows, forest.latest_models(t.forest_models))


def append_forecasts_to_log(spark: SparkSession, folder: str, log_path: str, run_id: int, logged_at) -> DataFrame:
    """Append this run's stored-model forecasts to the forecast log at ``log_path``; return the whole log.

    Append only: earlier rows are never rewritten. An absent log starts
    empty; an unreadable one is an error. A retry of a run_id already in
    the log appends nothing.
    """
    t = Tables(spark, folder)
    new = _forecast(t.latest_features, _stored_forests(t)).select(
        "prediction_date", "ticker", "current_price", "pred_1d", "pred_5d",
        F.lit(run_id).cast("long").alias("run_id"), instant(logged_at).alias("logged_at"),
    )
    _append_run(new, log_path, run_id)
    return spark.read.schema(FORECAST_LOG).parquet(log_path)


def model_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker with a stored model: days and feature rows its newest model is behind the data."""
    t = Tables(spark, folder)
    return forest.model_staleness(t.forest_models, t.bars, t.features)
