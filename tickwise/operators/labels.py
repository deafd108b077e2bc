"""Training labels, the validation split and the per-ticker training status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import div, series_window
from tickwise.schemas import FEATURES

HOLDOUT_ROWS = 20


def with_targets(features: DataFrame) -> DataFrame:
    """All feature columns plus target_1d and target_5d (NULL where a row cannot be labelled)."""
    w = series_window()
    return features.select(
        "*",
        (div(F.lead("close", 1).over(w), F.col("close")) - 1).alias("target_1d"),
        (div(F.lead("close", 5).over(w), F.col("close")) - 1).alias("target_5d"),
    )


def is_labelled():
    return F.col("target_1d").isNotNull() & F.col("target_5d").isNotNull()


def forward_targets(features: DataFrame) -> DataFrame:
    """ticker, trade_date, close, target_1d, target_5d.

    Targets are taken over the complete feature rows only, so they step over
    rows the feature builder dropped; each ticker loses its last 5 rows.
    """
    return with_targets(features).filter(is_labelled()).select(
        "ticker", "trade_date", "close", "target_1d", "target_5d")


def split_roles(features: DataFrame, n: int = HOLDOUT_ROWS) -> DataFrame:
    """Feature rows with targets and three flags, from one window pass per ticker.

    All windows share the order by date, so each ticker's rows are sorted once.

    ``labelled``: both targets present; ``holdout``: among the ticker's n
    labelled rows with the greatest trade_date; ``latest``: the ticker's
    latest feature row. Training rows are labelled and not holdout.
    """
    w = series_window()
    so_far = F.count_if(is_labelled()).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = F.count_if(is_labelled()).over(Window.partitionBy("ticker")) - so_far
    return with_targets(features).select(
        "*",
        is_labelled().alias("labelled"),
        (is_labelled() & (later < n)).alias("holdout"),
        F.lead(F.lit(1)).over(w).isNull().alias("latest"),
    )


def holdout_split(labelled: DataFrame, n: int = HOLDOUT_ROWS) -> DataFrame:
    """Adds ``holdout``: true for each ticker's n labelled rows with the greatest trade_date."""
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    return labelled.withColumn("holdout", F.row_number().over(w) <= n)


def status_rows(all_rows: DataFrame) -> DataFrame:
    """Every snapshot row with ``complete`` and ``labelled`` flags, for :func:`history_status`.

    Targets are taken over complete rows only: the window is partitioned by
    (ticker, complete), which the ticker partitioning already satisfies, so
    no new shuffle is needed.
    """
    complete = None
    for c in FEATURES:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    flagged = all_rows.select("ticker", "trade_date", "close", complete.alias("complete"))
    w = Window.partitionBy("ticker", "complete").orderBy("trade_date")
    t1 = div(F.lead("close", 1).over(w), F.col("close"))
    t5 = div(F.lead("close", 5).over(w), F.col("close"))
    return flagged.select("ticker", "complete",
                          (F.col("complete") & t1.isNotNull() & t5.isNotNull()).alias("labelled"))


def history_status(rows: DataFrame, requested: DataFrame | None = None, holdout: int = HOLDOUT_ROWS
                   ) -> DataFrame:
    """ticker, bars, feature_rows, labelled_rows, train_rows, status.

    ``rows`` is every snapshot row with flags ``complete`` (all 19 features
    present) and ``labelled`` (both targets present), so the three counts
    come from one aggregate. One row per ticker in the snapshot or in
    ``requested`` (a ``ticker`` column). status, first match wins: no_data,
    no_features, no_labels, no_train_rows, ok. A ticker with too little
    history is reported instead of failing the run.
    """
    counts = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("complete")).alias("feature_rows"),
        F.count_if(F.col("labelled")).alias("labelled_rows"),
    )
    out = counts
    if requested is not None:
        out = requested.select("ticker").distinct().join(counts, "ticker", "full")
    out = out.select(
        "ticker",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bars", "feature_rows", "labelled_rows")],
    ).withColumn("train_rows", F.greatest(F.col("labelled_rows") - holdout, F.lit(0)).cast("long"))
    status = (
        F.when(F.col("bars") == 0, "no_data")
        .when(F.col("feature_rows") == 0, "no_features")
        .when(F.col("labelled_rows") == 0, "no_labels")
        .when(F.col("train_rows") == 0, "no_train_rows")
        .otherwise("ok")
    )
    return out.withColumn("status", status)
