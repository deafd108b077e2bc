"""The landed tables of one folder, and the derived tables most jobs share."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import features as feat
from tickwise.operators import labels
from tickwise.schemas import BARS, FORECAST_LOG, FOREST_MODELS
from tickwise.sources import landing, market, snapshot, universe
from tickwise.sources.bars_table import read_ticker_partitions


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where the session names none, a folder under the SQL warehouse (the
    shared location of managed tables) is used and recorded in the session.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_tickwise_checkpoints"
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_folder(spark))


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_folder(spark)}/tickwise/{name}-{uuid.uuid4().hex[:12]}"


class Tables:
    """Lazily scanned landed tables of ``folder`` and the shared derived views.

    ``bars_path`` names a bars table written by the ingest job; when given,
    it replaces the snapshot derived from the landed downloads. Likewise
    ``models_path`` names a models table written by the training job, which
    replaces the landed models. Forecasts logged at ``forecast_log_path`` are
    read together with the landed log. With ``before`` (an instant) only bars,
    indexes and lookups fetched before it are seen.
    """

    def __init__(self, spark: SparkSession, folder: str, bars_path: str | None = None,
                 models_path: str | None = None, forecast_log_path: str | None = None, before: str | None = None):
        self.spark = spark
        self.folder = folder
        self.bars_path = bars_path
        self.models_path = models_path
        self.forecast_log_path = forecast_log_path
        self.before = before

    def raw(self, name: str) -> DataFrame:
        return landing.read_table(self.spark, self.folder, name)

    def fetched(self, name: str) -> DataFrame:
        rows = self.raw(name)
        return snapshot.landed_before(rows, self.before, inclusive=False) if self.before else rows

    @cached_property
    def bar_landing(self) -> DataFrame:
        return landing.clean_prices(self.fetched("bar_landing"))

    @cached_property
    def index_landing(self) -> DataFrame:
        return landing.clean_prices(self.fetched("index_landing"))

    @cached_property
    def info_landing(self) -> DataFrame:
        return self.fetched("info_landing")

    @cached_property
    def run_universes(self) -> DataFrame:
        return self.raw("run_universes")

    @cached_property
    def forecast_log(self) -> DataFrame:
        landed = self.raw("forecast_log")
        if self.forecast_log_path:
            return landed.unionByName(landing.read_log(self.spark, self.forecast_log_path, FORECAST_LOG))
        return landed

    @cached_property
    def audit_log(self) -> DataFrame:
        return self.raw("audit_log")

    @cached_property
    def forest_models(self) -> DataFrame:
        if self.models_path:
            return read_ticker_partitions(self.spark, self.models_path, FOREST_MODELS)
        return self.raw("forest_models")

    @cached_property
    def bars(self) -> DataFrame:
        if self.bars_path:
            table = read_ticker_partitions(self.spark, self.bars_path, BARS)
            return table.select("ticker", "trade_date", "open", "high", "low", "close", "volume")
        return snapshot.current_bars(self.bar_landing)

    @cached_property
    def index_series(self) -> DataFrame:
        return market.index_series(self.index_landing)

    @cached_property
    def fundamentals(self) -> DataFrame:
        return market.company_fundamentals(self.info_landing)

    @cached_property
    def universe(self) -> DataFrame:
        return universe.parse_universe(self.run_universes)

    @cached_property
    def feature_rows(self) -> DataFrame:
        """Every snapshot row with all 19 features, before incomplete rows are dropped."""
        return feat.feature_rows(self.bars, self.index_series, self.index_landing, self.fundamentals)

    @cached_property
    def features(self) -> DataFrame:
        return feat.complete_rows(self.feature_rows)

    @cached_property
    def labelled(self) -> DataFrame:
        return labels.forward_targets(self.features)

    @cached_property
    def latest_features(self) -> DataFrame:
        return feat.latest_features(self.features)
