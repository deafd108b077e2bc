"""Keep the 19 forecast inputs of every ticker current while landed price files arrive as a stream.

A newer download restates a ticker's old prices, so its whole history of inputs
follows. Each batch therefore brings the bar snapshot up to date first, and then
computes the inputs of the tickers it touched again, from their at most five
years of bars; all other tickers stay as they are. A batch that is repeated after
a stop does both steps again with the same outcome.

The market series and company figures are tables, read as they are at the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import features as feat
from tickwise.schemas import BAR_LANDING
from tickwise.sources.bars_table import read_ticker_partitions, write_ticker_partitions
from tickwise.streaming.bar_snapshot import merge_batch, snapshot_from_state
from tickwise.streaming.common import materialise, read_landing_stream, run_available, touched_partitions


def refresh(spark: SparkSession, batch: DataFrame, series: DataFrame, index_landed: DataFrame, fundamentals: DataFrame,
            bars_path: str, features_path: str) -> None:
    """Take in a batch of landed bars: the snapshot at ``bars_path``, then the inputs of its tickers at ``features_path``."""
    merge_batch(spark, batch, bars_path)
    tickers = batch.select(F.col("symbol").alias("ticker")).distinct()
    bars = touched_partitions(snapshot_from_state(spark, bars_path), tickers)
    rows = feat.build_features(bars, series, index_landed, fundamentals)
    # One row without a date for each ticker: a ticker whose new download has no complete day loses its old rows.
    marks = tickers.select("ticker", *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name != "ticker"])
    write_ticker_partitions(rows.unionByName(marks), features_path)


def run(spark: SparkSession, landing_folder: str, series: DataFrame, index_landed: DataFrame, fundamentals: DataFrame,
        bars_path: str, features_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
        timeout_s: float | None = None) -> DataFrame:
    """Consume every landed file available now; return the maintained inputs, as :func:`build_features` gives them."""
    stream = read_landing_stream(spark, landing_folder, BAR_LANDING, max_files_per_trigger)
    series, fundamentals = materialise(spark, series), materialise(spark, fundamentals)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        refresh(spark, batch, series, index_landed, fundamentals, bars_path, features_path)

    run_available(stream, apply_batch, checkpoint, timeout_s)
    schema = feat.build_features(snapshot_from_state(spark, bars_path), series, index_landed, fundamentals).schema
    return read_ticker_partitions(spark, features_path, schema).where("trade_date is not null")
