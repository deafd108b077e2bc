"""Keep the first-logged forecast of every audit id current while the forecast log grows as a stream.

State: one row per eval_id with the first_forecasts columns plus the
logged_at of the forecast kept, each ticker's rows together. Each batch's rows
are expanded to horizons and merged with the state rows of the same
tickers; per eval_id the least (logged_at, run_id) wins, so a later
arrival replaces the kept row only when it was logged earlier. The merge is
an upsert that is idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators import audit
from tickwise.schemas import FORECAST_LOG
from tickwise.sources.bars_table import read_ticker_partitions, write_ticker_partitions
from tickwise.streaming.common import read_landing_stream, run_available, touched_partitions

COLUMNS = ["eval_id", "run_id", "prediction_date", "target_date", "ticker", "horizon", "current_price",
           "predicted_price"]
STATE = T.StructType([
    T.StructField("eval_id", T.StringType()), T.StructField("run_id", T.LongType()),
    T.StructField("prediction_date", T.DateType()), T.StructField("target_date", T.DateType()),
    T.StructField("horizon", T.StringType()), T.StructField("current_price", T.DoubleType()),
    T.StructField("predicted_price", T.DoubleType()), T.StructField("logged_at", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
])


def horizons_of(log_rows: DataFrame) -> DataFrame:
    """Horizon rows of a batch of forecast-log rows, with the logged_at that orders them."""
    seq = log_rows.distinct().withColumn("run_seq", F.lit(1))
    return audit.forecast_horizons(seq, keep=("logged_at",)).select(*STATE.fieldNames())


def merge_batch(spark: SparkSession, batch: DataFrame, state_path: str) -> None:
    incoming = horizons_of(batch)
    state = read_ticker_partitions(spark, state_path, STATE)
    affected = touched_partitions(state, incoming)
    both = affected.unionByName(incoming)
    best = both.groupBy("eval_id").agg(
        F.min_by(F.struct(*STATE.fieldNames()), F.struct("logged_at", "run_id")).alias("r")
    ).select("r.*")
    write_ticker_partitions(best, state_path)


def first_forecasts_from_state(spark: SparkSession, state_path: str) -> DataFrame:
    return read_ticker_partitions(spark, state_path, STATE).select(*COLUMNS)


def run(spark: SparkSession, log_folder: str, state_path: str, checkpoint: str,
        max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Consume every forecast-log file available now; return the maintained first forecasts."""
    stream = read_landing_stream(spark, log_folder, FORECAST_LOG, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, state_path)

    run_available(stream, apply_batch, checkpoint, timeout_s)
    return first_forecasts_from_state(spark, state_path)
