"""Keep the bar snapshot current while landed price files arrive as a stream.

State: the snapshot table itself, one row per ticker and UTC date from each
ticker's kept fetch (the newest seen, by fetched_at then fetch_id), with
the fetch id, landing time and bar instant kept beside the prices; it is
stored with each ticker's rows together. For each batch:

* per ticker, the batch's newest fetch is compared with the kept one;
* a newer fetch replaces the ticker's rows with its own;
* more rows of the kept fetch (a fetch split over batches) are added;
* rows of older fetches change nothing.

Only the tickers the batch touches are written again, as a new commit
beside the rows that the batch reads. Replaying a
batch gives the same state, and the outcome does not depend on how files
are grouped into batches or on their order. Within a fetch, two bars on
one UTC date resolve to the later bar_ts, which is associative, so rows of
a fetch split over batches merge to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.schemas import BAR_LANDING
from tickwise.sources.bars_table import read_ticker_partitions, write_ticker_partitions
from tickwise.sources.landing import clean_prices
from tickwise.functions.columns import utc_date
from tickwise.sources.snapshot import BAR_VALUES, latest_fetches, rows_of
from tickwise.streaming.common import read_landing_stream, run_available, touched_partitions

STATE = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("bar_ts", T.TimestampType()), T.StructField("trade_date", T.DateType()),
    *[f for f in BAR_LANDING.fields if f.name in BAR_VALUES],
    T.StructField("ticker", T.StringType()),
])


def merge_batch(spark: SparkSession, batch: DataFrame, state_path: str) -> None:
    landed = clean_prices(batch).withColumnRenamed("symbol", "ticker")
    state = read_ticker_partitions(spark, state_path, STATE)
    fetches = [rows.select("ticker", "fetch_id", "fetched_at") for rows in (landed, touched_partitions(state, landed))]
    newest = latest_fetches(fetches[0].unionByName(fetches[1]), key="ticker")
    fresh = landed.withColumn("trade_date", utc_date("bar_ts")).select(*STATE.fieldNames())
    # Rows of older downloads are dropped where they are read; the others are shuffled once, by ticker, and written so.
    kept = rows_of(fresh.unionByName(state), newest).repartition("ticker")
    values = [c for c in STATE.fieldNames() if c not in ("ticker", "trade_date")]
    merged = kept.groupBy("ticker", "trade_date").agg(
        F.max_by(F.struct(*values), F.col("bar_ts")).alias("r")).select("r.*", "trade_date", "ticker")
    write_ticker_partitions(merged.select(*STATE.fieldNames()), state_path, gather=False)


def snapshot_from_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The maintained bar snapshot: ticker, trade_date, open, high, low, close, volume."""
    return read_ticker_partitions(spark, state_path, STATE).select("ticker", "trade_date", *BAR_VALUES)


def run(spark: SparkSession, landing_folder: str, state_path: str, checkpoint: str,
        max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Consume every landed file available now into the snapshot state; return the snapshot."""
    stream = read_landing_stream(spark, landing_folder, BAR_LANDING, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, state_path)

    run_available(stream, apply_batch, checkpoint, timeout_s)
    return snapshot_from_state(spark, state_path)
