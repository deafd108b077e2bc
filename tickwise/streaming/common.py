"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwise.plans.inputs import ensure_checkpoint_dir


def read_landing_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """A file stream over landed Parquet files, oldest file first, with a declared schema."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(stream: DataFrame, apply_batch, checkpoint: str, timeout_s: float | None = None
                  ) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop (``availableNow``).

    With ``timeout_s`` the query is stopped when the time is up; batches
    already committed stay applied and the next run resumes from the
    checkpoint.
    """
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def materialise(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint: cuts the lineage to tables the batch is about to overwrite."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def touched_partitions(state: DataFrame, keys: DataFrame, column: str = "ticker") -> DataFrame:
    """State rows of the partitions whose key appears in ``keys``: those that a batch may rewrite."""
    return state.join(keys.select(column).distinct(), column, "left_semi").select(*state.columns)
