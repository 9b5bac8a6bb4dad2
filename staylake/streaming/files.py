"""Helpers for streaming an input table's Parquet files from a source folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from staylake.schema import INPUT_SCHEMAS
from staylake.sources.lake import Lake


def read_input_stream(
    spark: SparkSession,
    source_path: str,
    table_name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows of an input table as its files arrive in ``source_path``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(source_path)


def for_each_batch(
    rows: DataFrame, lake: Lake, stream: str, apply: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``apply`` on each micro-batch and checkpoints to the lake.

    Spark may replay the last micro-batch after a restart, so ``apply`` must be idempotent.
    """
    writer = rows.writeStream.option("checkpointLocation", lake.stream_progress(stream))
    return writer.outputMode("update").foreachBatch(apply)


def drain(writer: DataStreamWriter) -> None:
    """Process the files that have arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
