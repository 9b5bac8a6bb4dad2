"""Replay a landing table through a streaming job to test the job on real data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staylake.sources.scratch import temporary_folder
from staylake.streaming.files import read_input_stream, drain

StreamBuilder = Callable[[DataFrame], DataStreamWriter]

REPLAY_BATCHES = 3

# Number of keys sampled to choose the range boundaries between batches.
_KEY_SAMPLE_SIZE = 1000


def replay(
    df: DataFrame,
    table_name: str,
    order_by: Sequence[str],
    stream: StreamBuilder,
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Feed the input table ``table_name`` to ``stream`` in batches, ascending by ``order_by``.

    The stream stops after each batch and restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    with temporary_folder(spark, "inbox") as input_dir:
        for batch_df in _split_into_ranges(df, order_by, num_batches):
            batch_df.write.parquet(input_dir, mode="append")
            drain(stream(read_input_stream(spark, input_dir, table_name)))


def _split_into_ranges(
    df: DataFrame, order_by: Sequence[str], num_ranges: int
) -> list[DataFrame]:
    """Split into consecutive ``order_by`` ranges of similar size, non-empty given enough keys."""
    key_sample = (
        df.select(*order_by)
        .distinct()
        .orderBy(F.xxhash64(*order_by))
        .limit(_KEY_SAMPLE_SIZE)
    )
    keys = (
        key_sample.orderBy(*order_by)
        .select(*(F.col(name).cast("string") for name in order_by))
        .collect()
    )
    ranges, remaining = [], df
    for index in range(1, num_ranges if keys else 0):
        boundary = keys[len(keys) * index // num_ranges]
        below_boundary = F.struct(*order_by) < F.struct(*map(F.lit, boundary)).cast(
            key_sample.schema.simpleString()
        )
        ranges.append(remaining.filter(below_boundary))
        remaining = remaining.filter(~below_boundary)
    return [*ranges, remaining]
