"""Match end events to later start events without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The events of one block and day are numbered in this many independent shards.
_SHARDS = 256


def match_events(events: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Match each start event to the latest earlier unmatched end event in the same block.

    ``events`` needs the blocking key columns, an ``id``, a ``day`` and an ``ends`` flag (false for
    start events). Records within a block are treated as interchangeable. Returns the blocking keys
    with ``ended_id`` and ``begun_id``, for as many pairs as the dates allow.

    This is bracket matching: end events open, start events close, and adjacent events at the same
    depth form a pair. Depths are running sums computed per shard, so a block may be of any size.
    """
    shard_keys = [*blocking_keys, "day", "ends", "shard"]
    sharded = events.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(_SHARDS)))
    depth_delta = F.when(F.col("ends"), 1).otherwise(-1)
    block_window = Window.partitionBy(*blocking_keys).orderBy("day", "ends", "shard")
    shard_offsets = (
        sharded.groupBy(*shard_keys)
        .agg(F.sum(depth_delta).alias("change"))
        .select(
            *shard_keys,
            (F.sum("change").over(block_window) - F.col("change")).alias("start"),
        )
    )
    row_num = F.row_number().over(Window.partitionBy(*shard_keys).orderBy("id"))
    depth = F.col("start") + F.when(F.col("ends"), row_num).otherwise(1 - row_num)
    depth_window = Window.partitionBy(*blocking_keys, "depth").orderBy("day", "ends")
    return (
        sharded.join(shard_offsets, shard_keys)
        .withColumn("depth", depth)
        .withColumn("ended_id", F.lag("id").over(depth_window))
        .filter(~F.col("ends") & F.col("ended_id").isNotNull())
        .select(*blocking_keys, "ended_id", F.col("id").alias("begun_id"))
    )
