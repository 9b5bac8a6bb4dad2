"""Reconstruct the arrival order of landed data to replay it through the incremental jobs."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.joins import broadcast_if_few
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scope import Scope
from staylake.sources.scratch import checkpointed


def batch_snapshots_by_arrival(raw: DataFrame, num_batches: int) -> list[Scope]:
    """Split a raw table's snapshots, in arrival order, into batches of similar size."""
    arrivals = Scope.of(_get_arrival_times(raw), ["arrived_at", *SNAPSHOT_KEY])
    snapshots = [(city, snapshot_date) for _, city, snapshot_date in arrivals]
    bounds = [len(snapshots) * i // num_batches for i in range(num_batches + 1)]
    return [Scope.snapshots(*snapshots[start:end]) for start, end in pairwise(bounds)]


def find_late_snapshots(raw: DataFrame) -> Scope:
    """Return the snapshots that arrived after a later-dated snapshot of the same city."""
    window = Window.partitionBy("city_slug").orderBy(F.desc("snapshot_date"))
    is_late = F.min("arrived_at").over(window) < F.col("arrived_at")
    return Scope.of(
        _get_arrival_times(raw).withColumn("overtaken", is_late).filter("overtaken")
    )


def with_lateness(raw: DataFrame) -> DataFrame:
    """Add ``is_late``, true for records that landed after the first of their snapshot and table."""
    arrivals = checkpointed(_get_arrival_times(raw))
    return (
        raw.join(broadcast_if_few(arrivals, arrivals.count()), SNAPSHOT_KEY)
        .withColumn("is_late", F.col("landed_at") > F.col("arrived_at"))
        .drop("arrived_at")
    )


def _get_arrival_times(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*SNAPSHOT_KEY).agg(F.min("landed_at").alias("arrived_at"))
