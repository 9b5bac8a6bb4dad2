"""SCD Type 2 history of hosts.

Unlike a property version, a host version is closed when the host is missing from a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.joins import broadcast_if_few
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed

TRACKED_COLUMNS = ["is_superhost", "host_response_time"]

_HOST_KEY = ["city_slug", "host_id"]


def build_host_versions(hosts: DataFrame, timeline: DataFrame) -> DataFrame:
    """Build one version per run of consecutive ``timeline`` snapshots where a host is unchanged."""
    host_window = Window.partitionBy(*_HOST_KEY).orderBy("snapshot_date")
    expected_next = F.struct(
        F.col("next_date").alias("snapshot_date"), *TRACKED_COLUMNS
    )
    is_same_version = F.struct("snapshot_date", *TRACKED_COLUMNS).eqNullSafe(
        F.lag(expected_next).over(host_window)
    )
    timeline = checkpointed(timeline)
    return (
        hosts.join(broadcast_if_few(timeline, timeline.count()), SNAPSHOT_KEY, "left")
        .withColumn("opens", ~is_same_version)
        .withColumn("version", F.count_if("opens").over(host_window))
        .groupBy(*_HOST_KEY, "version", *TRACKED_COLUMNS)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
            F.count("*").alias("snapshots"),
        )
        .select(*_HOST_KEY, "valid_from", "valid_to", *TRACKED_COLUMNS, "snapshots")
    )
