"""Persistent load registry that lets each run process only pending work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import format_iso_date, utc_now
from staylake.ingestion.marks import STAGES, replay_events
from staylake.schema import INPUT_SCHEMAS, SNAPSHOT_KEY
from staylake.sources.lake import Lake
from staylake.sources.literals import empty_frame
from staylake.sources.scope import Scope


class Registry:
    """An append-only log of status events. Snapshot dates are strings in the publisher's format."""

    def __init__(self, lake: Lake):
        self._spark = lake.spark
        self._log = lake.registry("marks")
        self._published = lake.registry("state")

    def state(self) -> DataFrame:
        """Return each snapshot's current status and stage timestamps by replaying the log."""
        return replay_events(self._marks())

    def snapshots_in(self, *stages: str) -> Scope:
        """Return the snapshots whose status is one of ``stages``."""
        return Scope.of(self.state().filter(F.col("status").isin(*stages)))

    def record(self, events: DataFrame) -> None:
        """Append externally created events to the log. Duplicates don't affect the state."""
        self._log.append(_to_log_schema(events))

    def mark(self, snapshots: Scope, stage: str) -> None:
        """Record that ``snapshots`` have reached ``stage``. Call after their data is written."""
        if stage not in STAGES:
            raise ValueError(f"{stage!r} is not one of {STAGES}")
        if not snapshots:
            return
        latest_timestamps = (
            self._marks()
            .groupBy(*SNAPSHOT_KEY)
            .agg(F.max("marked_at").alias("last_marked_at"))
        )
        # Keep timestamps strictly increasing per snapshot so that clock skew can't reorder events.
        marked_at = F.greatest(
            utc_now(), F.expr("last_marked_at + INTERVAL 1 MICROSECOND")
        )
        self.record(
            snapshots.frame(self._spark)
            .coalesce(1)
            .join(latest_timestamps, SNAPSHOT_KEY, "left")
            .withColumns({"status": F.lit(stage), "marked_at": marked_at})
            .withColumn("event_id", F.xxhash64(*SNAPSHOT_KEY, "marked_at"))
        )

    def publish(self) -> DataFrame:
        """Write the current state to a table for downstream readers and return that table."""
        self._published.overwrite(self.state())
        return self._published.read()

    def _marks(self) -> DataFrame:
        if self._log.exists():
            return self._log.read()
        return _to_log_schema(
            empty_frame(self._spark, INPUT_SCHEMAS["registry_events"])
        )


def _to_log_schema(events: DataFrame) -> DataFrame:
    snapshot_date = format_iso_date("snapshot_date").alias("snapshot_date")
    return events.select("event_id", "city_slug", snapshot_date, "status", "marked_at")
