"""Derive each snapshot's load state from the registry's status events.

Events are applied in order of ``marked_at``, then ``event_id``. ``downloaded`` creates or resets an
entry, ``uploaded`` creates one if none exists, and later stages apply only to an existing entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staylake.schema import SNAPSHOT_KEY

DOWNLOADED = "downloaded"
UPLOADED = "uploaded"
PROCESSED = "processed"
COMPLETE = "complete"

# Load stages in order, mapped to their timestamp columns.
STAGE_TIMESTAMP_COLUMNS = {
    DOWNLOADED: "downloaded_at",
    UPLOADED: "uploaded_at",
    PROCESSED: "processed_at",
    COMPLETE: "completed_at",
}
STAGES = list(STAGE_TIMESTAMP_COLUMNS)
# Snapshots with these statuses are already in the lake and don't need to be downloaded again.
LOADED_STATUSES = [UPLOADED, PROCESSED, COMPLETE]


def replay_events(events: DataFrame) -> DataFrame:
    """Return each registry entry's current ``status`` and stage timestamps.

    The state depends only on the last event of each stage and the first event that creates an
    entry, so it is computed as an aggregation that is unaffected by duplicates or arrival order.
    """
    status, sort_key = F.col("status"), _position()
    summary = (
        events.filter(status.isin(STAGES))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max_by(status, sort_key).alias("status"),
            F.min(F.when(_starts_entry(), sort_key)).alias("started"),
            *(
                F.max(F.when(status == stage, sort_key)).alias(stage)
                for stage in STAGES
            ),
        )
    )
    entry_start = F.coalesce(DOWNLOADED, "started")
    stage_timestamps = [
        F.when(F.col(stage) >= entry_start, F.col(f"{stage}.marked_at")).alias(
            timestamp_column
        )
        for stage, timestamp_column in STAGE_TIMESTAMP_COLUMNS.items()
    ]
    return summary.filter(F.col("started").isNotNull()).select(
        *SNAPSHOT_KEY, "status", *stage_timestamps
    )


def compact_events(events: DataFrame) -> DataFrame:
    """Keep only the first and last event per snapshot and stage.

    :func:`replay_events` returns the same state for the compacted log as for the full log.
    """
    sort_key = _position()
    return (
        events.filter(F.col("status").isin(STAGES))
        .groupBy(*SNAPSHOT_KEY, "status")
        .agg(F.array_distinct(F.array(F.min(sort_key), F.max(sort_key))).alias("ends"))
        .select(*SNAPSHOT_KEY, "status", F.inline("ends"))
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Return each distinct event with its ``outcome`` and the entry's status before and after."""
    status = F.col("status")
    status_before = F.when(F.col("has_entry"), F.col("last_stage.status"))
    rank_delta = _stage_rank(status) - _stage_rank(status_before)
    ignore_reason = F.when(~status.isin(STAGES), "unknown_status").when(
        status_before.isNull() & ~_starts_entry(), "no_entry"
    )
    transition = (
        F.when(rank_delta == 0, "repeat")
        .when(rank_delta < 0, "back")
        .when(rank_delta == 1, "advance")
    )
    return _with_prior_state(events.distinct()).select(
        "event_id",
        *SNAPSHOT_KEY,
        "marked_at",
        status_before.alias("status_before"),
        F.when(ignore_reason.isNull(), status)
        .otherwise(status_before)
        .alias("status_after"),
        F.coalesce(ignore_reason, transition, F.lit("skip")).alias("outcome"),
    )


def status_counts(state: DataFrame) -> DataFrame:
    """Count entries per city and status. Rows with a null ``city_slug`` are per-status totals."""
    return state.groupingSets(
        [["city_slug", "status"], ["status"]], "city_slug", "status"
    ).agg(
        F.count("*").alias("snapshots"),
        F.min("snapshot_date").alias("oldest_snapshot"),
        F.max("snapshot_date").alias("newest_snapshot"),
    )


def _with_prior_state(events: DataFrame) -> DataFrame:
    """Add whether a prior event created an entry, and the latest prior event with a known stage.

    A retry loop can skew the log heavily towards one snapshot. Events are therefore sorted within
    hourly buckets, and each bucket is combined with an aggregate of the preceding ones.
    """
    bucket_key = [*SNAPSHOT_KEY, "day", "hour"]
    stage_event = F.when(
        F.col("status").isin(STAGES), F.struct("marked_at", "event_id", "status")
    )
    state_columns = {"has_entry": _starts_entry(), "last_stage": stage_event}
    bucketed = events.withColumns(
        {"day": F.to_date("marked_at"), "hour": F.hour("marked_at"), **state_columns}
    )
    prior_buckets_window = _preceding_rows_window(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy("day", "hour")
    )
    prior_state = (
        bucketed.groupBy(*bucket_key)
        .agg(*(F.max(name).alias(name) for name in state_columns))
        .select(
            *bucket_key,
            *(
                F.max(name).over(prior_buckets_window).alias(f"past_{name}")
                for name in state_columns
            ),
        )
    )
    bucket_window = _preceding_rows_window(
        Window.partitionBy(*bucket_key).orderBy("marked_at", "event_id")
    )
    return bucketed.join(prior_state, bucket_key).withColumns(
        {
            name: F.greatest(F.max(name).over(bucket_window), f"past_{name}")
            for name in state_columns
        }
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _position() -> Column:
    return F.struct("marked_at", "event_id")


def _starts_entry() -> Column:
    return F.col("status").isin(DOWNLOADED, UPLOADED)


def _stage_rank(status: Column) -> Column:
    return F.coalesce(F.array_position(F.lit(STAGES), status), F.lit(0))
