"""Detect schema drift between consecutive files for the same city and table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.snapshots import join_previous_snapshot, build_timeline
from staylake.quality.metrics import SNAPSHOT_TABLE_KEY

_SERIES_KEY = ["city_slug", "table_name"]


def detect_column_drift(file_columns: DataFrame) -> DataFrame:
    """Return one row per file and column that was ``added``, ``removed`` or ``retyped``."""
    timeline = build_timeline(file_columns, _SERIES_KEY)
    old_type = F.col("previous_data_type")
    new_type = F.col("data_type")
    change = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        join_previous_snapshot(
            file_columns, timeline, ["column_name"], ["data_type"], _SERIES_KEY
        )
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            *SNAPSHOT_TABLE_KEY,
            "column_name",
            "previous_date",
            change.alias("change"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        )
    )


def detect_file_drift(file_columns: DataFrame) -> DataFrame:
    """Return one row per file with a ``changed_columns`` count and a ``drifted`` flag."""
    change_counts = (
        detect_column_drift(file_columns).groupBy(*SNAPSHOT_TABLE_KEY).count()
    )
    num_changed = F.coalesce("count", F.lit(0))
    return (
        build_timeline(file_columns, _SERIES_KEY)
        .join(change_counts, SNAPSHOT_TABLE_KEY, "left")
        .select(
            *SNAPSHOT_TABLE_KEY,
            "previous_date",
            num_changed.alias("changed_columns"),
            (num_changed > 0).alias("drifted"),
        )
    )
