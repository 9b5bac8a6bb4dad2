"""Helpers for aggregating, ordering and comparing each city's snapshots."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import parse_iso_date
from staylake.operators.dedup import top_per_key
from staylake.operators.frames import union_all
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scope import MAX_MEMBERS, Scope

_CITY_KEY = ("city_slug",)


def dated(rows: DataFrame) -> DataFrame:
    """Parse the ``snapshot_date`` string column of gold rows as a date."""
    return rows.withColumn("snapshot_date", parse_iso_date("snapshot_date"))


def count_per_snapshot(
    rows: DataFrame, output_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the row count of each non-empty snapshot in ``output_col``.

    If given, ``weight_col`` holds the number of rows that each input row represents.
    """
    count = F.sum(weight_col) if weight_col else F.count("*")
    return rows.groupBy(*SNAPSHOT_KEY).agg(count.alias(output_col))


def totals_per_snapshot(metric_dfs: Iterable[DataFrame]) -> DataFrame:
    """Sum every metric column per snapshot across the DataFrames, filling missing values with 0."""
    df = union_all(metric_dfs)
    metric_cols = [name for name in df.columns if name not in SNAPSHOT_KEY]
    return (
        df.groupBy(*SNAPSHOT_KEY)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .fillna(0)
    )


def latest_snapshots(rows: DataFrame) -> Scope:
    """Return the scope of each city's latest snapshot, which lets scans prune older ones."""
    return Scope.of(
        rows.groupBy("city_slug").agg(F.max("snapshot_date").alias("snapshot_date"))
    )


def latest_first_order(date_col: str = "snapshot_date") -> list[Column]:
    """Return the sort order for deduplication: date descending, then city slug ascending."""
    return [F.desc(date_col), F.asc("city_slug")]


def latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the latest row per ``key`` across all cities and snapshots."""
    return top_per_key(rows, [key], latest_first_order(), 1)


def join_with_delivery_flag(
    rows: DataFrame, metrics: DataFrame, key: str, metric_col: str
) -> DataFrame:
    """Left-join ``metric_col`` on snapshot and ``key``, and add a ``delivered`` flag.

    The flag is true if ``metrics`` has any row for the snapshot. This distinguishes a key with no
    data from a snapshot whose source file is missing.
    """
    # The join and the subquery share one scan of the metrics' source table only if their plans
    # match. Hence the explicit null filters that Spark would infer, and the unused metric column.
    metrics = metrics.select(*SNAPSHOT_KEY, key, metric_col)
    for name in (*SNAPSHOT_KEY, key):
        metrics = metrics.filter(F.isnotnull(name))
    snapshots = metrics.groupBy(*SNAPSHOT_KEY).agg(F.max(metric_col).alias(metric_col))
    dates = F.collect_list(F.struct("snapshot_date", metric_col)).alias("days")
    dates_by_city = F.map_from_entries(F.collect_list(F.struct("city_slug", "days")))
    size_guard = F.when(
        F.sum(F.size("days")) > MAX_MEMBERS, F.raise_error("too many snapshots")
    )
    # A scalar subquery is sent to every task, whereas a join could shuffle by snapshot key alone.
    lookup = (
        snapshots.groupBy("city_slug")
        .agg(dates)
        .agg(size_guard.otherwise(dates_by_city))
        .scalar()
    )
    delivered_dates = F.try_element_at(lookup, F.col("city_slug"))["snapshot_date"]
    is_delivered = F.array_contains(delivered_dates, F.col("snapshot_date")).eqNullSafe(
        True
    )
    return rows.join(metrics, [*SNAPSHOT_KEY, key], "left").withColumn(
        "delivered", is_delivered
    )


def build_timeline(
    rows: DataFrame, series_cols: Sequence[str] = _CITY_KEY
) -> DataFrame:
    """Return each distinct snapshot with the ``previous_date`` and ``next_date`` in its series."""
    window = Window.partitionBy(*series_cols).orderBy("snapshot_date")
    adjacent_dates = {
        "previous_date": F.lag("snapshot_date").over(window),
        "next_date": F.lead("snapshot_date").over(window),
    }
    return (
        rows.select(*series_cols, "snapshot_date")
        .distinct()
        .withColumns(adjacent_dates)
    )


def join_previous_snapshot(
    rows: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    series_cols: Sequence[str] = _CITY_KEY,
) -> DataFrame:
    """Join each snapshot to the previous one in ``timeline`` (see :func:`build_timeline`).

    Returns one row per snapshot and key present in either of the two, with ``previous_date``, the
    current ``value_cols`` and their ``previous_<value>`` counterparts. Values are null where the
    key is absent. The first snapshot of a series produces no rows.
    """
    snapshot_cols = [*series_cols, "snapshot_date"]
    values, null = F.struct(*value_cols), F.lit(None)

    def build_comparison(
        date_col: str, previous_date_col: str, current: Column, previous: Column
    ) -> Column:
        dates = F.col(date_col).alias("snapshot_date"), F.col(previous_date_col).alias(
            "previous_date"
        )
        return F.struct(*dates, current.alias("now"), previous.alias("then"))

    # Each row appears in its own comparison and in the next one, so the input is read only once.
    comparisons = F.array(
        build_comparison("snapshot_date", "previous_date", values, null),
        build_comparison("next_date", "snapshot_date", null, values),
    )
    return (
        rows.join(timeline, snapshot_cols, "left")
        .select(*series_cols, *keys, F.inline(comparisons))
        .filter(F.col("snapshot_date").isNotNull() & F.col("previous_date").isNotNull())
        .groupBy(*snapshot_cols, *keys, "previous_date")
        .agg(
            *(F.max(f"now.{name}").alias(name) for name in value_cols),
            *(F.max(f"then.{name}").alias(f"previous_{name}") for name in value_cols),
        )
    )
