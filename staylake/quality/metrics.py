"""Compute row counts and null rates per snapshot and table, and evaluate alert rules on them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.numbers import rounded_ratio
from staylake.operators.frames import union_with_label
from staylake.operators.snapshots import count_per_snapshot
from staylake.schema import SNAPSHOT_KEY, SOURCE_COLUMNS, TABLES

SNAPSHOT_TABLE_KEY = [*SNAPSHOT_KEY, "table_name"]


def compute_row_counts(
    tables: Mapping[str, DataFrame], count_column: str, weight: str | None = None
) -> DataFrame:
    """Return the row count of each non-empty (table, snapshot) partition as ``count_column``."""
    counts = {
        table: count_per_snapshot(df, count_column, weight)
        for table, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def compute_drop_rates(
    raw_counts: DataFrame, clean_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the count and rate of raw rows dropped by cleaning, per snapshot and table."""
    return (
        raw_counts.join(
            compute_row_counts(clean_tables, "clean_row_count"),
            SNAPSHOT_TABLE_KEY,
            "left",
        )
        .fillna({"clean_row_count": 0})
        .withColumn("dropped_rows", F.col("raw_row_count") - F.col("clean_row_count"))
        .withColumn(
            "drop_rate",
            rounded_ratio("dropped_rows", "raw_row_count", 4, half_even=True),
        )
    )


def compute_row_count_changes(metrics: DataFrame) -> DataFrame:
    """Compare each table's row count with its previous non-empty snapshot for the same city.

    Takes the output of :func:`compute_drop_rates`. Every snapshot gets a row for all three tables,
    so a missing file appears as a drop to 0.
    """
    current_count = F.col("clean_rows")
    previous_count = F.col("previous.clean_rows")
    preceding_window = (
        Window.partitionBy("city_slug", "table_name")
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_snapshot = F.max(
        F.when(current_count > 0, F.struct("snapshot_date", "clean_rows"))
    ).over(preceding_window)
    return (
        metrics.groupBy(*SNAPSHOT_KEY)
        .pivot("table_name", TABLES)
        .sum("clean_row_count")
        .unpivot(SNAPSHOT_KEY, TABLES, "table_name", "clean_rows")
        .fillna({"clean_rows": 0})
        .withColumn("previous", previous_snapshot)
        .select(
            *SNAPSHOT_TABLE_KEY,
            current_count,
            F.col("previous.snapshot_date").alias("previous_date"),
            previous_count.alias("previous_rows"),
            ((current_count - previous_count) / previous_count).alias(
                "relative_change"
            ),
        )
    )


def compute_null_counts(clean_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` and a map of ``nulls`` by source column, per snapshot and table."""

    def count_nulls(table: str, df: DataFrame) -> DataFrame:
        map_entries = ", ".join(
            f"'{name}', count(*) - count({name})" for name in SOURCE_COLUMNS[table]
        )
        return df.groupBy(*SNAPSHOT_KEY).agg(
            F.count("*").alias("row_count"),
            F.expr(f"map({map_entries})").alias("nulls"),
        )

    counts = {table: count_nulls(table, df) for table, df in clean_tables.items()}
    return union_with_label(counts, "table_name")


def compute_null_rates(null_counts: DataFrame) -> DataFrame:
    """Return the null rate per snapshot, table and column, from :func:`compute_null_counts`."""
    exploded_df = null_counts.select(
        "*", F.explode("nulls").alias("column_name", "null_count")
    )
    null_rate = (F.col("null_count") / F.col("row_count")).alias("null_rate")
    return exploded_df.select(
        *SNAPSHOT_TABLE_KEY, "column_name", "row_count", "null_count", null_rate
    )


def find_threshold_breaches(
    raw_counts: DataFrame, null_counts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per rule and snapshot whose metric is outside the rule's bounds.

    A rule that references an unknown table, metric or column has no observed value and never fires.
    """
    raw_count = F.col("raw_row_count")
    clean_count = F.coalesce("row_count", F.lit(0))
    metric = F.col("metric")
    observed = F.col("observed")
    metric_value = (
        F.when(metric == "clean_row_count", clean_count.cast("double"))
        .when(metric == "drop_rate", (raw_count - clean_count) / raw_count)
        .when(
            metric == "null_rate",
            F.try_element_at("nulls", "column_name") / F.col("row_count"),
        )
    )
    below_min = observed < _nullable_bound("min_value")
    above_max = observed > _nullable_bound("max_value")
    return (
        raw_counts.join(null_counts, SNAPSHOT_TABLE_KEY, "left")
        .join(rules, "table_name")
        .withColumn("observed", metric_value)
        .filter(below_min | above_max)
        .select(
            "rule_id",
            *SNAPSHOT_TABLE_KEY,
            metric,
            "column_name",
            observed,
            F.when(below_min, "below").otherwise("above").alias("breach"),
            F.when(below_min, F.col("min_value"))
            .otherwise(F.col("max_value"))
            .alias("bound"),
        )
    )


def _nullable_bound(column_name: str) -> Column:
    """Convert a NaN bound to null (unbounded), since Spark orders NaN above every number."""
    return F.when(~F.isnan(column_name), F.col(column_name))
