"""Data quality reports computed directly from a landing folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from staylake.gold.queries import dim_property
from staylake.history.properties import TRACKED_COLUMNS
from staylake.operators.frames import move_columns_first, union_with_label
from staylake.operators.snapshots import dated
from staylake.quality import gold_audits, metrics, raw_audits, silver_audits
from staylake.quality.drift import detect_column_drift
from staylake.silver.cleaning import clean_tables
from staylake.sources.landing import Landing


def quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows cleaning would keep and drop per snapshot and table, without writing them."""
    raw_tables = Landing(spark, folder).raw_tables()
    return metrics.compute_drop_rates(
        metrics.compute_row_counts(raw_tables, "raw_row_count"),
        clean_tables(raw_tables),
    )


def row_count_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare silver row counts with the previous snapshot to detect truncated files."""
    return metrics.compute_row_count_changes(quality_metrics(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report columns added, removed or retyped since a city's previous file of the same table."""
    return detect_column_drift(Landing(spark, folder).table("file_columns"))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the null count, value lengths and approximate distinct count of each raw column."""
    return _audit_tables(raw_audits.column_profile, Landing(spark, folder).raw_tables())


def cast_failure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw values that lenient parsing converts to null, and report the most frequent one."""
    failures_df = _audit_tables(
        raw_audits.parse_failures, Landing(spark, folder).raw_tables()
    )
    return move_columns_first(failures_df, metrics.SNAPSHOT_TABLE_KEY)


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys within a file and whether their rows are identical or conflicting."""
    return _audit_tables(raw_audits.key_conflicts, Landing(spark, folder).raw_tables())


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report calendar and review rows with no matching listing in their snapshot, and the cause."""
    raw_tables = Landing(spark, folder).raw_tables()
    raw_listings = raw_tables.pop("listings")
    return silver_audits.find_orphans(raw_listings, clean_tables(raw_tables))


def listing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each listing's review count and availability against reviews and calendar."""
    return silver_audits.reconcile_listing_counts(
        **clean_tables(Landing(spark, folder).raw_tables())
    )


def wide_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that a consumer using 32-bit ids would drop or fail to join."""
    silver_tables = clean_tables(Landing(spark, folder).raw_tables())
    return move_columns_first(
        _audit_tables(silver_audits.wide_ids, silver_tables), metrics.SNAPSHOT_TABLE_KEY
    )


def value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift of each tracked property attribute since the previous snapshot."""
    return gold_audits.compute_distribution_drift(
        dated(dim_property(spark, folder)), TRACKED_COLUMNS
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find gold prices that are invalid or differ from their snapshot's median by more than 10x."""
    return gold_audits.find_price_outliers(dated(dim_property(spark, folder)))


def _audit_tables(
    audit_fn: Callable[[DataFrame, str], DataFrame], tables: Mapping[str, DataFrame]
) -> DataFrame:
    results_by_table = {table: audit_fn(df, table) for table, df in tables.items()}
    return union_with_label(results_by_table, "table_name")
