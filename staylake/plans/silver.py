"""Load raw records into the silver layer and record its quality metrics."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import utc_now
from staylake.operators.frames import union_all
from staylake.operators.histograms import ROW_COUNT_COLUMN, Histogram
from staylake.operators.snapshots import dated
from staylake.plans.concurrency import run_concurrently
from staylake.quality.drift import detect_file_drift
from staylake.quality.metrics import (
    SNAPSHOT_TABLE_KEY,
    compute_drop_rates,
    compute_row_counts,
)
from staylake.schema import SNAPSHOT_KEY, TABLES
from staylake.silver.cleaning import (
    deduplicate_for_write,
    raw_histogram,
    rejected,
    parse_valid_rows,
)
from staylake.silver.rules import RULES
from staylake.sources import bronze
from staylake.sources.lake import Lake
from staylake.sources.literals import text_frame
from staylake.sources.scope import Scope
from staylake.sources.scratch import checkpointed, temporary_folder

METRICS = "quality_metrics"
FILE_COLUMNS = "file_columns"
SCHEMA_DRIFT = "schema_drift"
INGESTED_AT = "_ingested_at"

_SNAPSHOT_TABLE_KEY = ["table_name", *SNAPSHOT_KEY]
_LANDING_COLUMNS = ["row_id", *SNAPSHOT_KEY, "landed_at"]


@dataclass(frozen=True)
class FileRejection:
    """A group of bronze files that failed validation and share a snapshot, table and header."""

    header: bronze.Header
    reason: str

    def __str__(self) -> str:
        suffix = (
            f" and {self.header.files - 1} like it" if self.header.files > 1 else ""
        )
        return f"refused {self.header.first_url}{suffix}: {self.reason}"


class RejectedFilesError(ValueError):
    """Raised when files fail validation. The partitions in ``loaded`` were still written."""

    def __init__(self, rejections: Sequence[FileRejection], loaded: Scope):
        super().__init__("\n".join(map(str, rejections)))
        self.refusals = rejections
        self.loaded = loaded


def load_silver(lake: Lake, raw_tables: Mapping[str, DataFrame]) -> Scope:
    """Clean and write raw tables, keyed by name, and record their quality metrics and schemas.

    A snapshot with rows in any of the tables is overwritten in all of them, so no stale rows
    remain from an earlier load. Returns the non-empty (table, snapshot) partitions.
    """
    loaded = _replace_snapshots(lake, raw_tables, Scope.snapshots())
    columns = [
        (table, *snapshot, name, str(position), data_type)
        for table, df in raw_tables.items()
        for position, (name, data_type) in enumerate(
            df.drop(*_LANDING_COLUMNS).dtypes, start=1
        )
        for snapshot in loaded.below(table)
    ]
    _record_columns(
        lake, columns, _expand_scope_to_tables(loaded.project(SNAPSHOT_KEY), raw_tables)
    )
    return loaded


def load_silver_from_bronze(lake: Lake, snapshots: Scope | None = None) -> Scope:
    """Like :func:`load_silver`, but read the bronze CSV files of ``snapshots`` (default: all).

    Every snapshot that has a file is overwritten in all three tables. One with an invalid file is
    skipped entirely, and :class:`RejectedFilesError` is raised after the others are written.
    """
    spark = lake.spark
    find_files = partial(bronze.find_files, spark, lake.raw_folder, snapshots=snapshots)
    files_by_table = dict(
        zip(
            TABLES,
            run_concurrently(spark, [partial(find_files, table) for table in TABLES]),
        )
    )
    rejections = [
        FileRejection(header, reason)
        for table, files in files_by_table.items()
        for header in files.headers
        if (reason := _get_rejection_reason(header, table))
    ]
    rejected_snapshots = {rejection.header.snapshot for rejection in rejections}
    accepted_files = {
        table: files.without(rejected_snapshots)
        for table, files in files_by_table.items()
    }
    delivered = reduce(
        operator.or_, (files.snapshots for files in accepted_files.values())
    )
    columns = [
        (table, *column)
        for table, files in accepted_files.items()
        for column in files.columns()
    ]
    schema_task = partial(
        _record_columns, lake, columns, _expand_scope_to_tables(delivered, TABLES)
    )
    loaded, _ = run_concurrently(
        spark, [partial(_load_files, lake, accepted_files, delivered), schema_task]
    )
    if rejections:
        raise RejectedFilesError(rejections, loaded)
    return loaded


def reload_changed(lake: Lake, raw_tables: Mapping[str, DataFrame]) -> Scope:
    """Reload only the (table, snapshot) partitions with new records since their last load.

    Raw tables are append-only, so comparing row counts with the stored metrics detects changes.
    """
    stored_metrics = lake.monitoring(METRICS).read_for_update()
    raw_counts = compute_row_counts(raw_tables, "raw_row_count")
    changed_counts = checkpointed(
        raw_counts.join(
            stored_metrics, [*SNAPSHOT_TABLE_KEY, "raw_row_count"], "left_anti"
        )
    )
    changed = Scope.of(changed_counts, _SNAPSHOT_TABLE_KEY)
    if changed:
        changed_tables = {
            table: changed.below(table).select(df) for table, df in raw_tables.items()
        }
        _store_tables(lake, changed_tables, changed, histograms={})
        store_metrics(
            lake, changed_counts, {table: changed.below(table) for table in raw_tables}
        )
    return changed


def quarantine_rejected(lake: Lake, raw_tables: Mapping[str, DataFrame]) -> None:
    """Quarantine rows that cleaning drops from the three raw tables, overwriting by snapshot."""
    lake.quarantine().replace(
        rejected(raw_tables), Scope.of(compute_row_counts(raw_tables, "rows"))
    )


def store_silver(lake: Lake, raw_tables: Mapping[str, DataFrame]) -> None:
    """Like :func:`load_silver`, but without recording quality metrics or schemas."""
    histograms = _compute_histograms(lake, raw_tables)
    snapshots = Scope.of(
        union_all(histogram.tallies(lake.spark) for histogram in histograms.values())
    )
    _store_tables(
        lake, raw_tables, _expand_scope_to_tables(snapshots, raw_tables), histograms
    )


def store_metrics(
    lake: Lake, raw_counts: DataFrame, loaded: Mapping[str, Scope]
) -> None:
    """Write drop rates against ``raw_counts`` for each silver table's ``loaded`` snapshots."""
    silver_tables = {
        table: lake.silver(table).read(scope) for table, scope in loaded.items()
    }
    metrics_scope = reduce(
        operator.or_,
        (scope.within("table_name", table) for table, scope in loaded.items()),
    )
    metrics = compute_drop_rates(raw_counts, silver_tables).withColumn(
        "measured_at", utc_now()
    )
    lake.monitoring(METRICS).replace(metrics, metrics_scope)


def read_quality_metrics(lake: Lake) -> DataFrame:
    """Return the raw, clean and dropped row counts per snapshot and silver table."""
    return lake.monitoring(METRICS).read().drop("measured_at")


def _replace_snapshots(
    lake: Lake, raw_tables: Mapping[str, DataFrame], delivered: Scope
) -> Scope:
    """Overwrite the snapshots that have rows, plus any empty ones in ``delivered``."""
    histograms = _compute_histograms(lake, raw_tables)
    histogram_counts = {
        table: histogram.tallies(lake.spark) for table, histogram in histograms.items()
    }
    raw_counts = checkpointed(
        compute_row_counts(histogram_counts, "raw_row_count", weight=ROW_COUNT_COLUMN)
    )
    non_empty_partitions = Scope.of(raw_counts, _SNAPSHOT_TABLE_KEY)
    snapshots = non_empty_partitions.project(SNAPSHOT_KEY) | delivered
    _store_tables(
        lake, raw_tables, _expand_scope_to_tables(snapshots, raw_tables), histograms
    )
    store_metrics(lake, raw_counts, dict.fromkeys(raw_tables, snapshots))
    return non_empty_partitions


def _compute_histograms(
    lake: Lake, raw_tables: Mapping[str, DataFrame]
) -> dict[str, Histogram]:
    """Scan each table once to determine its snapshots, row counts and layout."""
    tasks = [partial(raw_histogram, df, table) for table, df in raw_tables.items()]
    return dict(zip(raw_tables, run_concurrently(lake.spark, tasks)))


def _expand_scope_to_tables(snapshots: Scope, tables: Iterable[str]) -> Scope:
    return reduce(
        operator.or_, (snapshots.within("table_name", table) for table in tables)
    )


def _store_tables(
    lake: Lake,
    raw_tables: Mapping[str, DataFrame],
    replaced: Scope,
    histograms: Mapping[str, Histogram],
) -> None:
    def write_table(table: str) -> None:
        valid_df = parse_valid_rows(raw_tables[table], table)
        deduplicated_df = deduplicate_for_write(valid_df, table, histograms.get(table))
        output_df = deduplicated_df.withColumn(INGESTED_AT, utc_now())
        lake.silver(table).replace(output_df, replaced.below(table), arranged=True)

    run_concurrently(lake.spark, [partial(write_table, table) for table in raw_tables])


def _get_rejection_reason(header: bronze.Header, table: str) -> str | None:
    _, snapshot_date = header.snapshot
    if not _is_iso_date(snapshot_date):
        return f"{snapshot_date!r} is not a date"
    missing_columns = [
        name for name in RULES[table].columns if name not in header.names
    ]
    return (
        f"lacks the columns {', '.join(missing_columns)}" if missing_columns else None
    )


def _is_iso_date(text: str) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def _load_files(
    lake: Lake, files: Mapping[str, bronze.CsvFiles], delivered: Scope
) -> Scope:
    with temporary_folder(lake.spark, "landed") as folder:
        landing_tasks = [
            partial(
                bronze.land_files, lake.spark, table_files, table, f"{folder}/{table}"
            )
            for table, table_files in files.items()
        ]
        return _replace_snapshots(
            lake,
            dict(zip(files, run_concurrently(lake.spark, landing_tasks))),
            delivered,
        )


def _record_columns(
    lake: Lake, columns: Iterable[Sequence[str]], replaced: Scope
) -> None:
    """Record the columns of the ``replaced`` partitions, and rebuild the schema drift table."""
    field_names = [*_SNAPSHOT_TABLE_KEY, "column_name", "column_no", "data_type"]
    columns_df = dated(text_frame(lake.spark, field_names, columns))
    columns_table = lake.monitoring(FILE_COLUMNS)
    columns_table.replace(
        columns_df.withColumn("column_no", F.col("column_no").cast("int")), replaced
    )
    lake.monitoring(SCHEMA_DRIFT).overwrite(detect_file_drift(columns_table.read()))
