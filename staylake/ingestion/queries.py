"""Reports on the publisher's files, the registry and the object store of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import format_iso_date
from staylake.ingestion import discovery, inventory, marks
from staylake.ingestion.file_checks import validate_file_parts
from staylake.schema import SNAPSHOT_KEY, SOURCE_COLUMNS
from staylake.sources.landing import Landing
from staylake.sources.pieces import is_file_of, read_piece_records


def discover_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot dates published on the download pages for each configured city."""
    landing = Landing(spark, folder)
    return discovery.extract_published_snapshots(
        landing.table("index_pages"), landing.table("cities")
    )


def pending_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three download URLs for each published snapshot that isn't in the lake yet."""
    landing = Landing(spark, folder)
    status = F.col("registry_status")
    registered = marks.replay_events(landing.table("registry_events")).select(
        "city_slug",
        format_iso_date("snapshot_date").alias("snapshot_date"),
        F.col("status").alias("registry_status"),
    )
    published = discover_snapshots(spark, folder).join(registered, SNAPSHOT_KEY, "left")
    pending = published.filter(status.isNull() | ~status.isin(marks.LOADED_STATUSES))
    urls = discovery.build_file_urls(pending, landing.table("cities"))
    return urls.select(*SNAPSHOT_KEY, "file_name", "url", status)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many snapshots and days each city's loaded data lags behind the publisher."""
    landing = Landing(spark, folder)
    state = marks.replay_events(landing.table("registry_events"))
    return discovery.compute_backlog(
        discover_snapshots(spark, folder), state, landing.table("cities")
    )


def read_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the readable review file parts as string columns."""
    file_parts = (
        Landing(spark, folder).table("source_files").filter(is_file_of("reviews"))
    )
    return read_piece_records(file_parts.drop("url"), SOURCE_COLUMNS["reviews"]).drop(
        "extra_columns"
    )


def source_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each source file part is readable, with required columns and no ragged records."""
    return validate_file_parts(Landing(spark, folder).table("source_files"))


def registry_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each event advanced, repeated, skipped or reverted a stage, or was ignored."""
    return marks.status_transitions(Landing(spark, folder).table("registry_events"))


def registry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the snapshots in each status, per city and overall."""
    return marks.status_counts(
        marks.replay_events(Landing(spark, folder).table("registry_events"))
    )


def lake_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count files and bytes in the object store per layer, table and snapshot."""
    return inventory.folder_totals(_read_classified_objects(spark, folder))


def missing_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables that are registered as loaded but have no files."""
    state = marks.replay_events(Landing(spark, folder).table("registry_events"))
    return inventory.find_missing_tables(state, _read_classified_objects(spark, folder))


def stale_rerun_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files from earlier writes that would duplicate rows when a snapshot's folder is read."""
    return inventory.find_stale_files(_read_classified_objects(spark, folder))


def _read_classified_objects(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.classify_objects(Landing(spark, folder).table("lake_objects"))
