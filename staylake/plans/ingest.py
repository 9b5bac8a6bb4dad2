"""Ingest source files from the publisher into the bronze layer.

Source files arrive as ``pieces``: rows of ``file_id``, ``url`` and gzip ``content``. Each job
updates a snapshot's status only after writing its data, so the next run retries interrupted work.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.ingestion.discovery import (
    DEFAULT_BASE_URL,
    build_file_urls,
    extract_published_snapshots,
)
from staylake.ingestion.marks import LOADED_STATUSES, DOWNLOADED, UPLOADED
from staylake.ingestion.registry import Registry
from staylake.operators.joins import broadcast_if_few
from staylake.schema import NEWER_COLUMNS, SNAPSHOT_KEY, SOURCE_COLUMNS
from staylake.sources import bronze
from staylake.sources.lake import Lake
from staylake.sources.pieces import is_file_of, read_piece_chunks, read_piece_records
from staylake.sources.scope import Scope
from staylake.sources.scratch import checkpointed

_PIECE_KEY = [*SNAPSHOT_KEY, "table_name", "file_id"]


def ingest(
    lake: Lake,
    cities: DataFrame,
    pieces: DataFrame,
    *,
    pages: DataFrame | None = None,
    dates: Sequence[date | str] = (),
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Download the snapshots that aren't in the lake yet, and mark them as downloaded.

    The candidates are ``dates`` for every city if given, else the snapshots listed in ``pages``.
    Returns one row per candidate with its ``outcome``, piece counts and resulting status.
    """
    if dates:
        snapshot_date = F.explode(F.lit([str(day) for day in dates])).alias(
            "snapshot_date"
        )
        candidates = cities.select("city_slug", snapshot_date).distinct()
    elif pages is not None:
        candidates = checkpointed(
            extract_published_snapshots(pages, cities).select(*SNAPSHOT_KEY)
        )
    else:
        raise ValueError("give either the download pages or a list of dates")

    registry = Registry(lake)
    loaded = registry.state().filter(F.col("status").isin(LOADED_STATUSES))
    download_stats = download_snapshots(
        lake,
        candidates.join(loaded, SNAPSHOT_KEY, "left_anti"),
        cities,
        pieces,
        base_url,
    )
    registry.mark(_snapshots_with_readable_pieces(download_stats), DOWNLOADED)

    outcome = (
        F.when(F.col("status").isin(LOADED_STATUSES), "skipped")
        .when(F.col("good_pieces") > 0, "downloaded")
        .otherwise("failed")
    )
    count_columns = ["good_pieces", "bad_pieces", "csv_bytes"]
    return (
        candidates.join(download_stats, SNAPSHOT_KEY, "left")
        .join(registry.publish(), SNAPSHOT_KEY, "left")
        .select(*SNAPSHOT_KEY, outcome.alias("outcome"), *count_columns, "status")
        .fillna(0, count_columns)
    )


def download_snapshots(
    lake: Lake,
    snapshots: DataFrame,
    cities: DataFrame,
    pieces: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Decompress the snapshots' files into the downloads table and return per-snapshot counts.

    A snapshot's previous download is overwritten, unless none of its new pieces is readable.
    """
    urls = checkpointed(build_file_urls(snapshots, cities, base_url))
    matched_pieces = pieces.join(broadcast_if_few(urls, urls.count()), "url")
    chunks = checkpointed(
        read_piece_chunks(matched_pieces.select(*_PIECE_KEY, "content"))
    )
    piece_stats = chunks.groupBy(*_PIECE_KEY).agg(
        F.count_if("is_last").alias("copies"),
        F.every(F.isnotnull("csv")).alias("is_good"),
        F.sum(F.length("csv")).alias("csv_bytes"),
    )
    piece_stats = checkpointed(piece_stats)
    is_readable = F.col("is_good")
    download_stats = piece_stats.groupBy(*SNAPSHOT_KEY).agg(
        F.sum(F.when(is_readable, F.col("copies"))).alias("good_pieces"),
        F.sum(F.when(~is_readable, F.col("copies"))).alias("bad_pieces"),
        F.sum(F.when(is_readable, F.col("csv_bytes"))).alias("csv_bytes"),
    )
    corrupt_pieces = piece_stats.filter(~is_readable)
    valid_chunks = chunks.join(
        broadcast_if_few(corrupt_pieces, corrupt_pieces.count()),
        _PIECE_KEY,
        "left_anti",
    )
    output_df = valid_chunks.withColumn("csv_bytes", F.length("csv"))
    lake.downloads().replace(output_df, _snapshots_with_readable_pieces(download_stats))
    return download_stats.fillna(0)


def find_pending_uploads(lake: Lake, cities: DataFrame) -> Scope:
    """Return the configured cities' snapshots that are downloaded but not yet in bronze."""
    downloaded = Registry(lake).state().filter(F.col("status") == DOWNLOADED)
    return Scope.of(downloaded.join(cities, "city_slug", "left_semi"))


def upload(lake: Lake, cities: DataFrame) -> DataFrame:
    """Copy the pending snapshots' CSV text into the bronze layer, and mark them as uploaded.

    Returns one row per pending snapshot with its upload statistics and resulting status. A
    snapshot with no downloaded data stays pending.
    """
    registry = Registry(lake)
    pending = find_pending_uploads(lake, cities)
    chunks = pending.select(lake.downloads().read())
    upload_stats = checkpointed(
        chunks.groupBy(*SNAPSHOT_KEY).agg(
            F.count_if(F.col("chunk_no") == 0).alias("pieces"),
            F.sum("csv_bytes").alias("csv_bytes"),
            F.array_join(F.sort_array(F.collect_set("table_name")), ",").alias(
                "table_names"
            ),
        )
    )
    snapshots_with_data = Scope.of(upload_stats)
    if snapshots_with_data:
        bronze.write_chunks(chunks, lake.raw_folder, snapshots_with_data)
    registry.mark(snapshots_with_data, UPLOADED)
    return (
        pending.select(registry.publish())
        .join(upload_stats, SNAPSHOT_KEY, "left")
        .select(*SNAPSHOT_KEY, "pieces", "csv_bytes", "table_names", "status")
        .fillna({"pieces": 0, "csv_bytes": 0, "table_names": ""})
    )


def land_pieces(lake: Lake, pieces: DataFrame, table: str) -> None:
    """Append the records of a table's pieces to its landing table, skipping pieces already loaded.

    Each piece is written to a single Parquet file, so an interrupted run leaves no partial piece.
    """
    landing_table = lake.landed(table)
    new_pieces = pieces.filter(is_file_of(table))
    if landing_table.exists():
        new_pieces = new_pieces.join(
            landing_table.read().select("file_id").distinct(), "file_id", "left_anti"
        )
    landing_table.append(
        read_piece_records(
            new_pieces, [*SOURCE_COLUMNS[table], *NEWER_COLUMNS.get(table, [])]
        )
    )


def _snapshots_with_readable_pieces(download_stats: DataFrame) -> Scope:
    return Scope.of(download_stats.filter(F.col("good_pieces") > 0))
