"""Tests for the number of input scans per job, and that saving scans does not change the output."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.ingestion.marks import UPLOADED
from staylake.ingestion.registry import Registry
from staylake.operators import histograms, shares
from staylake.plans import silver
from staylake.plans.refresh import refresh_pending
from staylake.schema import ROWS_PER_TASK, SNAPSHOT_KEY, SOURCE_COLUMNS
from staylake.silver.cleaning import (
    deduplicate_for_write,
    raw_histogram,
    parse_valid_rows,
)
from staylake.sources import bronze
from staylake.sources.scope import Scope
from staylake.streaming import jobs
from tests.builders import (
    SPRING,
    SUMMER,
    WINTER,
    cities,
    to_csv_text,
    make_calendar_record,
    raw,
)
from tests.compare import assert_same_frames, get_physical_plan, collect_sorted_rows

SHARE = 100
# Synthetic malformed and boundary-value records.
EDGE_CASE_CALENDAR_RECORDS = [
    make_calendar_record(1, 0, 10, city_slug=None),
    make_calendar_record(1, 0, 11, city_slug=None),
    make_calendar_record(1, 0, 12, city_slug=""),
    make_calendar_record(1, 0, 13, snapshot_date=None),
    make_calendar_record(1, 0, 14, row_id=None),
    *[make_calendar_record(2**63 - 1, 0, 15, row_id=0)] * 2,
    make_calendar_record(-(2**63), 0, 16),
    make_calendar_record(None, 0, 17),
    make_calendar_record("seven", 0, 18, snapshot_date=SUMMER),
    {},
]


@pytest.fixture(autouse=True)
def small_shares(monkeypatch) -> None:
    monkeypatch.setitem(ROWS_PER_TASK, "calendar", SHARE)


def _make_calendar_records(listing_ids: range, **overrides) -> list[dict]:
    return [
        make_calendar_record(listing_id, day, 80, **overrides)
        for listing_id in listing_ids
        for day in range(5)
    ]


class ScanCounter:
    """Wrap a DataFrame so that ``passes`` reports how many times ``rows`` has been scanned."""

    def __init__(self, rows: DataFrame):
        self._count = rows.count()
        self._read = rows_read = rows.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        self.rows = rows.coalesce(2).mapInArrow(count_rows, rows.schema)

    @property
    def passes(self) -> float:
        return self._read.value / self._count


def _arranged(
    raw_df: DataFrame, histogram_source_df: DataFrame | None = None
) -> DataFrame:
    histogram = raw_histogram(
        raw_df if histogram_source_df is None else histogram_source_df, "calendar"
    )
    return deduplicate_for_write(
        parse_valid_rows(raw_df, "calendar"), "calendar", histogram
    )


def _sort_and_deduplicate_with_spark(raw_df: DataFrame) -> DataFrame:
    return deduplicate_for_write(parse_valid_rows(raw_df, "calendar"), "calendar")


def test_micro_batch_is_scanned_once_for_counts_and_once_per_write(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(jobs, "for_each_batch", lambda rows, lake, stream, apply: apply)
    first_batch = ScanCounter(
        raw(spark, "calendar", *_make_calendar_records(range(100)))
    )
    late_records = [
        *_make_calendar_records(range(80, 120)),
        *_make_calendar_records(range(60), snapshot_date=SPRING),
    ]
    second_batch = ScanCounter(raw(spark, "calendar", *late_records))
    process_batch = jobs.silver_stream(lake, first_batch.rows, "calendar")
    process_batch(first_batch.rows, 0)
    process_batch(second_batch.rows, 1)
    process_batch(raw(spark, "calendar"), 2)

    assert (first_batch.passes, second_batch.passes) == (2, 3)
    metrics_df = silver.read_quality_metrics(lake)
    counts = collect_sorted_rows(
        metrics_df, "snapshot_date", "raw_row_count", "clean_row_count"
    )
    assert counts == [(WINTER, 700, 600), (SPRING, 300, 300)]
    files = Path(lake.silver("calendar").path).rglob("part-*")
    assert max(pq.read_metadata(path).num_rows for path in files) <= 2 * SHARE


@pytest.mark.parametrize(
    "nights",
    [
        [],
        EDGE_CASE_CALENDAR_RECORDS,
        [*_make_calendar_records(range(100)), *EDGE_CASE_CALENDAR_RECORDS] * 2,
    ],
)
def test_histogram_counts_all_rows_and_preserves_results(spark, monkeypatch, nights):
    monkeypatch.setattr(histograms, "_DRAWS_PER_TASK", SHARE // 5)
    raw_df = raw(spark, "calendar", *nights)
    assert_same_frames(_arranged(raw_df), _sort_and_deduplicate_with_spark(raw_df))
    by_snapshot = (
        raw_histogram(raw_df, "calendar").tallies(spark).groupBy(*SNAPSHOT_KEY)
    )
    counts_df = by_snapshot.agg(F.sum(histograms.ROW_COUNT_COLUMN).alias("count"))
    assert_same_frames(counts_df, raw_df.groupBy(*SNAPSHOT_KEY).count())


def test_rows_missing_from_histogram_are_preserved(spark):
    histogram_source_df = raw(
        spark, "calendar", *_make_calendar_records(range(50, 100))
    )
    raw_df = raw(
        spark,
        "calendar",
        *_make_calendar_records(range(150)),
        *EDGE_CASE_CALENDAR_RECORDS,
    )
    assert_same_frames(
        _arranged(raw_df, histogram_source_df), _sort_and_deduplicate_with_spark(raw_df)
    )


def test_histogram_partitioning_uses_one_shuffle_and_one_sort(spark):
    deduplicated_df = _arranged(
        raw(spark, "calendar", *_make_calendar_records(range(200)))
    )
    plan = get_physical_plan(deduplicated_df)
    assert "rangepartitioning" not in plan
    assert (plan.count(") Exchange"), plan.count(") Sort")) == (1, 1)
    partition_sizes = deduplicated_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= SHARE


def test_hot_key_detected_by_histogram_is_deduplicated_before_shuffle(spark):
    raw_df = raw(
        spark,
        "calendar",
        *[make_calendar_record(7, 0, 60)] * 5000,
        *_make_calendar_records(range(20)),
    )
    deduplicated_df = _arranged(raw_df)
    assert "partial_min_by" in get_physical_plan(deduplicated_df)
    hot_key_hashes = raw_histogram(raw_df, "calendar").crowd_hashes
    expected_hash_row = (
        deduplicated_df.filter("listing_id = 7")
        .select(F.xxhash64(*SNAPSHOT_KEY, "listing_id"))
        .first()
    )
    assert hot_key_hashes == list(expected_hash_row)
    assert_same_frames(deduplicated_df, _sort_and_deduplicate_with_spark(raw_df))


def test_falls_back_to_spark_range_partitioning_above_task_limit(spark, monkeypatch):
    monkeypatch.setattr(shares, "_MAX_NUMBERED_TASKS", 2)
    raw_df = raw(spark, "calendar", *_make_calendar_records(range(100)))
    deduplicated_df = _arranged(raw_df)
    assert "rangepartitioning" in get_physical_plan(deduplicated_df)
    assert_same_frames(deduplicated_df, _sort_and_deduplicate_with_spark(raw_df))


def test_bronze_records_are_scanned_twice_after_landing(lake, monkeypatch):
    csv_path = Path(
        lake.raw_folder, "city=aria", f"snapshot_date={WINTER}", "calendar.csv"
    )
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text(
        to_csv_text(
            SOURCE_COLUMNS["calendar"], [*_make_calendar_records(range(60)) * 2, {}]
        )
    )
    scan_counters = []
    original_land_files = bronze.land_files

    def land_files_spy(
        spark, files: bronze.CsvFiles, table: str, folder: str
    ) -> DataFrame:
        landed_df = original_land_files(spark, files, table, folder)
        if table != "calendar":
            return landed_df
        scan_counters.append(ScanCounter(landed_df))
        return scan_counters[0].rows

    monkeypatch.setattr(bronze, "land_files", land_files_spy)
    silver.load_silver_from_bronze(lake)
    assert [counter.passes for counter in scan_counters] == [2]
    assert collect_sorted_rows(
        silver.read_quality_metrics(lake), "raw_row_count", "clean_row_count"
    ) == [(601, 300)]


def test_load_counts_null_keys_and_duplicates_and_skips_empty_table(spark, lake):
    listings = [
        {"id": 1, "row_id": 1},
        {"id": 1, "row_id": 1},
        {},
        {"id": 2, "price": -1},
    ]
    tables = {
        "listings": raw(spark, "listings", *listings),
        "calendar": raw(spark, "calendar", {}, {}),
        "reviews": raw(spark, "reviews"),
    }
    silver.load_silver(lake, tables)
    counts = collect_sorted_rows(
        silver.read_quality_metrics(lake),
        "table_name",
        "raw_row_count",
        "clean_row_count",
    )
    assert counts == [("calendar", 2, 0), ("listings", 4, 1)]


def test_interrupted_load_and_restart_each_scan_table_twice(spark, lake, monkeypatch):
    monkeypatch.setitem(ROWS_PER_TASK, "listings", SHARE)
    listings = ScanCounter(
        raw(spark, "listings", *({"id": n % 300} for n in range(400)), {})
    )
    calendar = ScanCounter(raw(spark, "calendar", *_make_calendar_records(range(60))))
    Registry(lake).mark(Scope.snapshots(("aria", WINTER)), UPLOADED)
    silver.store_silver(lake, {"listings": listings.rows})
    assert listings.passes == 2

    refresh_pending(
        lake, cities(spark), {"listings": listings.rows, "calendar": calendar.rows}
    )
    assert (listings.passes, calendar.passes) == (4, 2)
    assert collect_sorted_rows(lake.silver("listings").read(), "row_id") == [
        (n,) for n in range(1, 301)
    ]
    assert lake.gold("fact_listings").read().count() == 300
