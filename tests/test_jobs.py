"""Tests for jobs that write to the lake: idempotency, failure recovery and partition isolation."""

from __future__ import annotations

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from staylake.gold import star
from staylake.history.properties import build_property_versions
from staylake.ingestion.marks import COMPLETE, DOWNLOADED, PROCESSED, UPLOADED
from staylake.ingestion.registry import Registry
from staylake.plans import history, ingest, monitoring, queries, refresh
from staylake.plans.silver import (
    SCHEMA_DRIFT,
    load_silver,
    reload_changed,
    read_quality_metrics,
)
from staylake.schema import INPUT_SCHEMAS
from staylake.sources.lake import Lake
from staylake.sources.scope import Scope
from staylake.sources.scratch import checkpointed
from tests.builders import (
    AUTUMN,
    CITIES,
    NOON,
    SPRING,
    SUMMER,
    WINTER,
    cities,
    list_data_files,
    build_file_url,
    frame,
    mark,
    make_calendar_record,
    piece,
    raw,
    silver,
    write_landing,
)
from tests.compare import assert_same_frames, collect_sorted_rows


def _make_aria_scope(*days) -> Scope:
    return Scope.snapshots(*(("aria", day) for day in days))


def _get_snapshot_statuses(lake: Lake) -> list[str]:
    return [
        status
        for _, status in collect_sorted_rows(
            Registry(lake).state(), "snapshot_date", "status"
        )
    ]


def _inject_failure_at(target: str):
    return patch(f"staylake.{target}", side_effect=InterruptedError)


def _pieces(spark, *rows):
    return frame(spark, INPUT_SCHEMAS["source_files"], rows)


def test_redownload_overwrites_files_and_interrupted_upload_stays_pending(spark, lake):
    def run_ingest(*rows) -> list[tuple]:
        report = ingest.ingest(
            lake, cities(spark), _pieces(spark, *rows), dates=[WINTER]
        )
        return collect_sorted_rows(report.drop("snapshot_date"))

    reviews = piece(1, build_file_url("aria", WINTER, "reviews"), "id\n1\n")
    calendar = piece(2, build_file_url("aria", WINTER, "calendar"), "date\n")
    assert run_ingest(
        reviews, calendar, (3, build_file_url("brill", WINTER, "reviews"), None)
    ) == [
        ("aria", "downloaded", 2, 0, 10, DOWNLOADED),
        ("brill", "failed", 0, 1, 0, None),
    ]
    run_ingest(reviews)

    with _inject_failure_at("sources.bronze.write_chunks"), pytest.raises(
        InterruptedError
    ):
        ingest.upload(lake, cities(spark))
    assert _get_snapshot_statuses(lake) == [DOWNLOADED]

    uploaded = collect_sorted_rows(ingest.upload(lake, cities(spark)))
    assert uploaded == [("aria", str(WINTER), 1, 5, "reviews", UPLOADED)]
    raw_files = list_data_files(lake.raw_folder)
    assert run_ingest(reviews)[0] == ("aria", "skipped", 0, 0, 0, UPLOADED)
    assert ingest.upload(lake, cities(spark)).isEmpty()
    assert list_data_files(lake.raw_folder) == raw_files


def test_published_snapshots_are_ingested_uploaded_and_landed(spark, tmp_path):
    days = [WINTER, SPRING, SUMMER, "2025-02-30"]
    urls = [build_file_url("aria", day, "listings") for day in days]
    large_part = piece(4, urls[1], "id\n" + "1234567\n" * 600_000)
    landing_dir = write_landing(
        tmp_path,
        cities=CITIES,
        index_pages=[{"page_id": 1, "fetched_at": NOON, "html": " ".join(urls)}],
        registry_events=[mark(1, UPLOADED, 0), mark(2, DOWNLOADED, 0, SPRING)],
        source_files=[
            piece(1, urls[0], "id\n1\n"),
            piece(2, urls[1], "id\n2"),
            piece(3, urls[1], ""),
            {**large_part, "content": large_part["content"][:-1]},
        ],
    )
    assert collect_sorted_rows(
        queries.ingest_new_snapshots(spark, landing_dir).drop("city_slug")
    ) == [
        (str(WINTER), "skipped", 0, 0, 0, UPLOADED),
        ("2025-02-30", "failed", 0, 0, 0, None),
        (str(SPRING), "downloaded", 2, 1, 4, DOWNLOADED),
        (str(SUMMER), "failed", 0, 0, 0, None),
    ]
    uploaded = collect_sorted_rows(queries.upload_to_bronze(spark, landing_dir))
    assert uploaded == [("aria", SPRING, 2, 4, "listings", UPLOADED)]
    landed = queries.land_listing_files(spark, landing_dir)
    assert collect_sorted_rows(landed, "file_id", "id") == [(1, "1"), (2, "2")]


def test_partition_pruning_applies_to_over_500_snapshots(spark, lake):
    days = [WINTER + timedelta(offset) for offset in range(510)]
    reviews = [{"id": 1, "listing_id": 2, "snapshot_date": day} for day in days]
    assert len(load_silver(lake, {"reviews": raw(spark, "reviews", *reviews)})) == len(
        days
    )
    assert collect_sorted_rows(read_quality_metrics(lake), "clean_row_count") == [
        (1,)
    ] * len(days)
    assert (
        len(lake.silver("reviews").read(_make_aria_scope(*days[:501])).inputFiles())
        == 501
    )


def test_landing_is_idempotent_and_preserves_unknown_columns(spark, lake):
    url = build_file_url("aria", WINTER, "listings")
    first_part = piece(1, url, "id,name\n7,Loft\n7,Loft\n")
    second_part = piece(2, url, "view,id\nsea,8\n")
    ingest.land_pieces(lake, _pieces(spark, first_part), "listings")
    ingest.land_pieces(lake, _pieces(spark, first_part, second_part), "listings")
    landed = lake.landed("listings").read()
    assert collect_sorted_rows(
        landed, "file_id", "id", "name", "extra_columns.view"
    ) == [
        (1, "7", "Loft", None),
        (1, "7", "Loft", None),
        (2, "8", None, "sea"),
    ]


def test_refresh_resumes_each_snapshot_from_last_completed_stage(spark, lake):
    listings = [{"id": 1, "snapshot_date": day} for day in (WINTER, AUTUMN)]
    tables = {
        "listings": raw(spark, "listings", *listings),
        "calendar": raw(
            spark,
            "calendar",
            make_calendar_record(1, 0, 80),
            make_calendar_record(1, 0, 90, snapshot_date=SPRING),
        ),
    }
    Registry(lake).mark(_make_aria_scope(WINTER, SPRING, SUMMER), UPLOADED)
    Registry(lake).mark(_make_aria_scope(AUTUMN), DOWNLOADED)

    with _inject_failure_at("plans.refresh.build_gold"), pytest.raises(
        InterruptedError
    ):
        refresh.refresh_pending(lake, cities(spark), tables)
    assert _get_snapshot_statuses(lake) == [PROCESSED, PROCESSED, UPLOADED, DOWNLOADED]

    silver_files = list_data_files(f"{lake.root}/silver")
    progress = refresh.refresh_pending(Lake(spark, lake.root), cities(spark), tables)
    assert (progress.cleaned, progress.completed) == (
        _make_aria_scope(),
        _make_aria_scope(WINTER),
    )
    assert collect_sorted_rows(lake.gold("fact_listings").read(), "price") == [(80.0,)]

    for table_name in (monitoring.NULL_RATES, SCHEMA_DRIFT):
        assert Scope.of(lake.monitoring(table_name).read()) == _make_aria_scope(
            WINTER, SPRING
        )

    gold_files = list_data_files(f"{lake.root}/gold")
    refresh.refresh_pending(lake, cities(spark), tables)
    assert _get_snapshot_statuses(lake) == [COMPLETE, PROCESSED, UPLOADED, DOWNLOADED]
    assert list_data_files(f"{lake.root}/silver") == silver_files
    assert list_data_files(f"{lake.root}/gold") == gold_files


def test_stage_failure_stops_downstream_stages(spark, lake):
    with _inject_failure_at("plans.silver.store_metrics"), pytest.raises(
        InterruptedError
    ):
        refresh.refresh_all(
            lake, cities(spark), {"listings": raw(spark, "listings", {"id": 1})}
        )
    assert lake.silver("listings").exists()
    assert not lake.gold("fact_listings").exists()


def test_late_records_rewrite_only_affected_partition(spark, lake):
    late = {"snapshot_date": SPRING, "landed_at": NOON + timedelta(days=9)}
    on_time = [
        make_calendar_record(1, 0, 80),
        make_calendar_record(1, 0, 80, snapshot_date=SPRING),
    ]
    calendar = raw(
        spark,
        "calendar",
        *on_time,
        make_calendar_record(1, 0, 5, **late),
        make_calendar_record(1, 1, 90, **late),
    )
    load_silver(lake, {"calendar": calendar.filter(F.col("row_id") <= len(on_time))})
    files_before = list_data_files(lake.silver("calendar").path)

    assert list(reload_changed(lake, {"calendar": calendar})) == [
        ("calendar", "aria", str(SPRING))
    ]
    assert not reload_changed(lake, {"calendar": calendar})
    unchanged_files = files_before & list_data_files(lake.silver("calendar").path)
    assert unchanged_files == {path for path in files_before if str(WINTER) in path}
    assert collect_sorted_rows(
        read_quality_metrics(lake), "raw_row_count", "clean_row_count"
    ) == [(1, 1), (3, 2)]


def test_history_merges_newer_snapshots_and_repairs_only_for_late_ones(spark, lake):
    lake.silver("reviews").overwrite(silver(spark, "reviews"))
    with patch.object(
        history, "repair_history", wraps=history.repair_history
    ) as repair_spy:
        for day, bedrooms in [(WINTER, 1), (SUMMER, 1), (SPRING, 2)]:
            record = {"id": 1, "snapshot_date": day, "bedrooms": bedrooms}
            grain = star.build_listing_grain(silver(spark, "listings", record))
            lake.gold("dim_property").replace(
                star.build_property_dimension(grain), _make_aria_scope(day)
            )
            history.update_histories(
                lake, None if day == WINTER else _make_aria_scope(day)
            )
            assert repair_spy.called == (day == SPRING)
    versions = lake.versions(history.PROPERTY_HISTORY).read()
    assert collect_sorted_rows(versions, "valid_from", "bedrooms") == [
        (WINTER, 1),
        (SPRING, 2),
        (SUMMER, 1),
    ]


def test_merge_rewrites_only_changed_open_versions_independently_per_city(spark, lake):
    history_table = lake.versions(history.PROPERTY_HISTORY)

    def merge_and_get_changed_partitions(city: str, day, **listing) -> set[str]:
        files_before = list_data_files(history_table.path)
        record = {"city_slug": city, "snapshot_date": day, **listing}
        properties = star.build_property_dimension(
            star.build_listing_grain(silver(spark, "listings", record))
        )
        lake.gold("dim_property").append(properties)
        history.update_property_history(lake, Scope.snapshots((city, day)))
        return {
            path.rpartition("/")[0]
            for path in files_before ^ list_data_files(history_table.path)
        }

    merge_and_get_changed_partitions("brill", AUTUMN + timedelta(3), id=2)
    open_partition = "closed_on=open/city_slug=aria"
    with _inject_failure_at("plans.history.repair_history"):
        assert merge_and_get_changed_partitions("aria", WINTER, id=1, bedrooms=1) == {
            open_partition
        }
        for day, bedrooms in [(SPRING, 2), (SUMMER, 3)]:
            closed_partition = f"closed_on={day}/city_slug=aria"
            assert merge_and_get_changed_partitions(
                "aria", day, id=1, bedrooms=bedrooms
            ) == {open_partition, closed_partition}
        assert (
            merge_and_get_changed_partitions("aria", AUTUMN, id=1, bedrooms=3) == set()
        )
    assert collect_sorted_rows(
        history_table.read(), "listing_id", "bedrooms", "valid_to"
    ) == [
        (1, 1, SPRING),
        (1, 2, SUMMER),
        (1, 3, None),
        (2, None, None),
    ]


def test_separate_merges_preserve_versions_closed_on_same_date(spark, lake):
    batches = [[{"id": 1}, {"id": 2}]]
    batches += [
        [{"id": listing_id, "snapshot_date": SPRING, "bedrooms": 2}]
        for listing_id in (1, 2)
    ]
    for records in batches:
        grain = star.build_listing_grain(silver(spark, "listings", *records))
        history.merge_history(lake, star.build_property_dimension(grain))
    versions = collect_sorted_rows(
        lake.versions(history.PROPERTY_HISTORY).read(), "listing_id", "valid_to"
    )
    assert versions == [(1, None), (1, SPRING), (2, None), (2, SPRING)]


def test_repair_splits_moves_and_removes_versions(spark, lake):
    def build_properties(*observations):
        records = [
            dict(zip(["id", "snapshot_date", "bedrooms"], row)) for row in observations
        ]
        grain = star.build_listing_grain(silver(spark, "listings", *records))
        return checkpointed(star.build_property_dimension(grain))

    unchanged_rows = [
        (1, WINTER, 1),
        (1, SUMMER, 1),
        (2, WINTER, 1),
        (2, SUMMER, 2),
        (4, WINTER, 1),
    ]
    history.rebuild_history(lake, build_properties(*unchanged_rows, (3, SPRING, 1)))
    corrected = build_properties(*unchanged_rows, (1, SPRING, 2), (2, SPRING, 2))
    for _ in range(2):
        history.repair_history(lake, corrected, _make_aria_scope(SPRING))
        versions = lake.versions(history.PROPERTY_HISTORY).read()
        assert_same_frames(versions, build_property_versions(corrected))
