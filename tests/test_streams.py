"""Tests for stream recovery: reprocessing a micro-batch after a restart must be idempotent."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from staylake.gold.pricing import calendar_prices
from staylake.plans.history import PROPERTY_HISTORY
from staylake.plans.silver import read_quality_metrics
from staylake.plans.warehouse import NEIGHBOURHOOD_MART
from staylake.schema import INPUT_SCHEMAS, SNAPSHOT_KEY
from staylake.silver.cleaning import parse_valid_rows
from staylake.sources.scope import Scope
from staylake.streaming import jobs, state
from staylake.streaming.files import read_input_stream, drain, for_each_batch
from staylake.streaming.replay import StreamBuilder, replay
from tests.builders import (
    NOON,
    SPRING,
    SUMMER,
    WINTER,
    cities,
    list_data_files,
    frame,
    mark,
    make_calendar_record,
    raw,
    silver,
)
from tests.compare import collect_sorted_rows


def _fail_before_checkpoint(rows, lake, stream, apply):
    def apply_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        apply(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    return for_each_batch(rows, lake, stream, apply_and_fail)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that feeds a stream two micro-batches and forces a retry of the second."""
    input_dir = str(tmp_path / "inbox")

    def deliver_batches(
        stream: StreamBuilder,
        input_name: str,
        first_df: DataFrame,
        second_df: DataFrame,
    ) -> None:
        def run_stream() -> None:
            drain(stream(read_input_stream(spark, input_dir, input_name)))

        first_df.write.parquet(input_dir)
        run_stream()
        second_df.write.parquet(input_dir, mode="append")
        with (
            patch.object(jobs, "for_each_batch", _fail_before_checkpoint),
            pytest.raises(StreamingQueryException, match="stopped by the test"),
        ):
            run_stream()
        run_stream()

    return deliver_batches


def test_silver_stream_keeps_earliest_record_even_if_it_arrives_late(
    spark, lake, deliver
):
    deliver(
        partial(jobs.silver_stream, lake, table="calendar"),
        "raw_calendar",
        raw(
            spark,
            "calendar",
            make_calendar_record(1, 0, 80, row_id=9),
            make_calendar_record(1, 0, 70, snapshot_date=SPRING),
        ),
        raw(
            spark,
            "calendar",
            make_calendar_record(1, 0, 60),
            {"row_id": 10, "snapshot_date": SUMMER},
        ),
    )
    assert collect_sorted_rows(lake.silver("calendar").read(), "price") == [
        (60.0,),
        (70.0,),
    ]
    counts = collect_sorted_rows(
        read_quality_metrics(lake), "snapshot_date", "raw_row_count", "clean_row_count"
    )
    assert counts == [(WINTER, 2, 1), (SPRING, 1, 1), (SUMMER, 1, 0)]


def test_price_is_deleted_when_late_record_leaves_no_available_nights(
    spark, lake, deliver
):
    deliver(
        partial(jobs.price_stream, lake),
        "raw_calendar",
        raw(
            spark,
            "calendar",
            make_calendar_record(1, 0, 80, row_id=9),
            make_calendar_record(2, 0, 70, snapshot_date=SPRING),
        ),
        raw(spark, "calendar", make_calendar_record(1, 0, 80, "f")),
    )
    assert collect_sorted_rows(lake.gold(jobs.CALENDAR_PRICES).read()) == [
        ("aria", SPRING, 2, 1, 70.0)
    ]


def test_late_first_listing_updates_superhost_status_in_all_neighbourhoods(
    spark, lake, deliver
):
    docks_listing = {
        "id": 1,
        "row_id": 9,
        "host_id": 5,
        "neighbourhood_cleansed": "Docks",
    }
    deliver(
        partial(jobs.neighbourhood_stream, lake, cities=cities(spark)),
        "raw_listings",
        raw(spark, "listings", docks_listing),
        raw(spark, "listings", {"id": 2, "host_id": 5, "host_is_superhost": "t"}),
    )
    mart_df = lake.mart(NEIGHBOURHOOD_MART).read()
    assert collect_sorted_rows(mart_df, "neighbourhood", "superhost_listings") == [
        (None, 1),
        ("Docks", 1),
    ]


def test_late_snapshot_splits_existing_scd2_version(spark, lake, deliver):
    calendar_df = silver(
        spark, "calendar", make_calendar_record(1, 0, 500, snapshot_date=SPRING)
    )
    listings = [
        {"id": 1, "price": 50, "snapshot_date": day} for day in (WINTER, SUMMER, SPRING)
    ]
    deliver(
        partial(jobs.history_stream, lake, prices=calendar_prices(calendar_df)),
        "raw_listings",
        raw(spark, "listings", *listings[:2]),
        raw(spark, "listings", listings[2]),
    )
    history_df = lake.versions(PROPERTY_HISTORY).read()
    assert collect_sorted_rows(history_df, "valid_from", "valid_to", "price_tier") == [
        (WINTER, SPRING, "budget"),
        (SPRING, SUMMER, "luxury"),
        (SUMMER, None, "budget"),
    ]


def test_out_of_order_registry_event_is_applied_once_earlier_event_arrives(
    spark, lake, deliver
):
    make_events_df = partial(frame, spark, INPUT_SCHEMAS["registry_events"])
    deliver(
        partial(jobs.registry_stream, lake),
        "registry_events",
        make_events_df([mark(1, "processed", minute=5)]),
        make_events_df([mark(2, "uploaded", minute=0)] * 2),
    )
    state_rows = collect_sorted_rows(
        lake.registry("state").read(), "status", "uploaded_at", "processed_at"
    )
    assert state_rows == [("processed", NOON, NOON + timedelta(minutes=5))]


def test_duplicate_review_increments_delivery_count_but_not_review_count(
    spark, lake, deliver
):
    review = {"id": 1, "listing_id": 7, "date": WINTER}
    deliver(
        partial(jobs.weekly_review_stream, lake),
        "raw_reviews",
        raw(spark, "reviews", review, {**review, "id": 3}, {**review, "date": "never"}),
        raw(spark, "reviews", review, review, {**review, "id": 2}),
    )
    weekly_rows = collect_sorted_rows(lake.history(jobs.WEEKLY_REVIEWS).read())
    assert weekly_rows == [("aria", WINTER - timedelta(WINTER.weekday()), 5, 3, 1)]


def test_late_review_rewrites_only_one_state_bucket(spark, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")
    state_dir = f"{lake.root}/streams/{jobs.WEEKLY_REVIEWS}/tallies"
    reviews = [
        {"id": n, "listing_id": 7, "date": WINTER - timedelta(7 * n)} for n in range(40)
    ]
    new_file_counts = []
    for batch in (reviews, reviews[:1]):
        files_before = list_data_files(state_dir)
        raw(spark, "reviews", *batch).write.parquet(input_dir, mode="append")
        drain(
            jobs.weekly_review_stream(
                lake, read_input_stream(spark, input_dir, "raw_reviews")
            )
        )
        new_file_counts.append(len(list_data_files(state_dir) - files_before))
    assert new_file_counts[0] > 15 and new_file_counts[1] == 1
    assert collect_sorted_rows(
        lake.history(jobs.WEEKLY_REVIEWS).read(), "deliveries"
    ) == [(1,)] * 39 + [(2,)]


def test_batch_log_compaction_keeps_first_row_per_key(spark, lake, monkeypatch):
    monkeypatch.setattr(state, "BATCHES_PER_COMPACTION", 3)
    log_table = lake.stream_table("trial", "received", SNAPSHOT_KEY)
    for batch_id, row_id in enumerate([5, 2, 9]):
        batch_df = parse_valid_rows(
            raw(spark, "calendar", make_calendar_record(1, 0, row_id, row_id=row_id)),
            "calendar",
        )
        log_df = state.BatchLog(log_table, "calendar").add(
            batch_df, batch_id, Scope.of(batch_df)
        )
    assert collect_sorted_rows(log_df, "price") == [(2.0,)]
    assert len(list_data_files(log_table.path)) == 1


def test_replay_produces_three_batches_despite_tied_arrival_times(spark, lake):
    batch_sizes = []
    reviews_df = raw(spark, "reviews", *[{}] * 7, *[{"landed_at": None}] * 2)
    build_stream = partial(for_each_batch, lake=lake, stream="trial")
    build_counting_stream = partial(
        build_stream, apply=lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    replay(reviews_df, "raw_reviews", ["landed_at", "row_id"], build_counting_stream)
    assert batch_sizes == [3, 3, 3]
