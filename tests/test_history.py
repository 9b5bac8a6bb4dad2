"""Tests for host history, listing churn and the incremental ledger tables."""

from __future__ import annotations

from functools import partial

import pytest

from staylake.gold import star
from staylake.history import ledgers, movements
from staylake.history.hosts import build_host_versions
from staylake.operators.snapshots import dated, build_timeline
from staylake.sources.scope import Scope
from staylake.sources.scratch import checkpointed
from tests.builders import AUTUMN, SPRING, SUMMER, WINTER, make_calendar_record, silver
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def listings(spark):
    """Listing 2 and its host are missing in SUMMER; listing 3 appears only in SPRING."""
    ids_by_date = {WINTER: [1, 2], SPRING: [1, 2, 3], SUMMER: [1], AUTUMN: [1, 2]}
    records = [
        {
            "id": listing_id,
            "host_id": listing_id,
            "snapshot_date": day,
            "name": f"as of {day.month}",
        }
        for day, listing_ids in ids_by_date.items()
        for listing_id in listing_ids
    ]
    return checkpointed(silver(spark, "listings", *records))


def _apply_snapshots(build_entries, df, merge_fn, snapshot_dates):
    """Merge Aria's snapshots into an empty ledger in the given order."""
    ledger = build_entries(df).limit(0)
    for day in snapshot_dates:
        ledger = merge_fn(
            ledger, build_entries(Scope.snapshots(("aria", day)).select(df))
        )
    return ledger


def test_returning_host_gets_new_version_even_if_unchanged(listings):
    versions = build_host_versions(
        dated(star.build_host_dimension(listings)), build_timeline(listings)
    )
    assert collect_sorted_rows(
        versions, "host_id", "valid_from", "valid_to", "snapshots"
    ) == [
        (1, WINTER, None, 4),
        (2, WINTER, SUMMER, 2),
        (2, AUTUMN, None, 1),
        (3, SPRING, SUMMER, 1),
    ]


def test_churn_distinguishes_new_and_returned_listings(listings):
    count_columns = [
        f"{status}_listings" for status in ("new", "returned", "retained", "gone")
    ]
    assert collect_sorted_rows(
        movements.compute_churn(listings), "snapshot_date", *count_columns
    ) == [
        (WINTER, 2, 0, 0, 0),
        (SPRING, 1, 0, 2, 0),
        (SUMMER, 0, 0, 1, 2),
        (AUTUMN, 0, 1, 1, 0),
    ]


def test_night_changes_compare_only_with_previous_snapshot(spark):
    calendar = silver(
        spark,
        "calendar",
        make_calendar_record(1, 200, 80),
        make_calendar_record(2, 200, 50),
        make_calendar_record(1, 200, 90, "f", snapshot_date=SPRING),
        make_calendar_record(2, 200, 50, "f", snapshot_date=SUMMER),
    )
    changes = movements.night_changes(calendar)
    assert collect_sorted_rows(changes) == [
        ("aria", SPRING, 1, WINTER, 1, 1, 0, 1, 80.0)
    ]


def test_listing_ledger_handles_late_and_duplicate_snapshots(listings):
    properties = star.build_property_dimension(star.build_listing_grain(listings))
    snapshot_dates = [SPRING, AUTUMN, WINTER, SPRING]
    ledger = _apply_snapshots(
        ledgers.listing_entries, properties, ledgers.fold_listings, snapshot_dates
    )
    assert collect_sorted_rows(
        ledger, "listing_id", "listing_name", "first_seen", "sightings"
    ) == [
        (1, "as of 10", WINTER, 3),
        (2, "as of 10", WINTER, 3),
        (3, "as of 4", SPRING, 1),
    ]


def test_review_ledger_detects_reverted_edit_in_late_snapshot(spark):
    observations = [
        (1, WINTER, "Fine"),
        (1, SPRING, None),
        (1, SUMMER, "Fine"),
        (2, SPRING, "Loud"),
    ]
    records = [
        {"id": review_id, "listing_id": 9, "snapshot_date": day, "comments": comments}
        for review_id, day, comments in observations
    ]
    reviews = checkpointed(silver(spark, "reviews", *records))
    merge_fn = partial(ledgers.fold_reviews, snapshots=reviews)
    ledger = _apply_snapshots(
        ledgers.review_entries, reviews, merge_fn, [SUMMER, SPRING, WINTER]
    )
    assert collect_sorted_rows(
        ledger, "review_id", "comments", "first_seen", "edited", "vanished"
    ) == [
        (1, "Fine", WINTER, True, False),
        (2, "Loud", SPRING, False, True),
    ]
