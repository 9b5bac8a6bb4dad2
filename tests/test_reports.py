"""Test the market reports against hand-calculated results. The winter snapshot falls on a Friday."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from staylake.analytics import queries as analytics
from staylake.history import queries as history
from tests.builders import (
    CITIES,
    SPRING,
    WINTER,
    make_calendar_record,
    raw_rows,
    write_landing,
)
from tests.compare import assert_same_rows, collect_sorted_rows

_LISTING_COLUMNS = [
    *["id", "host_id", "host_is_superhost", "neighbourhood_cleansed"],
    *["price", "number_of_reviews", "amenities"],
]
_SPRING_LISTINGS = [
    ("1", "7", "t", "Docks", "50", "4", '["Wifi", " wifi ", "Lift"]'),
    ("3", "7", "f", "Docks", "70", None, '["WIFI", ""]'),
    ("4", "5", "f", None, "90", None, "[]"),
    ("5", "6", None, "Park", None, "0", '["Wifi"'),
    ("6", None, None, "Park", None, "2", '["Lift"]'),
]
_REVIEWS = [
    ("1", "2024-03-01", "9", WINTER),
    ("1", "2024-01-31", "9", SPRING),
    ("2", "2024-12-01", None, SPRING),
    ("3", "2025-01-01", "9", SPRING),
    ("4", None, "8", SPRING),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a query on the test data and drops ``city_slug``."""
    winter_listings = [
        {"id": "1", "neighbourhood_cleansed": "Docks"},
        {"id": "2", "room_type": "Igloo"},
    ]
    spring_listings = [
        dict(zip(_LISTING_COLUMNS, row), snapshot_date=SPRING)
        for row in _SPRING_LISTINGS
    ]
    review_columns = ["id", "date", "reviewer_id", "snapshot_date"]
    folder = write_landing(
        tmp_path_factory.mktemp("reports"),
        cities=CITIES,
        raw_listings=raw_rows(*winter_listings, *spring_listings),
        raw_calendar=raw_rows(
            make_calendar_record(1, 0, 100, minimum_nights="3"),
            make_calendar_record(1, 1, 120),
            make_calendar_record(1, 2, 180),
            make_calendar_record(1, 3, 60, "f"),
            make_calendar_record(1, 21, None, minimum_nights="3"),
            make_calendar_record(1, 22, 0),
            make_calendar_record(2, 0, 400),
            make_calendar_record(2, 1, 500, "maybe"),
        ),
        raw_reviews=raw_rows(
            *(dict(zip(review_columns, row), listing_id="1") for row in _REVIEWS)
        ),
    )
    return lambda query: query(spark, folder).drop("city_slug")


def test_rollup_uses_latest_snapshot_and_includes_null_neighbourhood(report):
    assert collect_sorted_rows(
        report(analytics.location_rollup).drop("avg_rating")
    ) == [
        ("city", "Norland", None, 5, 3, 6),
        ("country", "Norland", None, 5, 3, 6),
        ("neighbourhood", "Norland", None, 1, 1, None),
        ("neighbourhood", "Norland", "Docks", 2, 1, 4),
        ("neighbourhood", "Norland", "Park", 2, 1, 2),
        ("total", None, None, 5, 3, 6),
    ]


def test_new_neighbourhood_has_null_growth_rate(report):
    assert collect_sorted_rows(report(analytics.neighbourhood_trend)) == [
        (SPRING, "Docks", WINTER, 2, 1, 1.0, 50.0, 100.0, 0.5),
        (SPRING, "Park", WINTER, 2, 0, None, None, None, None),
    ]


def test_amenity_prevalence_deduplicates_and_ignores_malformed_lists(report):
    assert collect_sorted_rows(report(analytics.amenity_prevalence)) == [
        (SPRING, "lift", 2, 0.5, 50.0),
        (SPRING, "wifi", 2, 0.5, 60.0),
    ]


def test_top_hosts_ranks_zero_review_count_before_null(report):
    ranks = collect_sorted_rows(
        report(analytics.top_hosts), "host_rank", "host_id", "listing_share"
    )
    assert ranks == [(1, 7, 0.4), (2, 6, 0.2), (3, 5, 0.2)]


def test_host_concentration_excludes_listings_with_null_host(report):
    expected = [(SPRING, 3, 4, 0.5, 6 / 16, 4 / 24)]
    assert_same_rows(report(analytics.host_concentration).collect(), expected)


def test_superhost_status_comes_from_first_listing_per_host(report):
    columns = ["price_tier", "host_group", "listings", "tier_share", "avg_reviews"]
    spring_df = report(analytics.superhost_comparison).filter(
        f"snapshot_date = '{SPRING}'"
    )
    assert collect_sorted_rows(spring_df, *columns) == [
        ("budget", "regular", 1, 1 / 3, None),
        ("budget", "superhost", 2, 2 / 3, 4.0),
        ("unknown", "unknown", 2, 1.0, 1.0),
    ]


def test_occupancy_excludes_nights_with_unknown_availability(report):
    assert collect_sorted_rows(report(analytics.occupancy_by_month)) == [
        (WINTER, None, date(2025, 1, 1), 1, 1, 0, 0.0, 400.0, 0.0),
        (WINTER, "Docks", date(2025, 1, 1), 1, 5, 1, 0.2, 400 / 3, 60.0),
        (WINTER, "Docks", date(2025, 2, 1), 1, 1, 0, 0.0, 0.0, 0.0),
    ]


def test_weekend_premium_requires_positive_weekday_and_weekend_prices(report):
    assert collect_sorted_rows(report(analytics.weekend_price_premium)) == [
        (WINTER, None, 1, 100, 150, 1.5)
    ]


def test_consecutive_available_nights_meeting_minimum_stay_are_bookable(report):
    columns = ["listing_id", "first_night", "nights", "total_price", "bookable"]
    assert collect_sorted_rows(report(analytics.open_stay_runs), *columns) == [
        (1, WINTER, 3, 400.0, True),
        (1, WINTER + timedelta(21), 2, None, False),
        (2, WINTER, 1, 400.0, True),
    ]


def test_review_activity_counts_latest_records_in_rolling_twelve_month_window(report):
    monthly_rows = collect_sorted_rows(report(analytics.review_activity))
    assert len(monthly_rows) == 13
    assert [*monthly_rows[:2], *monthly_rows[-2:]] == [
        (date(2024, 1, 1), 1, 1, 1, 1, 1),
        (date(2024, 2, 1), 0, 0, 0, 0, 1),
        (date(2024, 12, 1), 1, 1, 0, 0, 2),
        (date(2025, 1, 1), 1, 1, 1, 0, 2),
    ]


def test_tier_transitions_assign_absent_tier_to_missing_listings(report):
    assert collect_sorted_rows(
        report(history.price_tier_transitions), "from_tier", "to_tier", "share"
    ) == [
        ("absent", "budget", 0.5),
        ("absent", "unknown", 0.5),
        ("luxury", "absent", 1.0),
        ("mid-range", "budget", 1.0),
    ]


def test_change_log_includes_only_changed_attributes(report):
    changes = collect_sorted_rows(report(history.property_change_log))
    assert changes == [(1, SPRING, "price_tier", "mid-range", "budget", 90)]
