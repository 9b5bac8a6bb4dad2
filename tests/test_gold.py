"""Tests for gold-layer pricing and the star schema."""

from __future__ import annotations

import hashlib
from random import Random

from staylake.gold import star
from staylake.gold.pricing import calendar_prices, deduplicated_prices, with_gold_price
from staylake.silver.cleaning import parse_valid_rows
from tests.builders import SPRING, cities, make_calendar_record, raw, silver
from tests.compare import assert_same_frames, collect_sorted_rows


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_calendar_overrides_all_listing_prices_only_in_its_snapshot(spark):
    listings = silver(
        spark,
        "listings",
        {"id": 1, "price": 50},
        {"id": 2, "price": 60},
        {"id": 3, "price": 70},
        {"id": 4, "price": 80, "snapshot_date": SPRING},
    )
    available_nights = [
        make_calendar_record(1, day, price)
        for day, price in enumerate([40, 10, 30, 20, None])
    ]
    calendar = silver(
        spark,
        "calendar",
        *available_nights,
        make_calendar_record(1, 9, 1, "f"),
        make_calendar_record(2, 0, 5, "f"),
    )
    priced_listings = with_gold_price(listings, calendar_prices(calendar))
    assert collect_sorted_rows(priced_listings, "id", "price", "price_source") == [
        (1, 20.0, "calendar"),
        (2, None, "calendar"),
        (3, None, "calendar"),
        (4, 80.0, "listing"),
    ]


def test_deduplicated_prices_match_silver_calendar_prices(spark):
    random = Random(1)
    near_epoch_offsets = range(-20_120, -20_080)
    future_offsets = range(40)
    records = [
        make_calendar_record(
            random.choice([1, random.randrange(300)]),
            random.choice([*near_epoch_offsets, *future_offsets]),
            random.choice([None, "NaN", *range(20)]),
            random.choice("ttf?"),
        )
        for _ in range(3000)
    ]
    calendar_with_duplicates = parse_valid_rows(
        raw(spark, "calendar", *records).repartition(3), "calendar"
    )
    expected = calendar_prices(silver(spark, "calendar", *records))
    assert_same_frames(deduplicated_prices(calendar_with_duplicates), expected)


def test_date_dimension_uses_iso_weeks_and_calendar_years(spark):
    scrape_dates = ["2025-12-28", "2025-12-29", "2025-12-29 08:00", "never"]
    records = [
        {"id": listing_id, "last_scraped": day}
        for listing_id, day in enumerate(scrape_dates)
    ]
    dim_date = star.build_date_dimension(silver(spark, "listings", *records))
    assert collect_sorted_rows(dim_date.drop("city_slug", "snapshot_date")) == [
        ("2025-12-28", 20251228, 2025, 12, 4, 1, 28, 52, True, "December", "Q4"),
        ("2025-12-29", 20251229, 2025, 12, 4, 2, 29, 1, False, "December", "Q4"),
    ]


def test_host_dimension_uses_attributes_from_first_listing(spark):
    listings = silver(
        spark,
        "listings",
        {
            "id": 1,
            "host_id": "5.0",
            "host_response_rate": "95%",
            "host_since": "1800-01-01",
        },
        {"id": 2, "host_id": "5", "host_is_superhost": "t", "host_since": "2020-01-01"},
        {"id": 3, "host_id": "#6"},
    )
    columns = ["host_key", "is_superhost", "host_response_rate_pct", "host_since"]
    assert collect_sorted_rows(star.build_host_dimension(listings), *columns) == [
        (_md5("5"), None, 95.0, None)
    ]


def test_fact_foreign_keys_match_dimension_keys_or_are_null(spark):
    listings = silver(
        spark,
        "listings",
        {"id": 1, "host_id": "05", "neighbourhood_cleansed": " old TOWN"},
        {"id": 2, "neighbourhood_cleansed": " ", "city_slug": "elsewhere"},
        {"id": 3, "host_id": "?"},
    )
    grain = star.build_listing_grain(listings, cities=cities(spark))
    tables = star.build_star_tables(listings, grain, cities(spark))
    old_town_key = _md5("Norland|Aria|Old Town")
    blank_neighbourhood_key = _md5("unknown|elsewhere|")
    assert collect_sorted_rows(
        tables["fact_listings"], "listing_id", "city", "host_key", "location_key"
    ) == [
        (1, "Aria", _md5("5"), old_town_key),
        (2, "elsewhere", None, blank_neighbourhood_key),
        (3, "Aria", None, None),
    ]
    assert collect_sorted_rows(tables["dim_location"], "location_key") == sorted(
        [(old_town_key,), (blank_neighbourhood_key,)]
    )
