"""Tests for the enriched view, marts and warehouse data tests."""

from __future__ import annotations

import pytest

from staylake.gold import star
from staylake.sources.scratch import checkpointed
from staylake.warehouse import data_tests, marts
from staylake.warehouse.data_tests import ACCEPTED_VALUES, NOT_NULL, UNIQUE, DataTest
from staylake.warehouse.enriched import enriched_from_silver, enriched_from_star
from tests.builders import SPRING, WINTER, cities, frame, silver
from tests.compare import assert_same_frames, collect_sorted_rows

_COLUMNS = [
    "id",
    "host_id",
    "host_is_superhost",
    "neighbourhood_cleansed",
    "review_scores_rating",
]
_LISTINGS = [
    (1, 5, "t", "docks", 4.83),
    (2, 5, "f", "Docks", 4.84),
    (3, None, "t", "DOCKS", None),
    (4, 6, "f", None, None),
]


@pytest.fixture(scope="module")
def listings(spark):
    """Build a silver DataFrame with the same four listings in two snapshots."""
    records = [
        {
            **dict(zip(_COLUMNS, values)),
            "number_of_reviews": 11,
            "snapshot_date": snapshot_date,
        }
        for snapshot_date in (WINTER, SPRING)
        for values in _LISTINGS
    ]
    return checkpointed(silver(spark, "listings", *records))


@pytest.fixture(scope="module")
def enriched(spark, listings):
    return checkpointed(enriched_from_silver(listings, None, cities(spark)))


def test_star_join_returns_one_row_per_fact_across_snapshots(spark, listings, enriched):
    grain_df = star.build_listing_grain(listings, cities=cities(spark))
    gold_tables = star.build_star_tables(listings, grain_df, cities(spark))
    joined_df = enriched_from_star(
        gold_tables["fact_listings"],
        gold_tables["dim_property"],
        gold_tables["dim_host"],
        gold_tables["dim_location"],
    )
    assert enriched.count() == 2 * len(_LISTINGS)
    assert_same_frames(joined_df, enriched)


def test_neighbourhood_mart_keeps_listings_without_host_or_neighbourhood(enriched):
    columns = [
        "neighbourhood",
        "country",
        "total_reviews",
        "avg_rating",
        "superhost_pct",
    ]
    assert set(
        collect_sorted_rows(marts.build_neighbourhood_mart(enriched), *columns)
    ) == {
        (None, None, 11, None, 0.0),
        ("Docks", "Norland", 33, 4.84, 66.7),
    }


def test_host_mart_has_one_row_per_host_and_snapshot_despite_conflicting_attributes(
    listings,
):
    mart_df = marts.build_host_mart(
        star.build_listing_grain(listings), star.build_host_dimension(listings)
    )
    hosts = collect_sorted_rows(mart_df, "host_id", "is_superhost", "total_listings")
    assert hosts == [(5, True, 2)] * 2 + [(6, False, 1)] * 2


@pytest.mark.parametrize(
    ("test", "failures", "members"),
    [
        (DataTest("stg_dim_host", "host_key", NOT_NULL), 2, "56"),
        (DataTest("stg_dim_host", "host_key", UNIQUE), 2, "1234"),
        (DataTest("stg_dim_host", "host_key", UNIQUE, per_snapshot=True), 1, "12"),
        (
            DataTest("stg_dim_host", "host_key", ACCEPTED_VALUES, accepted=["a"]),
            1,
            "34",
        ),
        (DataTest("stg_dim_host", "host_id", UNIQUE), 0, ""),
    ],
)
def test_data_tests_count_failures_and_identify_failing_rows(
    spark, test, failures, members
):
    keys = [
        ("a", WINTER),
        ("a", WINTER),
        ("b", WINTER),
        ("b", SPRING),
        *[(None, SPRING)] * 2,
    ]
    rows = [
        ("aria", host_id, key, snapshot_date)
        for host_id, (key, snapshot_date) in enumerate(keys, start=1)
    ]
    schema = "city_slug string, host_id bigint, host_key string, snapshot_date date"
    models = {"stg_dim_host": frame(spark, schema, rows)}
    results = collect_sorted_rows(
        data_tests.results(models, [test]), "failures", "passed"
    )
    assert results == [(failures, failures == 0)]
    assert collect_sorted_rows(
        data_tests.find_failing_rows(models, [test]), "member"
    ) == list(zip(members))


def test_unknown_data_test_kind_raises_value_error():
    with pytest.raises(ValueError, match="unknown kind"):
        DataTest("stg_dim_host", "host_key", "positive")
