"""Tests for the models, evaluated on held-out synthetic data with known ground truth."""

from __future__ import annotations

import json
import math
from random import Random

import numpy as np
import pytest

from staylake.learning import queries
from staylake.learning.delisting import score_delisting_risk
from staylake.learning.imputation import impute_prices
from staylake.learning.neighbourhoods import suggest_neighbourhoods
from staylake.learning.relisting import find_relistings
from staylake.learning.segments import SCORES, segment_listings
from tests.builders import (
    AUTUMN,
    SPRING,
    SUMMER,
    WINTER,
    raw_rows,
    silver,
    write_landing,
)
from tests.compare import collect_sorted_rows

_EDGE_CASE_ATTRIBUTES = [
    {},
    {"accommodates": 2**31 - 1, "bathrooms": "NaN", "review_scores_rating": "Infinity"},
    {
        "accommodates": -4,
        "number_of_reviews": -9,
        "availability_365": -1,
        "room_type": "Igloo",
    },
]

_BASE_LISTING = {
    "name": "Sunny loft by the docks",
    "host_id": "5",
    "room_type": "Entire home/apt",
    "accommodates": "2",
    "amenities": '["Wifi", "Lift"]',
    "latitude": "50.0",
    "longitude": "8.0",
}


def _make_priced_listings(count: int) -> list[dict]:
    """Generate listings whose price depends on neighbourhood and guest capacity."""
    rng = Random(1)

    def make_listing(listing_id: int) -> dict:
        ward = rng.randrange(6)
        guests = rng.choice([1, 2, 2, 4, 8])
        return {
            "id": listing_id,
            "neighbourhood_cleansed": f"Ward {ward}",
            "accommodates": guests,
            "availability_365": rng.choice([0, 30, 330, 365]),
            "price": 30 * 1.3**ward * math.sqrt(guests) * rng.lognormvariate(0, 0.1),
        }

    return [make_listing(listing_id) for listing_id in range(count)]


def test_imputed_prices_beat_median_baseline_on_holdout(spark):
    unpriced_records = [
        {"id": -i, **attributes}
        for i, attributes in enumerate(_EDGE_CASE_ATTRIBUTES, start=1)
    ]
    zero_price_record = {"id": -9, "price": 0, "city_slug": "brill"}
    result = impute_prices(
        silver(
            spark,
            "listings",
            *_make_priced_listings(1200),
            *unpriced_records,
            zero_price_record,
        )
    ).toPandas()
    train, holdout, unpriced = (
        result[result.split == name] for name in ("train", "holdout", "unpriced")
    )

    def mean_abs_log_error(prediction) -> float:
        return np.abs(np.log(prediction / holdout.price)).mean()

    assert (len(train), len(holdout), len(unpriced)) == (960, 240, 4)
    assert mean_abs_log_error(holdout.predicted_price) < 0.3 * mean_abs_log_error(
        train.price.median()
    )
    assert np.isfinite(np.log(result.predicted_price)).all()
    assert (unpriced.filled_price == unpriced.predicted_price).all()
    assert (holdout.filled_price == holdout.price).all()


@pytest.mark.parametrize(
    ("prices", "prediction"), [({5: 80}, None), ({5: 80, 6: 40}, 40.0)]
)
def test_holdout_prices_do_not_leak_into_training(spark, prices, prediction):
    records = [
        {"id": listing_id, "price": price} for listing_id, price in prices.items()
    ]
    imputed = impute_prices(silver(spark, "listings", *records, {"id": 7}))
    assert set(collect_sorted_rows(imputed, "predicted_price")) == {(prediction,)}


def test_delisting_risk_ranks_held_out_listings_and_is_calibrated(spark):
    rng, records = Random(2), []
    for listing_id in range(3000):
        for day in (WINTER, SPRING, SUMMER):
            available_days = rng.choice([0, 120, 300])
            records.append(
                {
                    "id": listing_id,
                    "snapshot_date": day,
                    "availability_365": available_days,
                }
            )
            if rng.random() < (0.05 if available_days else 0.4):
                break
    records += [
        {"id": -i, **attributes}
        for i, attributes in enumerate(_EDGE_CASE_ATTRIBUTES, start=1)
    ]

    result = score_delisting_risk(silver(spark, "listings", *records)).toPandas()
    holdout = result[result.split == "holdout"]
    delisted = holdout.delisted.to_numpy(bool)
    risk = holdout.risk.to_numpy()
    roc_auc = (np.sign(risk[delisted, None] - risk[~delisted]).mean() + 1) / 2
    assert len(result) == len(records)
    assert result.risk.between(0, 1).all()
    assert ((result.split == "current") == (result.snapshot_date == SUMMER)).all()
    assert roc_auc > 0.7
    assert risk.mean() == pytest.approx(delisted.mean(), abs=0.02)


def test_delisting_risk_has_default_without_training_data(spark):
    scored = score_delisting_risk(silver(spark, "listings", {"id": 1}))
    assert collect_sorted_rows(scored, "split", "delisted", "risk") == [
        ("current", None, 0.5)
    ]


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark):
    incomplete = [
        {"id": -1, "price": 50},
        {"id": -2, "accommodates": 2, "availability_365": 9},
    ]
    result = segment_listings(
        silver(spark, "listings", *_make_priced_listings(400), *incomplete)
    ).toPandas()
    points = result[SCORES].to_numpy()
    centroids = result.groupby("segment")[SCORES].mean()
    assigned_sq_dist = ((points - centroids.loc[result.segment].to_numpy()) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = (
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert len(result) == 400
    assert list(centroids.index) == list(range(6))
    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.std(axis=0), 1)
    assert np.isclose(assigned_sq_dist, nearest_sq_dist).mean() >= 0.95
    assert assigned_sq_dist.sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize(("sizes", "scores"), [([3], {0.0}), ([2, 4], {-1.0, 1.0})])
def test_constant_features_score_zero_and_identical_listings_share_segment(
    spark, sizes, scores
):
    records = [
        {"id": listing_id, "price": 99.9, "accommodates": size, "availability_365": 7}
        for listing_id, size in enumerate(sizes * 7)
    ]
    result = segment_listings(silver(spark, "listings", *records)).toPandas()
    assert len(result) == len(records)
    assert set(result.price_score) == set(result.availability_score) == {0.0}
    assert set(result.size_score.round(9)) == scores
    assert sorted(result.drop_duplicates(["size_score", "segment"]).segment) == [
        *range(len(sizes))
    ]


def test_missing_neighbourhoods_are_inferred_from_nearby_listings(spark):
    rng, records, expected = Random(3), [], {}
    for listing_id in range(1500):
        lat_offset = rng.uniform(0, 3)
        lon_offset = rng.uniform(0, 3)
        ward = f"Ward {int(lat_offset)}{int(lon_offset)}"
        if listing_id % 10 == 0:
            expected[listing_id], ward = ward, None
        point = {"latitude": 50 + lat_offset / 100, "longitude": 8 + lon_offset / 100}
        records.append({"id": listing_id, "neighbourhood_cleansed": ward, **point})
    records += [
        {"id": -1, "latitude": 50, "longitude": 9},
        {"id": -2, "latitude": "NaN"},
    ]

    suggestions = suggest_neighbourhoods(silver(spark, "listings", *records))
    actual = dict(collect_sorted_rows(suggestions, "listing_id", "neighbourhood"))
    assert (actual.pop(-1), actual.pop(-2)) == (None, None)
    assert actual.keys() == expected.keys()
    assert len(actual.items() & expected.items()) >= 0.9 * len(expected)


def _make_listing_snapshots(
    listing_id: int, days: list, **overrides: str | None
) -> list[dict]:
    return [
        {**_BASE_LISTING, "id": str(listing_id), "snapshot_date": day, **overrides}
        for day in days
    ]


def test_relisting_chain_shares_home_id_and_excludes_false_matches(spark):
    tower_attributes = {"name": "Tower room", "host_id": "7", "amenities": '["Pool"]'}
    listings = silver(
        spark,
        "listings",
        *_make_listing_snapshots(30, [WINTER]),
        *_make_listing_snapshots(
            20, [SPRING], name="NEW! Sunny Loft by the Docks", latitude="50.001"
        ),
        *_make_listing_snapshots(10, [AUTUMN], host_id="6", city_slug="brill"),
        *_make_listing_snapshots(40, [SPRING], latitude="50.5", amenities="[]"),
        *_make_listing_snapshots(50, [WINTER, SPRING], **tower_attributes),
        *_make_listing_snapshots(51, [SPRING, SUMMER, AUTUMN], **tower_attributes),
        {"id": 60, "city_slug": "brill"},
        {"id": 61, "snapshot_date": AUTUMN},
    )
    links = collect_sorted_rows(
        find_relistings(listings), "listing_id", "previous_listing_id", "home_id"
    )
    assert links == [(10, 20, 30), (20, 30, 30)]


def test_relisting_precision_and_recall_among_similar_homes(spark):
    rng = Random(4)

    def make_random_home() -> dict:
        return {
            "name": " ".join(
                rng.sample("sunny quiet old loft flat barn docks park".split(), 3)
            ),
            "host_id": rng.choice([1, rng.randrange(200), rng.randrange(200)]),
            "room_type": "Private room",
            "accommodates": rng.randint(1, 4),
            "amenities": json.dumps(rng.sample("abcdefghijkl", 5)),
            "latitude": rng.uniform(50, 50.3),
            "longitude": rng.uniform(8, 8.3),
        }

    records, expected = [], set()
    for listing_id in range(600):
        old, new = make_random_home(), make_random_home()
        if listing_id % 2:
            edited_field = rng.choice(["name", "host_id", "accommodates", "amenities"])
            jittered_location = {
                "latitude": old["latitude"] + rng.uniform(-0.002, 0.002)
            }
            new = (
                old
                | jittered_location
                | {edited_field: rng.choice([new[edited_field], None])}
            )
            expected.add((listing_id, -listing_id))
        records += [
            {**old, "id": listing_id},
            {**new, "id": -listing_id, "snapshot_date": SUMMER},
        ]

    links = find_relistings(silver(spark, "listings", *records))
    actual = set(collect_sorted_rows(links, "previous_listing_id", "listing_id"))
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_similar_listings_are_matched_by_nearest_location(spark):
    records = []
    for listing_id in range(1, 101):
        lat = 50 + listing_id // 10 * 0.0015
        lon = str(8 + listing_id % 10 * 0.0025)
        records += _make_listing_snapshots(
            listing_id, [WINTER], latitude=str(lat), longitude=lon
        )
        records += _make_listing_snapshots(
            -listing_id, [SPRING], latitude=str(lat + 0.0001), longitude=lon
        )
    links = find_relistings(silver(spark, "listings", *records))
    assert collect_sorted_rows(links, "previous_listing_id", "listing_id") == [
        (n, -n) for n in range(1, 101)
    ]


def test_home_history_links_shifted_listings_and_more_distant_license_match(
    spark, tmp_path
):
    records = []
    for listing_id in range(1, 101):
        lat = 50 + listing_id // 10 * 0.006
        lon = str(8 + listing_id % 10 * 0.0094)
        records += _make_listing_snapshots(
            listing_id, [WINTER], latitude=str(lat), longitude=lon
        )
        records += _make_listing_snapshots(
            -listing_id, [SPRING], latitude=str(lat + 0.0022), longitude=lon
        )
    licensed_attributes = {"license": "A-17", "name": "Tower room"}
    records += _make_listing_snapshots(
        101, [WINTER], **licensed_attributes, latitude="51"
    )
    records += _make_listing_snapshots(
        -101, [SPRING], **licensed_attributes, latitude="51.004"
    )
    history = queries.home_history(
        spark, write_landing(tmp_path, raw_listings=raw_rows(*records))
    )
    relisted = history.where("listing_id < 0")
    assert collect_sorted_rows(relisted, "home_id", "listing_id") == [
        (n, -n) for n in range(1, 102)
    ]


def test_identical_rooms_are_matched_one_to_one(spark):
    rooms = [
        row
        for listing_id in range(500)
        for row in _make_listing_snapshots(listing_id, [WINTER])
    ]
    relisted = [
        row
        for listing_id in range(500, 800)
        for row in _make_listing_snapshots(listing_id, [SPRING])
    ]
    links = find_relistings(silver(spark, "listings", *rooms, *relisted)).toPandas()
    assert (
        len(links)
        == links.listing_id.nunique()
        == links.previous_listing_id.nunique()
        == 300
    )


def test_home_history_continues_under_new_listing_id(spark, tmp_path):
    records = raw_rows(
        *_make_listing_snapshots(2, [WINTER, SPRING]),
        *_make_listing_snapshots(1, [AUTUMN]),
    )
    history = queries.home_history(spark, write_landing(tmp_path, raw_listings=records))
    assert collect_sorted_rows(
        history, "home_id", "valid_from", "valid_to", "listing_id"
    ) == [
        (2, WINTER, AUTUMN, 2),
        (2, AUTUMN, None, 1),
    ]
