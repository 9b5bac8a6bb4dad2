"""Test the price index against a least squares fit with listing and snapshot fixed effects."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from staylake.analytics.price_index import price_index
from tests.builders import AUTUMN, SPRING, SUMMER, WINTER, frame
from tests.compare import collect_sorted_rows

_SCHEMA = "city_slug string, snapshot_date date, id bigint, price double"


def test_index_matches_full_least_squares_solution(spark):
    rng = Random(1)
    snapshot_dates = [WINTER, SPRING, SUMMER, AUTUMN]
    listing_ids = range(80)
    rows = [
        (
            "aria",
            snapshot_date,
            listing_id,
            rng.lognormvariate(4 + listing_id / 40, 0.3),
        )
        for listing_id in listing_ids
        for snapshot_date in rng.sample(snapshot_dates, rng.randint(1, 3))
    ]
    design_matrix = [
        [snapshot_date == other for other in snapshot_dates[1:]]
        + [listing_id == other for other in listing_ids]
        for _, snapshot_date, listing_id, _ in rows
    ]
    log_prices = np.log([price for *_, price in rows])
    effects, *_ = np.linalg.lstsq(np.array(design_matrix, float), log_prices)

    invalid_prices = [None, 0.0, -5.0, math.nan, math.inf]
    rows += [
        ("aria", WINTER, listing_id, price)
        for listing_id, price in enumerate(invalid_prices, start=100)
    ]
    index_by_date = dict(
        collect_sorted_rows(
            price_index(frame(spark, _SCHEMA, rows)), "snapshot_date", "price_index"
        )
    )
    assert index_by_date == pytest.approx(
        dict(zip(snapshot_dates, 100 * np.exp([0, *effects[:3]])))
    )


def test_index_is_null_for_snapshots_not_connected_to_base_snapshot(spark):
    rows = [
        *[("aria", WINTER, 1, 100.0), ("aria", AUTUMN, 1, 120.0)],
        *[("aria", AUTUMN, 2, 10.0), ("aria", SUMMER, 2, 5.0)],
        ("aria", SPRING, 3, 70.0),
        ("brill", SPRING, 1, 70.0),
    ]
    assert collect_sorted_rows(price_index(frame(spark, _SCHEMA, rows))) == [
        ("aria", WINTER, WINTER, 1, 100),
        ("aria", SPRING, WINTER, 1, None),
        ("aria", SUMMER, WINTER, 1, pytest.approx(60)),
        ("aria", AUTUMN, WINTER, 2, pytest.approx(120)),
        ("brill", SPRING, SPRING, 1, 100),
    ]
