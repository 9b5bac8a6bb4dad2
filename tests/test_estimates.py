"""Tests that approximate reports match exact results within their error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest

from staylake.analytics.calendars import QUANTILES, price_quantiles
from staylake.analytics.reviews import estimate_distinct_counts
from staylake.plans.monitoring import update_review_sketches
from staylake.quality.queries import approx_column_profile
from staylake.schema import SOURCE_COLUMNS
from staylake.sources.scope import Scope
from tests.builders import SPRING, WINTER, frame
from tests.compare import connect_duckdb


@pytest.mark.parametrize("folder_name", ["sample_folder", "messy_folder"])
def test_column_profile_is_exact_except_for_distinct_counts(
    spark, request, folder_name
):
    folder = request.getfixturevalue(folder_name)
    conn = connect_duckdb(folder)
    profile = approx_column_profile(spark, folder).collect()
    assert len(profile) == sum(map(len, SOURCE_COLUMNS.values()))
    for table, column, *stats, estimate in profile:
        *expected, distinct_count = conn.execute(
            "SELECT count(*), count(*) - count(cell), min(length(cell)), max(length(cell)),"
            f" count(DISTINCT cell) FROM (SELECT {column} AS cell FROM raw_{table})"
        ).fetchone()
        assert stats == expected
        assert estimate == pytest.approx(
            distinct_count, rel=0.1, abs=2 if distinct_count else 0
        )


def test_quantiles_are_observed_prices_within_rank_error_bound(spark):
    random = Random(1)
    prices = {
        WINTER: sorted(round(random.lognormvariate(5, 1), 1) for _ in range(60_000)),
        SPRING: [-1.0, 7.0],
    }
    rows = [("aria", day, True, price) for day in prices for price in prices[day]]
    rows += [("aria", SPRING, True, price) for price in (None, math.nan, math.inf)]
    rows += [("brill", SPRING, available, 5.0) for available in (None, False)]
    prices[None] = sorted(prices[WINTER] + prices[SPRING])

    schema = "city_slug string, snapshot_date date, available boolean, price double"
    groups = price_quantiles(frame(spark, schema, rows)).collect()
    assert len(groups) == len(prices)
    for group in groups:
        exact = prices[group.snapshot_date]
        assert (group.nights, group.min_price, group.max_price) == (
            len(exact),
            exact[0],
            exact[-1],
        )
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(exact, group[name]) + 1
            max_rank = bisect_right(exact, group[name])
            tolerance = 0.001 * len(exact) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= math.ceil(quantile * len(exact))
                <= max_rank + tolerance
            )


def test_incremental_sketches_estimate_distinct_reviewers(spark, lake):
    reviewers_by_snapshot = {
        ("aria", WINTER): range(20_000),
        ("aria", SPRING): range(10_000, 40_000),
        ("brill", SPRING): [5, 5, 2**60],
    }
    schema = (
        "city_slug string, snapshot_date date, reviewer_id bigint, listing_id bigint"
    )
    reviewers_by_group = defaultdict(list)
    for (city, day), ids in reviewers_by_snapshot.items():
        reviews = frame(
            spark, schema, [(city, day, reviewer_id, 1) for reviewer_id in [*ids, None]]
        )
        sketches = update_review_sketches(lake, reviews, Scope.snapshots((city, day)))
        for group in [
            ("snapshot", city, day),
            ("city", city, None),
            ("total", None, None),
        ]:
            reviewers_by_group[group] += ids

    estimates = {
        row[:3]: row[3:] for row in estimate_distinct_counts(sketches).collect()
    }
    assert estimates == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.05), 1)
        for group, ids in reviewers_by_group.items()
    }
