"""Tests for text, date, key, numeric and distance column expressions."""

from __future__ import annotations

import hashlib
import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from staylake.functions import dates, geo, numbers, text
from staylake.functions.keys import surrogate_key
from staylake.gold.pricing import price_tier
from tests.builders import frame
from tests.compare import assert_same_rows, collect_sorted_rows


def _assert_maps(spark, data_type: str, transform, expected: dict) -> None:
    df = frame(spark, f"value {data_type}", [(value,) for value in expected])
    assert_same_rows(df.select("value", transform("value")).collect(), expected.items())


def test_title_case_treats_only_spaces_as_word_boundaries(spark):
    expected = {
        "  ÎLE-on-SEA  east ": "Île-on-sea  East",
        "o'connor st": "O'connor St",
        "\tdocks\n": "\tdocks\n",
        "  ": "",
        None: None,
    }
    _assert_maps(spark, "string", text.title_case, expected)


def test_blank_to_null_converts_blanks_without_trimming_other_strings(spark):
    expected = {"": None, "  ": None, " Ode ": " Ode ", "\t": "\t", None: None}
    _assert_maps(spark, "string", text.blank_to_null, expected)


def test_out_of_range_dates_format_as_null(spark):
    expected = {
        date(1899, 12, 31): None,
        date(1900, 1, 1): "1900-01-01",
        date(2099, 12, 31): "2099-12-31",
        date(2100, 1, 1): None,
    }
    _assert_maps(spark, "date", dates.plausible_iso_text, expected)


def test_weeks_start_on_monday(spark):
    monday = date(2025, 12, 29)
    _assert_maps(
        spark, "date", dates.week_start, {monday: monday, date(2026, 1, 4): monday}
    )


def test_utc_now_ignores_session_time_zone(spark):
    [(now,)] = collect_sorted_rows(spark.range(1).select(dates.utc_now()))
    assert abs(now - datetime.now(UTC).replace(tzinfo=None)) < timedelta(minutes=5)


def test_price_tier_lower_bounds_are_inclusive(spark):
    expected = {
        -1.0: "budget",
        99.99: "budget",
        100.0: "mid-range",
        200.0: "premium",
        399.99: "premium",
        400.0: "luxury",
        math.nan: "luxury",
        None: "unknown",
    }
    _assert_maps(spark, "double", price_tier, expected)


def test_surrogate_key_is_null_if_any_input_is_null(spark):
    day = date(2026, 2, 13)
    df = frame(spark, "id bigint, day date", [(42, day), (None, day)])
    digest = hashlib.md5(b"42|2026-02-13").hexdigest()
    assert collect_sorted_rows(df.select(surrogate_key("id", "day"))) == [
        (None,),
        (digest,),
    ]


def test_rounded_ratio_supports_half_up_and_half_even(spark):
    ratios = frame(
        spark, "a bigint, b bigint", [(1, 8), (3, 8), (-1, 8), (5, 0)]
    ).select(
        "a",
        numbers.rounded_ratio("a", "b", 2),
        numbers.rounded_ratio("a", "b", 2, half_even=True),
    )
    expected = [(-1, -0.13, -0.12), (1, 0.13, 0.12), (3, 0.38, 0.38), (5, None, None)]
    assert collect_sorted_rows(ratios) == expected


def test_decimal_mean_is_exact_and_handles_extreme_values(spark):
    groups = {
        "half": [4.83, 4.84, None],
        "nan": [1.0, math.nan],
        "huge": [1e300],
        "none": [None],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = frame(spark, "name string, value double", rows)
    means = df.groupBy("name").agg(numbers.rounded_decimal_mean("value", 2))
    expected = {"half": 4.84, "nan": math.nan, "huge": 1e300, "none": None}
    assert_same_rows(means.collect(), expected.items())


@pytest.mark.parametrize(
    ("start", "end", "degrees"),
    [((0, 179.5), (0, -179.5), 1), ((89, 0), (89, 180), 2), ((0, 0), (0, 180), 180)],
)
def test_distance_handles_antimeridian_and_poles(spark, start, end, degrees):
    metres = geo.distance(
        geo.position(*map(F.lit, start)), geo.position(*map(F.lit, end))
    )
    expected = math.radians(degrees) * geo.EARTH_RADIUS_M
    assert spark.range(1).select(metres).first()[0] == pytest.approx(expected)
