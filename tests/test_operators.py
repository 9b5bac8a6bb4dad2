"""Tests for the generic operators against brute-force Python reference implementations."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from staylake.operators.components import connected_components
from staylake.operators.dedup import first_per_key
from staylake.operators.joins import skew_join
from staylake.operators.medians import array_median, large_group_medians
from staylake.operators.nearest import NearestSearch
from staylake.operators.pairing import match_events
from staylake.operators.scd2 import Scd2
from tests.builders import AUTUMN, SPRING, SUMMER, WINTER, frame
from tests.compare import assert_same_frames, assert_same_rows, collect_sorted_rows

SCD2_SPEC = Scd2(key="id", tracked=["size"], tie_break="source")


@pytest.mark.parametrize(("data_type", "value"), [("int", 5), ("string", "five")])
def test_first_per_key_keeps_entire_row_including_nulls(spark, data_type, value):
    rows = [(1, 2, value), (1, 1, None), (None, 4, None), (None, 3, value)]
    df = frame(spark, f"key int, turn int, value {data_type}", rows).repartition(3)
    assert collect_sorted_rows(first_per_key(df, ["key"], "turn")) == [
        (None, 3, value),
        (1, 1, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left = frame(spark, "key int, a int", [(1, 1), (1, 2), (2, 3), (None, 4)])
    right = frame(spark, "key int, b int", [(1, 5), (1, 6), (3, 7), (None, 8)])
    assert_same_frames(
        skew_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_both_median_operators_return_lower_median(spark):
    rng = Random(1)
    groups = {
        "even": [1.0, 2.0, 3.0, 4.0],
        "close": [100 + rng.random() / 100 for _ in range(500)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 99) for _ in range(501)],
        "extreme": [-math.inf, 0.0, math.inf, math.inf, math.inf],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    rows += [("nan", 1.0), ("nan", math.nan), ("nan", math.nan), ("none", None)]
    expected = {name: statistics.median_low(values) for name, values in groups.items()}
    expected |= {"nan": math.nan, "none": None}

    df = frame(spark, "name string, value double", rows)
    array_result = df.groupBy("name").agg(array_median(F.collect_list("value")))
    large_group_result = large_group_medians(df, ["name"], "value").select(
        "name", "median"
    )
    assert_same_rows(array_result.collect(), expected.items())
    assert_same_rows(large_group_result.collect(), expected.items())


def test_connected_components_on_chain_star_and_random_graphs(spark, settings):
    # Keep the edges spread across partitions so no single task sees a whole component.
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, leaf) for leaf in range(1000, 1100)),
        *((rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(90)),
        (5000, 5000),
    ]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members)) for node, members in components.items() if len(members) > 1
    )

    actual = connected_components(
        frame(spark, "a bigint, b bigint", edges * 2), "a", "b"
    )
    assert collect_sorted_rows(actual) == expected


def _haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return round(2 * 6_371_000 * math.asin(math.sqrt(haversine)))


def test_nearest_search_handles_dense_clusters_duplicates_pole_and_antimeridian(spark):
    rng = Random(3)

    def sample_points(lat: float, lon: float, spread: float, count: int) -> list[tuple]:
        offsets = [(rng.random() * spread, rng.random() * spread) for _ in range(count)]
        return [(lat + dlat, lon + dlon) for dlat, dlon in offsets]

    points = [
        *[(10.0, 10.0)] * 40,
        *sample_points(10.0, 10.0, 0.00002, 40),
        *sample_points(10.0, 10.0, 0.03, 60),
        *sample_points(0.0, 179.999, 0.001, 2),
        *sample_points(0.0, -180.0, 0.001, 2),
        *[(89.999, 0.0), (89.999, 180.0), (-45.0, 0.0)],
    ]
    rng.shuffle(points)
    targets = {point_id: point for point_id, point in enumerate(points) if point_id % 4}
    expected = []
    for query_point in set(points):
        ranked = sorted(
            (_haversine_metres(query_point, point), point_id)
            for point_id, point in targets.items()
        )
        expected += [
            (*query_point, point_id, distance_m)
            for distance_m, point_id in ranked[:3]
            if distance_m <= 500
        ]

    rows = [("all", point_id, *point) for point_id, point in enumerate(points)]
    points_df = frame(
        spark, "kind string, id int, latitude double, longitude double", rows
    )
    targets_df = points_df.filter(F.col("id").isin(*targets)).withColumn(
        "target", F.struct("id")
    )
    actual = NearestSearch(["kind"], count=3, radius_m=500, batch=24).run(
        points_df, targets_df
    )
    assert collect_sorted_rows(
        actual, "latitude", "longitude", "target.id", "distance_m"
    ) == sorted(expected)


def test_match_events_finds_maximum_one_to_one_matching(spark):
    rng = Random(4)
    events = {
        event_id: (rng.randrange(3), rng.randrange(6), rng.random() < 0.5)
        for event_id in range(300)
    }
    unmatched_ends, max_pairs = defaultdict(int), 0
    for block, _, is_end in sorted(events.values()):
        if is_end:
            unmatched_ends[block] += 1
        elif unmatched_ends[block]:
            unmatched_ends[block] -= 1
            max_pairs += 1

    rows = [(event_id, *event) for event_id, event in events.items()]
    pairs_df = match_events(
        frame(spark, "id int, block int, day int, ends boolean", rows), ["block"]
    )
    pairs = collect_sorted_rows(pairs_df, "ended_id", "begun_id")
    assert (
        len({event_id for pair in pairs for event_id in pair})
        == 2 * len(pairs)
        == 2 * max_pairs
    )
    for end_id, start_id in pairs:
        (block, day, is_end), (later_block, later_day, later_is_end) = (
            events[end_id],
            events[start_id],
        )
        assert block == later_block and day < later_day and is_end and not later_is_end


def _make_observations(spark, *rows):
    df = frame(spark, "id int, day date, size int, source string", rows)
    return SCD2_SPEC.sightings(df, F.col("day"))


def test_scd2_opens_versions_only_on_change_using_null_safe_comparison(spark):
    sizes = [None, None, 2, None]
    rows = [
        (1, day, size, "a")
        for day, size in zip([WINTER, SPRING, SUMMER, AUTUMN], sizes)
    ]
    history = SCD2_SPEC.build(_make_observations(spark, *rows, (1, SPRING, 9, "b")))
    assert collect_sorted_rows(history, "valid_from", "valid_to", "size") == [
        (WINTER, SUMMER, None),
        (SUMMER, AUTUMN, 2),
        (AUTUMN, None, None),
    ]


def test_scd2_valid_from_is_inclusive_and_valid_to_is_exclusive(spark):
    history = SCD2_SPEC.build(
        _make_observations(spark, (1, SPRING, 1, "a"), (1, SUMMER, 2, "a"))
    )
    day_before_change = SUMMER - timedelta(days=1)
    expected = [(day_before_change, 1), (SUMMER, 2), (date.max, 2)]
    days = [WINTER, *(day for day, _ in expected)]
    assert (
        collect_sorted_rows(SCD2_SPEC.as_of(history, days), "as_of", "size") == expected
    )

    events = frame(spark, "id int, happened date", [(1, day) for day in [None, *days]])
    joined = SCD2_SPEC.attach(events, "happened", history)
    assert collect_sorted_rows(joined, "happened", "size") == [
        (None, None),
        (WINTER, None),
        *expected,
    ]


def test_scd2_merge_matches_full_rebuild_and_is_idempotent(spark):
    rng = Random(5)
    rows = [
        (key, day, rng.choice([1, 1, 2, None]), source)
        for key in range(60)
        for day in (WINTER, SPRING, SUMMER, AUTUMN)
        for source in rng.sample("ab", rng.randrange(3))
    ]
    observations = _make_observations(spark, *rows)
    older = observations.filter(F.col("day") < SUMMER)
    newer = observations.filter(F.col("day") >= SUMMER)
    merged = SCD2_SPEC.merge(SCD2_SPEC.build(older), newer)
    assert_same_frames(merged, SCD2_SPEC.build(observations))
    assert_same_frames(SCD2_SPEC.merge(merged, newer), merged)
