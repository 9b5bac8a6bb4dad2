"""Record linkage for homes that were delisted and then relisted under a new listing id.

A removed listing matches one added later if they agree on all attributes of a rule.
:data:`NEARBY_RULES` apply to nearby listings, even across city boundaries. :data:`CITY_RULES` are
then applied to the remaining unmatched listings, at any distance within a city.

Listings with equal attributes within the distance limit, such as rooms in a hotel, are equally good
candidates, so they are matched one-to-one without pairwise comparison. If a block is so dispersed
that some of these pairs exceed the limit, each addition is tried with its nearest removal first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.geo import AXES, distance, is_valid_coordinate, position
from staylake.functions.parsing import to_decimal, to_id, to_string_array
from staylake.functions.text import jaccard_similarity, words
from staylake.operators.components import connected_components
from staylake.operators.frames import union_all, with_columns_no_pushdown
from staylake.operators.joins import skew_join
from staylake.operators.nearest import COORDINATE_COLUMNS, NearestSearch
from staylake.operators.pairing import match_events
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed

# Published coordinates are offset by up to 150 m from the true location, independently per listing.
MAX_DISTANCE_M = 300

# Promotional words that hosts add to the titles of new listings.
PROMOTION_WORDS = ["new", "newly", "brand", "just", "listed", "relisted"]

# With four grids offset by a quarter cell, any two points within range share a cell in some grid.
_NUM_GRIDS = len(AXES) + 1
# Match methods rank in ascending order: distance matching first, then each grid by index.
_MATCH_BY_DISTANCE = -1
_BLOCKING_KEY = ["rule", "traits"]


@dataclass(frozen=True)
class MatchRule:
    """Attributes that identify a home within ``within_m`` metres, or city-wide if that is None."""

    traits: Sequence[str]
    within_m: int | None = MAX_DISTANCE_M

    @property
    def name(self) -> str:
        return "+".join(self.traits)


# In priority order, strongest evidence first. With equal attributes, closer candidates rank higher.
NEARBY_RULES = [
    *(
        MatchRule(["title", "host", "layout", "amenities"], radius_m)
        for radius_m in (20, 75, MAX_DISTANCE_M)
    ),
    MatchRule(["licence", "title"]),
    MatchRule(["licence", "layout"]),
    MatchRule(["title", "amenities"]),
    MatchRule(["title", "host"]),
    MatchRule(["title", "layout"]),
    MatchRule(["host", "layout", "amenities"]),
]
CITY_RULES = [
    MatchRule(["licence", "title"], within_m=None),
    MatchRule(["licence", "layout"], within_m=None),
    MatchRule(["title", "host", "amenities"], within_m=None),
]


def find_relistings(listings: DataFrame) -> DataFrame:
    """Return one row per relisting, with its previous listing, match details and ``home_id``.

    ``home_id`` is the home's first listing id, even if it was relisted several times.
    """
    links = _link_mutual_best_matches(_removal_and_addition_events(listings))
    components = connected_components(links, "listing_id", "previous_listing_id")
    component_window = Window.partitionBy("component").orderBy("relisted_on")
    home_id = F.first("previous_listing_id").over(component_window).alias("home_id")
    return links.join(components, links.listing_id == components.node).select(
        home_id, *links.columns
    )


def with_home_id(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``home_id`` from the :func:`find_relistings` links, defaulting to the listing id."""
    joined = df.join(links.select("listing_id", "home_id"), "listing_id", "left")
    return joined.withColumn("home_id", F.coalesce("home_id", "listing_id"))


def _removal_and_addition_events(listings: DataFrame) -> DataFrame:
    """Return the last observation of each removed listing and the first of each added listing."""
    listing_window = Window.partitionBy("id").orderBy("snapshot_date", "city_slug")
    unbounded_window = listing_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    snapshot_date = F.col("snapshot_date")
    previous_date = F.lag("snapshot_date").over(listing_window)
    is_last = (
        snapshot_date == F.max(snapshot_date).over(unbounded_window)
    ) & ~snapshot_date.eqNullSafe(previous_date)
    city_date_ranges = listings.groupBy("city_slug").agg(
        F.min(snapshot_date).alias("start"), F.max(snapshot_date).alias("end")
    )
    removal_flags = F.array(
        F.when(F.col("is_first") & (snapshot_date > F.col("start")), False),
        F.when(F.col("is_last") & (snapshot_date < F.col("end")), True),
    )
    observations = listings.withColumns(
        {"is_first": previous_date.isNull(), "is_last": is_last}
    )
    events = skew_join(
        observations.filter("is_first OR is_last"), city_date_ranges, ["city_slug"]
    ).withColumn("ends", F.explode(F.array_compact(removal_flags)))
    attributes = _match_attributes()
    return with_columns_no_pushdown(events, attributes).select(
        "id", *SNAPSHOT_KEY, "ends", *attributes
    )


def _match_attributes() -> dict[str, Column]:
    """Build the attributes that are stable across relistings. Uninformative values become null."""
    point = to_decimal("latitude"), to_decimal("longitude")
    title = F.array_except(words("name"), F.lit(PROMOTION_WORDS))
    amenities = F.sort_array(F.array_distinct(to_string_array("amenities")))
    return {
        **dict(zip(COORDINATE_COLUMNS, point)),
        "at": F.when(is_valid_coordinate(*point), position(*point)),
        "title": F.when(F.size(title) > 0, title),
        "host": to_id("host_id"),
        "layout": F.concat(
            F.lower("room_type"), F.lit("/"), F.col("accommodates").cast("string")
        ),
        "amenities": F.when(F.size(amenities) > 0, F.xxhash64(amenities)),
        # A value with no non-zero digit is a placeholder, such as "Exempt", not a licence number.
        "licence": F.when(F.col("license").rlike("[1-9]"), F.upper(F.trim("license"))),
    }


def _link_mutual_best_matches(events: DataFrame) -> DataFrame:
    """Link mutual best matches, iterating while any listing loses its candidate to another."""
    links = []
    for rules in (NEARBY_RULES, CITY_RULES):
        converged = False
        while not converged:
            events = checkpointed(events)
            candidates = checkpointed(_propose_matches(events, rules))
            links.append(candidates.filter("accepted").drop("accepted", "was_nearest"))
            candidate_events = candidates.selectExpr(
                "*",
                "stack(2, previous_listing_id, true, listing_id, false) AS (id, ends)",
            )
            # Matching a removal to its nearest addition may have left other additions unmatched.
            is_unresolved = (~F.bool_or("accepted") | F.bool_or("was_nearest")).alias(
                "is_open"
            )
            converged = (
                candidate_events.groupBy("id", "ends")
                .agg(is_unresolved)
                .filter("is_open")
                .isEmpty()
            )
            events = events.join(
                candidate_events.filter("accepted"), ["id", "ends"], "left_anti"
            )
    return union_all(links)


def _propose_matches(events: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Generate candidate pairs for all rules, flagging mutual best matches as ``accepted``."""
    blocking_keys = F.array(
        *(_blocking_key(rule_index, rule) for rule_index, rule in enumerate(rules))
    )
    keyed_events = events.withColumnRenamed("snapshot_date", "day").select(
        "id",
        "city_slug",
        "day",
        "ends",
        "at",
        *COORDINATE_COLUMNS,
        F.inline(F.array_compact(blocking_keys)),
    )
    pairs = checkpointed(_with_match_details(_match_within_cells(keyed_events), events))
    is_too_far = (F.col("distance_m") > F.col("within_m")).eqNullSafe(True)
    distant_pairs = pairs.filter(is_too_far & (F.col("within_m") == MAX_DISTANCE_M))
    pairs = pairs.filter(~is_too_far)
    if not distant_pairs.isEmpty():
        nearest_pairs = _match_mutual_nearest(
            skew_join(
                keyed_events,
                distant_pairs.select(*_BLOCKING_KEY),
                _BLOCKING_KEY,
                "left_semi",
            )
        )
        pairs = pairs.unionByName(_with_match_details(nearest_pairs, events))

    def is_best_match_for(id_column: str) -> Column:
        match_rank = F.struct("rule", "way")
        return match_rank == F.min(match_rank).over(Window.partitionBy(id_column))

    return pairs.select(
        F.col("begun_id").alias("listing_id"),
        F.col("ended_id").alias("previous_listing_id"),
        "new.city_slug",
        F.col("old.snapshot_date").alias("last_seen"),
        F.col("new.snapshot_date").alias("relisted_on"),
        F.get(F.lit([rule.name for rule in rules]), "rule").alias("matched_on"),
        "distance_m",
        jaccard_similarity("old.title", "new.title").alias("title_similarity"),
        (F.col("old.host") == F.col("new.host")).alias("same_host"),
        (is_best_match_for("ended_id") & is_best_match_for("begun_id")).alias(
            "accepted"
        ),
        (F.col("way") == _MATCH_BY_DISTANCE).alias("was_nearest"),
    )


def _blocking_key(rule_index: int, rule: MatchRule) -> Column:
    """Build a blocking key from a rule's attributes. Null if any required attribute is missing."""
    required_columns = [*rule.traits, "at"] if rule.within_m else rule.traits
    key = F.struct(F.lit(rule_index), F.lit(rule.within_m), F.xxhash64(*rule.traits))
    typed_key = key.cast("struct<rule: int, within_m: int, traits: bigint>")
    return F.when(
        F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_columns)),
        typed_key,
    )


def _match_within_cells(keyed_events: DataFrame) -> DataFrame:
    """Pair events by blocking key within each grid cell or city. ``way`` is the grid index."""
    cell_exprs = [
        f"floor((at.{axis} + way * within_m) / ({_NUM_GRIDS} * within_m))"
        for axis in AXES
    ]
    area_expr = (
        f"if(isnull(within_m), xxhash64(city_slug), xxhash64({', '.join(cell_exprs)}))"
    )
    grid_index = F.expr(
        f"explode(sequence(0, if(isnull(within_m), 0, {_NUM_GRIDS - 1})))"
    )
    cell_events = keyed_events.withColumn("way", grid_index).withColumn(
        "area", F.expr(area_expr)
    )
    cell_events = cell_events.withColumn(
        "kind", F.struct(*_BLOCKING_KEY, "within_m", "way")
    )
    return match_events(cell_events, ["area", "kind"]).select(
        "kind.*", "ended_id", "begun_id"
    )


def _match_mutual_nearest(keyed_events: DataFrame) -> DataFrame:
    """Find each addition's nearest earlier removal, then keep the nearest addition per removal."""
    group_key = [*_BLOCKING_KEY, "within_m", "arrived_on"]
    additions = keyed_events.filter("NOT ends").withColumnRenamed("day", "arrived_on")
    addition_dates = additions.select(*_BLOCKING_KEY, "arrived_on").distinct()
    is_added_later = F.expr("day < arrived_on")
    removals = skew_join(
        keyed_events.filter("ends"),
        addition_dates,
        _BLOCKING_KEY,
        condition=is_added_later,
    )
    targets = checkpointed(removals.withColumn("target", F.struct("id")))
    nearest_removals = NearestSearch(group_key, 1, MAX_DISTANCE_M).run(
        additions, targets
    )
    return (
        skew_join(additions, nearest_removals, [*COORDINATE_COLUMNS, *group_key])
        .groupBy(*_BLOCKING_KEY, "within_m", F.col("target.id").alias("ended_id"))
        .agg(F.min(F.struct("distance_m", "arrived_on", "id"))["id"].alias("begun_id"))
        .withColumn("way", F.lit(_MATCH_BY_DISTANCE))
    )


def _with_match_details(pairs: DataFrame, events: DataFrame) -> DataFrame:
    details = F.struct(*SNAPSHOT_KEY, "at", "title", "host")
    removals = events.filter("ends").select(
        F.col("id").alias("ended_id"), details.alias("old")
    )
    additions = events.filter("NOT ends").select(
        F.col("id").alias("begun_id"), details.alias("new")
    )
    joined = pairs.join(removals, "ended_id").join(additions, "begun_id")
    return joined.withColumn(
        "distance_m", F.round(distance("old.at", "new.at")).cast("int")
    )
