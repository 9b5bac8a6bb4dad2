"""Supply reports: location rollups, neighbourhood trends and amenity prevalence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.parsing import to_string_array
from staylake.gold.star import with_city
from staylake.operators.frames import move_columns_first, with_columns_no_pushdown
from staylake.operators.joins import skew_join
from staylake.operators.medians import large_group_medians
from staylake.operators.snapshots import join_previous_snapshot
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed

_HIERARCHY = ["country", "city_slug", "neighbourhood"]
# Indexed by the number of hierarchy columns that are rolled up.
_LEVELS = ["neighbourhood", "city", "country", "total"]


def hierarchy_totals(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up listings, hosts, rating and reviews at each ``level`` from neighbourhood to total."""
    level = F.get(F.lit(_LEVELS), F.bit_count(F.grouping_id()))
    totals = (
        with_city(facts.drop("city"), cities)
        .rollup(*_HIERARCHY)
        .agg(
            level.alias("level"),
            F.count_distinct("listing_id").alias("listings"),
            F.count_distinct("host_key").alias("hosts"),
            F.avg("review_scores_rating").alias("avg_rating"),
            F.sum("number_of_reviews").alias("total_reviews"),
        )
    )
    return move_columns_first(totals, ["level"])


def neighbourhood_changes(facts: DataFrame, timeline: DataFrame) -> DataFrame:
    """Compare each neighbourhood's listing count and median price with the previous snapshot."""
    facts_with_neighbourhood = facts.filter(F.col("neighbourhood").isNotNull())
    metrics = large_group_medians(
        facts_with_neighbourhood, [*SNAPSHOT_KEY, "neighbourhood"], "price"
    ).withColumnsRenamed({"rows": "listings", "median": "median_price"})
    growth = F.try_divide(
        F.col("listings") - F.col("previous_listings"), "previous_listings"
    )
    return (
        join_previous_snapshot(
            metrics, timeline, ["neighbourhood"], ["listings", "median_price"]
        )
        .fillna(0, ["listings", "previous_listings"])
        .select(
            *SNAPSHOT_KEY,
            "neighbourhood",
            "previous_date",
            "listings",
            "previous_listings",
            growth.alias("listing_growth"),
            "median_price",
            "previous_median_price",
            F.try_divide("median_price", "previous_median_price").alias("price_ratio"),
        )
    )


def amenity_shares(properties: DataFrame) -> DataFrame:
    """Compute the listing count, ``share`` and mean price per snapshot and amenity.

    The denominator counts listings whose amenities parse as an array, including empty arrays.
    """
    parsed = with_columns_no_pushdown(
        properties, {"amenities": to_string_array("amenities")}
    )
    normalized_names = F.transform(
        F.array_compact("amenities"), lambda name: F.lower(F.trim(name))
    )
    # Add an empty-string sentinel to every parsed array; its count is the share denominator.
    amenity = F.explode(F.array_union(normalized_names, F.lit([""]))).alias("amenity")
    counts = checkpointed(
        parsed.select(*SNAPSHOT_KEY, "price", amenity)
        .groupBy(*SNAPSHOT_KEY, "amenity")
        .agg(F.count("*").alias("listings"), F.avg("price").alias("avg_price"))
    )
    is_sentinel = F.col("amenity") == ""
    denominators = counts.filter(is_sentinel).select(
        *SNAPSHOT_KEY, F.col("listings").alias("readable")
    )
    share = (F.col("listings") / F.col("readable")).alias("share")
    return skew_join(counts.filter(~is_sentinel), denominators, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY, "amenity", "listings", share, "avg_price"
    )
