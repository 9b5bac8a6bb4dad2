"""Suggest neighbourhoods for listings that fail a data quality check because theirs is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.geo import is_valid_coordinate
from staylake.functions.parsing import to_decimal
from staylake.functions.text import blank_to_null
from staylake.operators.dedup import top_per_key
from staylake.operators.joins import skew_join
from staylake.operators.nearest import COORDINATE_COLUMNS, NearestSearch
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed

NUM_NEIGHBOURS = 5
RADIUS_M = 1000

_LOCATION_KEY = [*SNAPSHOT_KEY, *COORDINATE_COLUMNS]


def suggest_neighbourhoods(
    listings: DataFrame, num_neighbours: int = NUM_NEIGHBOURS, radius_m: int = RADIUS_M
) -> DataFrame:
    """Suggest a neighbourhood for each listing without one, by a k-nearest-neighbours vote.

    Ties are broken by distance to the nearest neighbour, then by name. The suggestion is null if a
    listing has no valid coordinates, or no labelled neighbour within ``radius_m`` in its snapshot.
    """
    locations = checkpointed(
        listings.select(
            *SNAPSHOT_KEY,
            "id",
            blank_to_null("neighbourhood_cleansed").alias("neighbourhood"),
            *(to_decimal(name).alias(name) for name in COORDINATE_COLUMNS),
        )
    )
    unlabelled = locations.filter(F.isnull("neighbourhood")).drop("neighbourhood")
    labelled = locations.filter(
        F.isnotnull("neighbourhood") & is_valid_coordinate(*COORDINATE_COLUMNS)
    )
    neighbours = NearestSearch(SNAPSHOT_KEY, num_neighbours, radius_m).run(
        unlabelled.filter(is_valid_coordinate(*COORDINATE_COLUMNS)),
        labelled.withColumn("target", F.struct("id", "neighbourhood")),
    )
    vote_counts = neighbours.groupBy(*_LOCATION_KEY, "target.neighbourhood").agg(
        F.count("*").alias("votes"), F.min("distance_m").alias("distance_m")
    )
    suggestions = top_per_key(
        vote_counts, _LOCATION_KEY, [F.desc("votes"), "distance_m", "neighbourhood"], 1
    )
    return skew_join(unlabelled, suggestions, _LOCATION_KEY, "left").select(
        *SNAPSHOT_KEY,
        F.col("id").alias("listing_id"),
        "neighbourhood",
        "votes",
        "distance_m",
    )
