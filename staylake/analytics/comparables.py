"""Price comparables: the nearest priced listings of the same room type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.geo import is_valid_coordinate
from staylake.functions.parsing import to_decimal
from staylake.operators.joins import skew_join
from staylake.operators.nearest import COORDINATE_COLUMNS, NearestSearch
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed

NUM_COMPARABLES = 5
RADIUS_M = 1000

_MARKET_KEY = [*SNAPSHOT_KEY, "room_type"]


def find_comparables(
    priced_listings: DataFrame, count: int = NUM_COMPARABLES, radius_m: int = RADIUS_M
) -> DataFrame:
    """Find each listing's ``count`` nearest comparables within ``radius_m``.

    Distance ties are broken by lowest id.
    """
    valid_listings = checkpointed(
        priced_listings.select(
            *_MARKET_KEY,
            "id",
            "price",
            *(to_decimal(name).alias(name) for name in COORDINATE_COLUMNS),
        )
        .filter(F.col("room_type").isNotNull())
        .filter(is_valid_coordinate(*COORDINATE_COLUMNS))
    )
    targets = valid_listings.filter(F.isnotnull("price")).withColumn(
        "target", F.struct("id", "price")
    )
    # Fetch one extra neighbour because the results for a location can include the listing itself.
    neighbours = (
        NearestSearch(_MARKET_KEY, count + 1, radius_m)
        .run(valid_listings, targets)
        .groupBy(*_MARKET_KEY, *COORDINATE_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "target"))).alias(
                "neighbours"
            )
        )
    )
    neighbours_excluding_self = F.filter(
        "neighbours", lambda neighbour: neighbour.target.id != F.col("id")
    )
    return (
        skew_join(valid_listings, neighbours, [*_MARKET_KEY, *COORDINATE_COLUMNS])
        .select(
            "*",
            F.posexplode(F.slice(neighbours_excluding_self, 1, count)).alias(
                "position", "nearest"
            ),
        )
        .select(
            *SNAPSHOT_KEY,
            F.col("id").alias("listing_id"),
            (F.col("position") + 1).alias("comparable_rank"),
            F.col("nearest.target.id").alias("comparable_id"),
            "nearest.distance_m",
            "price",
            F.col("nearest.target.price").alias("comparable_price"),
        )
    )
