"""Denormalized listing view: facts joined with property, host and location attributes.

Host and location keys repeat across snapshots, so every join key includes the snapshot.
Otherwise the joins would fan out, duplicating the facts for each additional snapshot loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staylake.gold import star
from staylake.operators.joins import skew_join
from staylake.schema import SNAPSHOT_KEY

_FACT_COLUMNS = [
    "listing_id",
    "fact_key",
    "city",
    "neighbourhood",
    "review_scores_rating",
    "review_scores_cleanliness",
    "review_scores_location",
    "number_of_reviews",
    "availability_365",
    "availability_30",
    "calculated_host_listings_count",
]
_PROPERTY_COLUMNS = [
    "property_type",
    "room_type",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "beds",
    "price_tier",
    "minimum_nights",
    "instant_bookable",
]
_HOST_COLUMNS = [
    "host_id",
    "host_name",
    "is_superhost",
    "host_response_rate_pct",
    "host_acceptance_rate_pct",
    "host_since",
]
_LOCATION_COLUMNS = ["country", "latitude", "longitude"]
_DIMENSION_COLUMNS = {
    "property": _PROPERTY_COLUMNS,
    "host": _HOST_COLUMNS,
    "location": _LOCATION_COLUMNS,
}
_ENRICHED_COLUMNS = [
    *SNAPSHOT_KEY,
    *_FACT_COLUMNS,
    *_PROPERTY_COLUMNS,
    *_HOST_COLUMNS,
    *_LOCATION_COLUMNS,
]


def with_properties(facts: DataFrame, properties: DataFrame) -> DataFrame:
    """Join property attributes onto the facts."""
    return _join_dimension(
        facts, _prevent_broadcast(properties), "property_key", _PROPERTY_COLUMNS
    )


def with_hosts_and_locations(
    facts: DataFrame, hosts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join host and location attributes onto the facts."""
    enriched = _join_dimension(
        facts, _prevent_broadcast(hosts), "host_key", _HOST_COLUMNS
    )
    return _join_dimension(enriched, locations, "location_key", _LOCATION_COLUMNS)


def enriched_from_star(
    facts: DataFrame, properties: DataFrame, hosts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one denormalized row per fact, with null columns for any unmatched dimension."""
    enriched = with_properties(facts, properties)
    return with_hosts_and_locations(enriched, hosts, locations).select(
        *_ENRICHED_COLUMNS
    )


def enriched_sql(staging_schema: str) -> str:
    """Return the SQL for the enriched view over the catalog's staging models."""
    joins = [
        f"LEFT JOIN (SELECT {', '.join([*SNAPSHOT_KEY, f'{name}_key', *columns])}"
        f" FROM {staging_schema}.stg_dim_{name}) USING ({', '.join(SNAPSHOT_KEY)}, {name}_key)"
        for name, columns in _DIMENSION_COLUMNS.items()
    ]
    return f"SELECT {', '.join(_ENRICHED_COLUMNS)} FROM {staging_schema}.stg_fact_listings {' '.join(joins)}"


def enriched_from_silver(
    listings: DataFrame, prices: DataFrame | None, cities: DataFrame | None
) -> DataFrame:
    """Build the enriched view directly from silver, where fact and property columns share a row."""
    enriched = enrich_listings_with_hosts(listings, prices, cities).drop("country")
    locations = star.build_location_dimension(listings, cities)
    return _join_dimension(
        enriched, locations, "location_key", _LOCATION_COLUMNS
    ).select(*_ENRICHED_COLUMNS)


def enrich_listings_with_hosts(
    listings: DataFrame,
    prices: DataFrame | None = None,
    cities: DataFrame | None = None,
) -> DataFrame:
    """Build enriched rows without neighbourhood coordinates, joining only the host dimension."""
    grain = star.build_listing_grain(listings, prices, cities)
    return _join_dimension(
        grain, star.build_host_dimension(listings), "host_key", _HOST_COLUMNS
    )


def _prevent_broadcast(dimension: DataFrame) -> DataFrame:
    """Hint a sort-merge join.

    Based on file size, Spark would broadcast a million rows that take hundreds of MB in memory.
    """
    return dimension.hint("merge")


def _join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    join_keys = [*SNAPSHOT_KEY, key]
    return skew_join(facts, dimension.select(*join_keys, *columns), join_keys, "left")
