"""Data marts and the monitoring summary.

Listings are unique within a snapshot, so a row count gives the number of distinct listings without
the extra shuffle of a distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import utc_now
from staylake.functions.numbers import (
    rounded_decimal_mean,
    rounded_integer_mean,
    rounded_percent,
)
from staylake.schema import SNAPSHOT_KEY

# Maps each count column in the neighbourhood mart to its room type, as spelled in the source data.
ROOM_TYPE_COUNTS = {
    "entire_home_listings": "Entire home/apt",
    "private_room_listings": "Private room",
    "shared_room_listings": "Shared room",
}

# Fact and property columns required by the two marts.
LISTING_COLUMNS = [
    *SNAPSHOT_KEY,
    "host_key",
    "location_key",
    "city",
    "neighbourhood",
    "review_scores_rating",
    "review_scores_cleanliness",
    "number_of_reviews",
    "availability_365",
    "room_type",
    "accommodates",
]

_HOST_PROFILE_COLUMNS = [
    "host_id",
    "host_name",
    "is_superhost",
    "host_since",
    "host_response_rate_pct",
    "host_acceptance_rate_pct",
]


def build_neighbourhood_mart(enriched: DataFrame) -> DataFrame:
    """Aggregate supply, ratings, availability, superhosts and room types per snapshot and neighbourhood."""
    listing_count = F.count("*")
    superhost_count = F.count_if("is_superhost")
    room_type_counts = [
        F.count_if(F.col("room_type") == room_type).alias(name)
        for name, room_type in ROOM_TYPE_COUNTS.items()
    ]
    return enriched.groupBy(*SNAPSHOT_KEY, "neighbourhood", "city", "country").agg(
        listing_count.alias("total_listings"),
        rounded_decimal_mean("review_scores_rating", 2).alias("avg_rating"),
        rounded_decimal_mean("review_scores_cleanliness", 2).alias(
            "avg_cleanliness_score"
        ),
        rounded_integer_mean("availability_365", 0).alias("avg_availability_days"),
        F.sum("number_of_reviews").alias("total_reviews"),
        superhost_count.alias("superhost_listings"),
        rounded_percent(superhost_count, listing_count, 1).alias("superhost_pct"),
        *room_type_counts,
    )


def build_host_mart(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Aggregate portfolio size, rating, reviews and availability per snapshot and host.

    ``listings`` are facts with their property attributes. They are aggregated before joining the
    host dimension, so the join is one-to-one regardless of how many listings a host has.
    """
    join_keys = [*SNAPSHOT_KEY, "host_key"]
    host_metrics = listings.groupBy(*join_keys, "city").agg(
        F.count("*").alias("total_listings"),
        rounded_decimal_mean("review_scores_rating", 2).alias("avg_rating"),
        F.sum("number_of_reviews").alias("total_reviews"),
        rounded_integer_mean("availability_365", 0).alias("avg_availability_days"),
        F.max("accommodates").alias("max_accommodates"),
    )
    return (
        hosts.select(*join_keys, *_HOST_PROFILE_COLUMNS)
        .join(host_metrics, join_keys)
        .drop("host_key")
    )


def compute_fact_completeness(facts: DataFrame) -> DataFrame:
    """Compute fact row counts and completeness per snapshot, with a measurement timestamp."""
    row_count = F.count("*")
    rated_count = F.count("review_scores_rating")
    return facts.groupBy(*SNAPSHOT_KEY, "city").agg(
        row_count.alias("total_rows"),
        rated_count.alias("rows_with_rating"),
        F.count("neighbourhood").alias("rows_with_neighbourhood"),
        rounded_percent(rated_count, row_count, 2).alias("rating_completeness_pct"),
        rounded_integer_mean("availability_365", 1).alias("avg_availability"),
        rounded_integer_mean("number_of_reviews", 1).alias("avg_reviews"),
        utc_now().alias("measured_at"),
    )
