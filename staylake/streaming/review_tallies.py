"""Exact weekly review counts, deduplicated because every snapshot resends all earlier reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import week_start
from staylake.silver.cleaning import parse_valid_rows

WEEK_KEY = ["city_slug", "week_start"]
REVIEW_KEY = [*WEEK_KEY, "id", "listing_id"]


def deliveries(raw_reviews: DataFrame) -> DataFrame:
    """Return the city, week, review ID and listing ID of each raw row where all four are valid."""
    valid_reviews = parse_valid_rows(raw_reviews, "reviews").filter(
        F.col("date").isNotNull()
    )
    return valid_reviews.withColumn("week_start", week_start("date")).select(
        *REVIEW_KEY
    )


def compute_weekly_counts(delivery_counts: DataFrame) -> DataFrame:
    """Count deliveries, distinct reviews and distinct listings per city and week."""
    return delivery_counts.groupBy(*WEEK_KEY).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count_distinct("id").alias("reviews"),
        F.count_distinct("listing_id").alias("listings"),
    )
