"""Histories and changes between snapshots, computed directly from a landing folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.gold.landed import read_snapshots
from staylake.gold.queries import dim_host, dim_property
from staylake.history import movements
from staylake.history.hosts import build_host_versions
from staylake.history.properties import (
    PROPERTY_SCD2,
    TRACKED_COLUMNS,
    build_property_versions,
)
from staylake.operators.snapshots import dated, latest_per_key, build_timeline
from staylake.silver.queries import clean_calendar, clean_listings, clean_reviews

REPORTING_DATES = (
    date(2025, 3, 31),
    date(2025, 8, 15),
    date(2025, 12, 31),
    date(2026, 6, 30),
)


def property_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all property versions with their validity periods."""
    return build_property_versions(dim_property(spark, folder))


def property_as_of(
    spark: SparkSession, folder: str, *, days: Sequence[date] = REPORTING_DATES
) -> DataFrame:
    """Return the point-in-time version of every property known as of each reporting date."""
    versions = PROPERTY_SCD2.as_of(property_history(spark, folder), days)
    return versions.select(
        "as_of", "listing_id", "version_id", "valid_from", "valid_to", *TRACKED_COLUMNS
    )


def reviews_at_property_version(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate reviews and join each to the property version valid on its review date."""
    reviews = latest_per_key(clean_reviews(spark, folder), "id").select(
        F.col("id").alias("review_id"), "listing_id", F.col("date").alias("review_date")
    )
    joined = PROPERTY_SCD2.attach(
        reviews, "review_date", property_history(spark, folder)
    )
    return joined.select(
        *reviews.columns,
        "version_id",
        "valid_from",
        "price_tier",
        "room_type",
        "accommodates",
    )


def property_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return each change to a tracked property attribute, with its date and old and new values."""
    return PROPERTY_SCD2.changes(property_history(spark, folder))


def price_tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count listings entering, leaving or moving between price tiers in consecutive snapshots."""
    timeline = build_timeline(read_snapshots(spark, folder))
    return movements.tier_transitions(dated(dim_property(spark, folder)), timeline)


def host_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each host's periods in a city with unchanged superhost status and response time."""
    return build_host_versions(
        dated(dim_host(spark, folder)), build_timeline(read_snapshots(spark, folder))
    )


def listing_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, returned, retained and removed listings per snapshot."""
    return movements.compute_churn(clean_listings(spark, folder))


def calendar_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count likely bookings, reopenings and price changes per listing between consecutive calendars."""
    return movements.night_changes(clean_calendar(spark, folder))
