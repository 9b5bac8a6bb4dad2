"""Silver tables computed directly from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import date_key, plausible_iso_text
from staylake.functions.parsing import to_decimal, to_flag, to_id, to_percent
from staylake.operators.frames import move_columns_first
from staylake.schema import SNAPSHOT_KEY
from staylake.silver.cleaning import clean_table
from staylake.silver.rules import RULES
from staylake.sources.landing import Landing


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed listings that pass the id and price checks, one per snapshot and id."""
    listings = clean_table(Landing(spark, folder).raw("listings"), "listings")
    return move_columns_first(listings, [*SNAPSHOT_KEY, "row_id"])


def clean_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed calendar rows, one per snapshot, listing and date."""
    return clean_table(Landing(spark, folder).raw("calendar"), "calendar")


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed reviews with a non-null listing id, one per snapshot and review id."""
    return clean_table(Landing(spark, folder).raw("reviews"), "reviews")


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ids, counts, decimals, prices and rates of each raw listing."""
    return _read_unvalidated_listings(spark, folder).select(
        "row_id",
        F.col("id").alias("listing_id"),
        to_id("host_id").alias("host_id"),
        "accommodates",
        "maximum_nights",
        "bathrooms",
        to_decimal("latitude").alias("latitude"),
        "price",
        to_percent("host_response_rate").alias("host_response_rate_pct"),
    )


def parse_dates_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dates and t/f flags of each raw listing."""
    return _read_unvalidated_listings(spark, folder).select(
        "row_id",
        "last_scraped",
        "host_since",
        "first_review",
        "last_review",
        plausible_iso_text("host_since").alias("host_since_text"),
        date_key("last_scraped").alias("date_key"),
        "instant_bookable",
        "has_availability",
        to_flag("host_is_superhost").alias("is_superhost"),
    )


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the neighbourhood, room type, property type and host name of each raw listing."""
    return _read_unvalidated_listings(spark, folder).select(
        "row_id",
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        "room_type",
        "property_type",
        "host_name",
    )


def _read_unvalidated_listings(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).raw("listings").withColumns(RULES["listings"].values)
