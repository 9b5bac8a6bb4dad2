"""Prices and star schema tables computed directly from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.gold import star
from staylake.gold.landed import read_priced_listings, read_prices
from staylake.schema import SNAPSHOT_KEY
from staylake.silver.queries import clean_listings
from staylake.sources.landing import Landing


def calendar_price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median price of available calendar nights per listing and snapshot."""
    return read_prices(spark, folder).filter(F.col("priced_days") > 0)


def priced_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing's listed price, gold price and price source."""
    return read_priced_listings(spark, folder).select(
        *SNAPSHOT_KEY,
        F.col("id").alias("listing_id"),
        "listed_price",
        "price",
        "price_source",
    )


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from listing scrape dates."""
    return star.build_date_dimension(clean_listings(spark, folder))


def dim_host(spark: SparkSession, folder: str) -> DataFrame:
    """Build the host dimension, parsing the superhost flag and response rates."""
    return star.build_host_dimension(clean_listings(spark, folder))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Build the location dimension with country, city, neighbourhood and coordinates."""
    cities = Landing(spark, folder).table("cities")
    return star.build_location_dimension(clean_listings(spark, folder), cities)


def dim_property(spark: SparkSession, folder: str) -> DataFrame:
    """Build the property dimension with each listing's attributes and price tier."""
    listing_grain = star.build_listing_grain(
        clean_listings(spark, folder), read_prices(spark, folder)
    )
    return star.build_property_dimension(listing_grain)


def fact_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table: one row per listing and snapshot, with measures and dimension keys."""
    cities = Landing(spark, folder).table("cities")
    listing_grain = star.build_listing_grain(
        clean_listings(spark, folder), read_prices(spark, folder), cities
    )
    return star.build_listing_facts(listing_grain)
