"""Warehouse models and data tests computed directly from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.gold import queries as gold
from staylake.gold import star
from staylake.gold.landed import read_listings_without_text, read_prices
from staylake.silver.queries import clean_listings
from staylake.sources.landing import Landing
from staylake.warehouse import data_tests, marts
from staylake.warehouse.enriched import enriched_from_silver, enrich_listings_with_hosts
from staylake.warehouse.staging import STAGING_MODELS, build_staging_models


def stg_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging model for the date dimension."""
    return STAGING_MODELS["stg_dim_date"].build(gold.dim_date(spark, folder))


def stg_dim_host(spark: SparkSession, folder: str) -> DataFrame:
    """Return the host dimension without the unparsed rates and flags."""
    return STAGING_MODELS["stg_dim_host"].build(gold.dim_host(spark, folder))


def stg_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging model for the location dimension."""
    return STAGING_MODELS["stg_dim_location"].build(gold.dim_location(spark, folder))


def stg_dim_property(spark: SparkSession, folder: str) -> DataFrame:
    """Return the property dimension with the price tier but without the price and amenities."""
    return STAGING_MODELS["stg_dim_property"].build(gold.dim_property(spark, folder))


def stg_fact_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing facts without the price, which avoids reading the calendar."""
    cities = Landing(spark, folder).table("cities")
    grain = star.build_listing_grain(clean_listings(spark, folder), cities=cities)
    return STAGING_MODELS["stg_fact_listings"].build(star.build_listing_facts(grain))


def listing_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact with the property, host and location attributes from the same snapshot."""
    cities = Landing(spark, folder).table("cities")
    return enriched_from_silver(
        read_listings_without_text(spark, folder), read_prices(spark, folder), cities
    )


def neighbourhood_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return supply, ratings, availability, superhost share and room types per neighbourhood."""
    cities = Landing(spark, folder).table("cities")
    return marts.build_neighbourhood_mart(
        enrich_listings_with_hosts(clean_listings(spark, folder), cities=cities)
    )


def host_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return portfolio size, rating, reviews and availability per host, city and snapshot."""
    listings = clean_listings(spark, folder)
    grain = star.build_listing_grain(
        listings, cities=Landing(spark, folder).table("cities")
    )
    return marts.build_host_mart(grain, star.build_host_dimension(listings))


def data_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pass/fail result of each of the fourteen data tests."""
    return data_tests.results(_load_staging_models(spark, folder))


def data_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that fail a data test, so that they can be traced to their source."""
    return data_tests.find_failing_rows(_load_staging_models(spark, folder))


def _load_staging_models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    cities = Landing(spark, folder).table("cities")
    listings = read_listings_without_text(spark, folder)
    grain = star.build_listing_grain(listings, read_prices(spark, folder), cities)
    return build_staging_models(star.build_star_tables(listings, grain, cities))
