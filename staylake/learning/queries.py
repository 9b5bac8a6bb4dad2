"""Queries that train and apply models on the listings in a landing folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from staylake.functions.dates import parse_iso_date
from staylake.gold.landed import read_priced_listings
from staylake.gold.queries import dim_property
from staylake.history.properties import PROPERTY_SCD2, TRACKED_COLUMNS
from staylake.learning.delisting import score_delisting_risk
from staylake.learning.imputation import impute_prices
from staylake.learning.neighbourhoods import suggest_neighbourhoods
from staylake.learning.relisting import with_home_id, find_relistings
from staylake.learning.segments import segment_listings
from staylake.silver.queries import clean_listings

HOME_SCD2 = replace(
    PROPERTY_SCD2, key="home_id", tracked=["listing_id", *TRACKED_COLUMNS]
)


def price_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a price for every listing and impute the prices missing from the gold layer."""
    return impute_prices(read_priced_listings(spark, folder))


def neighbourhood_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a neighbourhood for each listing without one, by a k-nearest-neighbours vote."""
    return suggest_neighbourhoods(clean_listings(spark, folder))


def delisting_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict, per listing and snapshot, the probability that it is the listing's last snapshot."""
    return score_delisting_risk(clean_listings(spark, folder))


def listing_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group the current listings into six market segments by price, size and availability."""
    return segment_listings(read_priced_listings(spark, folder, latest_only=True))


def relisted_property_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match homes relisted under a new id to their previous listings."""
    return find_relistings(clean_listings(spark, folder))


def home_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD2 property history keyed by ``home_id``, so it continues across relistings."""
    properties = with_home_id(
        dim_property(spark, folder), relisted_property_matching(spark, folder)
    )
    observations = HOME_SCD2.sightings(
        properties.select("home_id", "city_slug", "snapshot_date", *HOME_SCD2.tracked),
        parse_iso_date("snapshot_date"),
    )
    return HOME_SCD2.build(observations).drop("snapshot_date")
