"""Market reports computed directly from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.analytics import calendars, hosts, reviews, supply
from staylake.analytics.comparables import find_comparables
from staylake.analytics.price_index import price_index
from staylake.gold import star
from staylake.gold.landed import (
    read_listings_without_text,
    read_priced_listings,
    read_prices,
    read_snapshots,
)
from staylake.gold.queries import dim_property
from staylake.operators.snapshots import dated, latest_snapshots, build_timeline
from staylake.plans.monitoring import update_review_sketches
from staylake.silver.queries import clean_calendar, clean_listings, clean_reviews
from staylake.sources.lake import Lake
from staylake.sources.landing import Landing
from staylake.warehouse.enriched import enrich_listings_with_hosts
from staylake.warehouse.marts import build_host_mart


def location_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up current supply and ratings by neighbourhood, city and country, with a grand total."""
    latest = latest_snapshots(read_snapshots(spark, folder))
    facts = star.build_listing_facts(
        star.build_listing_grain(latest.select(clean_listings(spark, folder)))
    )
    return supply.hierarchy_totals(facts, Landing(spark, folder).table("cities"))


def neighbourhood_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each neighbourhood's supply and median price with the previous snapshot."""
    listings = read_listings_without_text(spark, folder)
    grain = star.build_listing_grain(listings, read_prices(spark, folder))
    return supply.neighbourhood_changes(dated(grain), build_timeline(listings))


def amenity_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each amenity's prevalence and the average price of listings that offer it."""
    return supply.amenity_shares(dated(dim_property(spark, folder)))


def top_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each snapshot's top ten hosts by listing count, with their share of its listings."""
    listings = read_listings_without_text(spark, folder)
    mart = build_host_mart(
        star.build_listing_grain(listings), star.build_host_dimension(listings)
    )
    return hosts.largest(dated(mart), listings)


def host_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the concentration of listings among hosts in each snapshot."""
    return hosts.compute_host_concentration(
        hosts.get_host_listings(clean_listings(spark, folder))
    )


def superhost_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare superhosts with other hosts on rating, reviews and availability, by price tier."""
    enriched_listings = enrich_listings_with_hosts(
        clean_listings(spark, folder), read_prices(spark, folder)
    )
    return dated(hosts.compare_superhosts(enriched_listings))


def host_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group host accounts into networks connected by listing transfers."""
    return hosts.find_host_networks(
        hosts.get_host_listings(clean_listings(spark, folder))
    )


def occupancy_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forward occupancy and asking prices per neighbourhood and month of stay."""
    return calendars.monthly_occupancy(
        clean_calendar(spark, folder), clean_listings(spark, folder)
    )


def weekend_price_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekend and weekday asking prices by room type."""
    return calendars.weekend_premium(
        clean_calendar(spark, folder), clean_listings(spark, folder)
    )


def open_stay_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive available nights and flag those that meet the minimum stay."""
    return calendars.find_availability_runs(clean_calendar(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price quantiles of available nights per snapshot and per city."""
    return calendars.price_quantiles(clean_calendar(spark, folder))


def review_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly reviews per city, with first-time reviewers and a trailing 12-month total."""
    return reviews.monthly_activity(clean_reviews(spark, folder))


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct reviewers per snapshot, per city and overall from stored HLL sketches."""
    sketches = update_review_sketches(Lake.scratch(spark), clean_reviews(spark, folder))
    return reviews.estimate_distinct_counts(sketches)


def like_for_like_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a price index per city that controls for listing churn."""
    return price_index(read_priced_listings(spark, folder))


def nearest_comparables(spark: SparkSession, folder: str) -> DataFrame:
    """Find each current listing's five nearest priced listings of its room type within 1 km."""
    return find_comparables(read_priced_listings(spark, folder, latest_only=True))
