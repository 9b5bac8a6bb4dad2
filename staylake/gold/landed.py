"""Shared inputs for reports and models, computed directly from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.gold.pricing import deduplicated_prices, with_gold_price
from staylake.operators.frames import with_columns_no_pushdown
from staylake.operators.snapshots import latest_snapshots
from staylake.schema import SNAPSHOT_KEY
from staylake.silver.cleaning import parse_valid_rows
from staylake.silver.queries import clean_listings
from staylake.sources.landing import Landing

_FREE_TEXT_COLUMNS = ["name", "description", "amenities", "license"]


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys of snapshots with clean listings. The listings need no deduplication."""
    listings = parse_valid_rows(
        Landing(spark, folder).table("raw_listings"), "listings"
    )
    return listings.select(*SNAPSHOT_KEY).distinct()


def read_listings_without_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read clean listings with free-text columns set to null, for plans that reuse the listings.

    Spark can't apply further column pruning per consumer, so all share one scan and shuffle.
    """
    listings = clean_listings(spark, folder).drop(*_FREE_TEXT_COLUMNS)
    shared_listings = with_columns_no_pushdown(
        listings, {"_row": F.struct("*")}
    ).select("_row.*")
    return shared_listings.withColumns(
        dict.fromkeys(_FREE_TEXT_COLUMNS, F.lit(None).cast("string"))
    )


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median price for each listing and snapshot in the calendar."""
    return deduplicated_prices(
        parse_valid_rows(Landing(spark, folder).raw("calendar"), "calendar")
    )


def read_priced_listings(
    spark: SparkSession, folder: str, *, latest_only: bool = False
) -> DataFrame:
    """Read full clean listings with gold prices, optionally for each city's latest snapshot only."""
    listings = clean_listings(spark, folder)
    prices = read_prices(spark, folder)
    if latest_only:
        latest = latest_snapshots(read_snapshots(spark, folder))
        listings = latest.select(listings)
        prices = latest.select(prices)
    return with_gold_price(listings, prices)
