"""Nightly listing prices.

Newer listing files contain no prices, so the calendar is used for every snapshot that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.columns import ColumnOrName, reused
from staylake.functions.numbers import band
from staylake.operators.dedup import first_value_per_day
from staylake.operators.medians import array_median
from staylake.operators.snapshots import join_with_delivery_flag
from staylake.schema import SNAPSHOT_KEY

# Exclusive upper limit of each price tier, in local currency.
TIER_LIMITS = {"budget": 100, "mid-range": 200, "premium": 400}
TOP_TIER = "luxury"
UNKNOWN_TIER = "unknown"
PRICE_TIERS = (*TIER_LIMITS, TOP_TIER, UNKNOWN_TIER)

_LISTING_KEY = [*SNAPSHOT_KEY, "listing_id"]


@reused
def price_tier(price: ColumnOrName) -> Column:
    """Return the tier for a nightly price."""
    return band(price, TIER_LIMITS, TOP_TIER, UNKNOWN_TIER)


def calendar_prices(calendar: DataFrame) -> DataFrame:
    """Count available, priced nights and compute their lower median price per snapshot and listing.

    Listings with no such nights get a null price. The input must be a clean calendar, which has no
    duplicate nights, so group size is bounded by the booking horizon.
    """
    return _aggregate_median_prices(calendar, F.collect_list(_price_if_available()))


def deduplicated_prices(valid_nights: DataFrame) -> DataFrame:
    """Compute the same result as :func:`calendar_prices` from valid rows that may have duplicates.

    This is much faster than cleaning the calendar first.
    """
    price_blocks = first_value_per_day(
        valid_nights, _LISTING_KEY, "date", "row_id", _price_if_available()
    )
    return _aggregate_median_prices(
        price_blocks, F.array_compact(F.flatten(F.collect_list("values")))
    )


def with_gold_price(listings: DataFrame, prices: DataFrame | None) -> DataFrame:
    """Add the gold ``price``, ``price_source`` and ``listed_price`` to clean listings.

    If a snapshot has :func:`calendar_prices`, listings without a calendar price get a null price.
    Falling back to the listed price would mix two price sources within one snapshot.
    """
    renamed_listings = listings.withColumnRenamed("price", "listed_price")
    listing_columns = {"price": F.col("listed_price"), "price_source": F.lit("listing")}
    if prices is None:
        return renamed_listings.withColumns(listing_columns)
    calendar_columns = {"price": F.col("price"), "price_source": F.lit("calendar")}
    price_columns = {
        name: F.when(F.col("delivered"), value).otherwise(listing_columns[name])
        for name, value in calendar_columns.items()
    }
    prices_by_id = prices.withColumnRenamed("listing_id", "id")
    return (
        join_with_delivery_flag(renamed_listings, prices_by_id, "id", "price")
        .withColumns(price_columns)
        .drop("delivered")
    )


def _price_if_available() -> Column:
    return F.when(F.col("available"), F.col("price"))


def _aggregate_median_prices(df: DataFrame, available_prices: Column) -> DataFrame:
    grouped_prices = df.groupBy(*_LISTING_KEY).agg(available_prices.alias("prices"))
    priced_days = F.size("prices").cast("bigint").alias("priced_days")
    return grouped_prices.select(
        *_LISTING_KEY, priced_days, array_median("prices").alias("price")
    )
