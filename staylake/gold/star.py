"""Star schema of four dimensions and a listing fact table, each with one set of rows per snapshot.

All dates are stored as ISO strings so that they load consistently into any warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import (
    date_key,
    is_weekend,
    format_iso_date,
    plausible_iso_text,
)
from staylake.functions.keys import surrogate_key
from staylake.functions.parsing import (
    to_decimal,
    to_flag,
    to_id,
    to_integer,
    to_percent,
)
from staylake.gold.pricing import price_tier, with_gold_price
from staylake.operators.dedup import first_per_key
from staylake.operators.shares import repartition_by_range
from staylake.schema import ROWS_PER_TASK, SNAPSHOT_KEY

GRAIN_TABLES = ["dim_property", "fact_listings"]
GOLD_TABLES = ["dim_date", "dim_host", "dim_location", *GRAIN_TABLES]
UNKNOWN_COUNTRY = "unknown"

_HOST_ATTRIBUTES = [
    "host_name",
    "host_since",
    "host_location",
    "host_response_time",
    "host_response_rate",
    "host_acceptance_rate",
    "host_is_superhost",
    "host_total_listings_count",
    "host_has_profile_pic",
    "host_identity_verified",
]
_PROPERTY_COLUMNS = [
    "listing_id",
    "property_key",
    "listing_name",
    "property_type",
    "room_type",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "beds",
    "amenities",
    "price",
    "minimum_nights",
    "maximum_nights",
    "instant_bookable",
    "price_tier",
]
# Count columns that the silver layer passes through as strings.
_TEXT_MEASURES = [
    "availability_365",
    "availability_90",
    "availability_30",
    "calculated_host_listings_count",
]
_FACT_COLUMNS = [
    "listing_id",
    "fact_key",
    "host_key",
    "location_key",
    "neighbourhood",
    "property_key",
    "date_key",
    "city",
    "price",
    "review_scores_rating",
    "review_scores_cleanliness",
    "review_scores_location",
    "number_of_reviews",
    *_TEXT_MEASURES,
]


def with_city(df: DataFrame, cities: DataFrame | None) -> DataFrame:
    """Add ``city`` and ``country`` display names. Unconfigured cities fall back to their slug."""
    slug = F.col("city_slug")
    unknown_country = F.lit(UNKNOWN_COUNTRY)
    if cities is None:
        return df.withColumns({"city": slug, "country": unknown_country})
    joined = df.join(cities.select("city_slug", "city", "country"), "city_slug", "left")
    return joined.withColumns(
        {
            "city": F.coalesce("city", slug),
            "country": F.coalesce("country", unknown_country),
        }
    )


def build_listing_grain(
    listings: DataFrame,
    prices: DataFrame | None = None,
    cities: DataFrame | None = None,
    *,
    arranged: bool = False,
) -> DataFrame:
    """Enrich clean listings with the gold price, typed measures and all four dimension keys.

    ``prices`` holds the calendar prices, if any. The property dimension and the fact table are
    both projections of the result. As in the location dimension, ``country`` is an attribute of
    the neighbourhood, so it is null when the neighbourhood is null.

    If ``arranged`` is set, the listings are counted eagerly, range-partitioned and sorted for
    writing. The surrogate keys don't compress, so they are added after that shuffle.
    """
    priced_listings = with_gold_price(listings, prices).withColumnsRenamed(
        {
            "id": "listing_id",
            "name": "listing_name",
            "neighbourhood_cleansed": "neighbourhood",
        }
    )
    df = with_city(priced_listings, cities)
    if arranged:
        sort_columns = [*SNAPSHOT_KEY, "listing_id"]
        partitioned = repartition_by_range(
            df, sort_columns, listings.count(), ROWS_PER_TASK["listings"]
        )
        df = partitioned.sortWithinPartitions(*sort_columns)
    listing_key = surrogate_key("listing_id", "snapshot_date")
    derived_columns = {
        "fact_key": listing_key,
        "property_key": listing_key,
        "host_key": surrogate_key(to_id("host_id")),
        "location_key": _location_key(),
        "date_key": date_key("last_scraped"),
        "country": F.when(F.col("neighbourhood").isNotNull(), F.col("country")),
        "price_tier": price_tier("price"),
        **{name: to_integer(name) for name in _TEXT_MEASURES},
    }
    output_columns = dict.fromkeys([*_PROPERTY_COLUMNS, *_FACT_COLUMNS, "country"])
    return df.withColumns(derived_columns).select(*_snapshot_as_text(), *output_columns)


def build_star_tables(
    listings: DataFrame, listing_grain: DataFrame, cities: DataFrame | None
) -> dict[str, DataFrame]:
    """Return the five gold tables by name, from clean listings and :func:`build_listing_grain`."""
    return {
        "dim_date": build_date_dimension(listings),
        "dim_host": build_host_dimension(listings),
        "dim_location": build_location_dimension(listings, cities),
        "dim_property": build_property_dimension(listing_grain),
        "fact_listings": build_listing_facts(listing_grain),
    }


def build_property_dimension(listing_grain: DataFrame) -> DataFrame:
    """Select listing attributes and the price tier from :func:`build_listing_grain` output."""
    return listing_grain.select(*SNAPSHOT_KEY, *_PROPERTY_COLUMNS)


def build_listing_facts(listing_grain: DataFrame) -> DataFrame:
    """Select listing measures and dimension keys from :func:`build_listing_grain` output."""
    return listing_grain.select(*SNAPSHOT_KEY, *_FACT_COLUMNS)


def build_date_dimension(listings: DataFrame) -> DataFrame:
    """Build one row of calendar attributes per snapshot and scrape date."""
    scrape_date = F.col("last_scraped")
    distinct_dates = (
        listings.select(*SNAPSHOT_KEY, scrape_date)
        .filter(scrape_date.isNotNull())
        .distinct()
    )
    return distinct_dates.select(
        *_snapshot_as_text(),
        format_iso_date(scrape_date).alias("date"),
        date_key(scrape_date).alias("date_key"),
        F.year(scrape_date).alias("year"),
        F.month(scrape_date).alias("month"),
        F.quarter(scrape_date).alias("quarter"),
        F.dayofweek(scrape_date).alias("day_of_week"),
        F.dayofmonth(scrape_date).alias("day_of_month"),
        F.weekofyear(scrape_date).alias("week_of_year"),
        is_weekend(scrape_date).alias("is_weekend"),
        F.date_format(scrape_date, "MMMM").alias("month_name"),
        F.date_format(scrape_date, "QQQ").alias("quarter_name"),
    )


def build_host_dimension(listings: DataFrame) -> DataFrame:
    """Build one row per snapshot and host, taking attributes from the host's first listing."""
    host_listings = listings.select(
        *SNAPSHOT_KEY, to_id("host_id").alias("host_id"), "row_id", *_HOST_ATTRIBUTES
    ).filter(F.col("host_id").isNotNull())
    hosts = first_per_key(host_listings, ["host_id", *SNAPSHOT_KEY], "row_id")
    return hosts.withColumn("host_since", plausible_iso_text("host_since")).select(
        *_snapshot_as_text(),
        "host_id",
        surrogate_key("host_id").alias("host_key"),
        *_HOST_ATTRIBUTES,
        to_flag("host_is_superhost").alias("is_superhost"),
        to_percent("host_response_rate").alias("host_response_rate_pct"),
        to_percent("host_acceptance_rate").alias("host_acceptance_rate_pct"),
    )


def build_location_dimension(
    listings: DataFrame, cities: DataFrame | None
) -> DataFrame:
    """Build one row per snapshot and neighbourhood, using the coordinates of its first listing."""
    listing_locations = listings.filter(
        F.col("neighbourhood_cleansed").isNotNull()
    ).select(
        *SNAPSHOT_KEY,
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        "row_id",
        to_decimal("latitude").alias("latitude"),
        to_decimal("longitude").alias("longitude"),
    )
    neighbourhoods = first_per_key(
        listing_locations, [*SNAPSHOT_KEY, "neighbourhood"], "row_id"
    )
    return with_city(neighbourhoods, cities).select(
        *_snapshot_as_text(),
        "neighbourhood",
        "city",
        "country",
        _location_key().alias("location_key"),
        "latitude",
        "longitude",
    )


def _location_key() -> Column:
    return surrogate_key("country", "city", "neighbourhood")


def _snapshot_as_text() -> list[Column]:
    return [F.col("city_slug"), format_iso_date("snapshot_date").alias("snapshot_date")]
