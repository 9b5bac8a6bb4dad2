"""Reports on the cleaned calendar. As the largest table, it is aggregated before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import is_weekend
from staylake.functions.numbers import is_finite, is_positive_finite
from staylake.schema import SNAPSHOT_KEY

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000
_LISTING_KEY = [*SNAPSHOT_KEY, "listing_id"]


def monthly_occupancy(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute occupancy and asking prices per neighbourhood and month of stay.

    Calendar rows with no matching listing in the snapshot are grouped under a null neighbourhood.
    """
    available = F.col("available")
    price = F.col("price")
    available_price = F.when(available, price)
    monthly_totals = (
        calendar.filter(available.isNotNull())
        .groupBy(*_LISTING_KEY, F.trunc("date", "month").alias("stay_month"))
        .agg(
            F.count("*").alias("all"),
            F.count_if(~available).alias("taken"),
            F.sum(F.when(~available, price)).alias("taken_value"),
            F.count(available_price).alias("open_priced"),
            F.sum(available_price).alias("open_value"),
        )
    )
    listing_neighbourhoods = listings.select(
        *SNAPSHOT_KEY,
        F.col("id").alias("listing_id"),
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
    )
    return (
        monthly_totals.join(listing_neighbourhoods, _LISTING_KEY, "left")
        .groupBy(*SNAPSHOT_KEY, "neighbourhood", "stay_month")
        .agg(
            F.count("*").alias("listings"),
            F.sum("all").alias("nights"),
            F.sum("taken").alias("unavailable_nights"),
            (F.sum("taken") / F.sum("all")).alias("occupancy"),
            F.try_divide(F.sum("open_value"), F.sum("open_priced")).alias(
                "avg_open_price"
            ),
            F.coalesce(F.sum("taken_value"), F.lit(0.0)).alias("unavailable_value"),
        )
    )


def weekend_premium(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare weekend and weekday asking prices per room type, weighting listings equally."""
    price = F.col("price")
    weekend = is_weekend("date")
    avg_prices = (
        calendar.filter(F.col("available") & is_positive_finite(price))
        .groupBy(*_LISTING_KEY)
        .agg(
            F.avg(F.when(~weekend, price)).alias("weekday"),
            F.avg(F.when(weekend, price)).alias("weekend"),
        )
        .filter(F.isnotnull("weekday") & F.isnotnull("weekend"))
    )
    room_types = listings.select(
        *SNAPSHOT_KEY, F.col("id").alias("listing_id"), "room_type"
    )
    return (
        avg_prices.join(room_types, _LISTING_KEY)
        .groupBy(*SNAPSHOT_KEY, "room_type")
        .agg(
            F.count("*").alias("listings"),
            F.avg("weekday").alias("avg_weekday_price"),
            F.avg("weekend").alias("avg_weekend_price"),
            F.avg(F.col("weekend") / F.col("weekday")).alias("avg_ratio"),
        )
    )


def find_availability_runs(calendar: DataFrame) -> DataFrame:
    """Find runs of consecutive available nights and flag those that meet the minimum stay."""
    # Cleaning leaves a large calendar sorted by id first, so this key order avoids another sort.
    listing_window = Window.partitionBy("listing_id", *SNAPSHOT_KEY).orderBy("date")
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    run_id = F.unix_date("date") - F.row_number().over(listing_window)
    night_count = F.count("*")
    return (
        calendar.filter("available")
        .withColumn("stretch", run_id)
        .groupBy(*_LISTING_KEY, "stretch")
        .agg(
            F.min("date").alias("first_night"),
            F.max("date").alias("last_night"),
            night_count.alias("nights"),
            F.when(F.count("price") == night_count, F.sum("price")).alias(
                "total_price"
            ),
            F.coalesce(
                F.min_by("minimum_nights", "date") <= night_count, F.lit(True)
            ).alias("bookable"),
        )
        .drop("stretch")
    )


def price_quantiles(calendar: DataFrame) -> DataFrame:
    """Estimate price quantiles of available nights per snapshot and per city (with a null date)."""
    estimates = F.percentile_approx(
        "price", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        calendar.filter(F.col("available") & is_finite("price"))
        .groupingSets([SNAPSHOT_KEY, ["city_slug"]], *SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("nights"),
            F.min("price").alias("min_price"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("price").alias("max_price"),
        )
    )
