"""Changes between consecutive snapshots of a city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.joins import broadcast_if_few
from staylake.operators.snapshots import join_previous_snapshot, build_timeline
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed
from staylake.sources.scratch import checkpointed

ABSENT_TIER = "absent"


def compute_churn(listings: DataFrame) -> DataFrame:
    """Count new, returned, retained and removed listings per snapshot."""
    last_seen = F.col("last_seen")
    previous_date = F.col("previous_date")
    listing_window = Window.partitionBy("city_slug", "id").orderBy("snapshot_date")
    city_window = Window.partitionBy("city_slug").orderBy(F.unix_date("snapshot_date"))
    prior_dates_window = city_window.rangeBetween(Window.unboundedPreceding, -1)
    churn_conditions = {
        "new_listings": last_seen.isNull(),
        "returned_listings": last_seen < previous_date,
        "retained_listings": last_seen == previous_date,
    }
    return (
        listings.withColumn("last_seen", F.lag("snapshot_date").over(listing_window))
        .groupBy(*SNAPSHOT_KEY, "last_seen")
        .count()
        .withColumn("previous_date", F.max("snapshot_date").over(prior_dates_window))
        .groupBy(*SNAPSHOT_KEY, "previous_date")
        .agg(
            F.sum("count").alias("listings"),
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in churn_conditions.items()
            ),
        )
        .withColumn(
            "gone_listings",
            F.lag("listings", 1, 0).over(city_window) - F.col("retained_listings"),
        )
    )


def tier_transitions(properties: DataFrame, timeline: DataFrame) -> DataFrame:
    """Count listings per price tier transition and compute their ``share`` of the previous tier."""
    joined = join_previous_snapshot(
        properties, timeline, ["listing_id"], ["price_tier"]
    )
    absent_tier = F.lit(ABSENT_TIER)
    from_tier_window = Window.partitionBy(*SNAPSHOT_KEY, "from_tier")
    return (
        joined.groupBy(
            *SNAPSHOT_KEY,
            F.coalesce("previous_price_tier", absent_tier).alias("from_tier"),
            F.coalesce("price_tier", absent_tier).alias("to_tier"),
            "previous_date",
        )
        .agg(F.count("*").alias("listings"))
        .withColumn(
            "share", F.col("listings") / F.sum("listings").over(from_tier_window)
        )
    )


def night_changes(calendar: DataFrame) -> DataFrame:
    """Count nights closed, reopened or repriced per listing since the previous calendar snapshot.

    To avoid a calendar self-join, ``lag`` compares each night with its previous occurrence. The
    per-listing totals are then filtered to comparisons with the immediately preceding snapshot.
    """
    night_window = Window.partitionBy("city_slug", "listing_id", "date").orderBy(
        "snapshot_date"
    )
    lag_columns = {
        "previous_date": F.lag("snapshot_date").over(night_window),
        "was_available": F.lag("available").over(night_window),
        "previous_price": F.lag("price").over(night_window),
    }
    is_available = F.col("available")
    was_available = F.col("was_available")
    is_newly_closed = was_available & ~is_available
    closed_value = F.sum(F.when(is_newly_closed, F.col("previous_price")))
    is_comparable = is_available.isNotNull() & was_available.isNotNull()
    is_repriced = is_comparable & (F.col("price") != F.col("previous_price"))
    totals = checkpointed(
        calendar.withColumns(lag_columns)
        .groupBy(*SNAPSHOT_KEY, "listing_id", "previous_date")
        .agg(
            F.count_if(is_comparable).alias("nights_compared"),
            F.count_if(is_newly_closed).alias("nights_closed"),
            F.count_if(is_available & ~was_available).alias("nights_reopened"),
            F.count_if(is_repriced).alias("nights_repriced"),
            F.coalesce(closed_value, F.lit(0.0)).alias("closed_value"),
        )
    )
    totals = checkpointed(totals)
    timeline = checkpointed(build_timeline(totals))
    return (
        totals.filter(F.col("nights_compared") > 0)
        .join(
            broadcast_if_few(timeline, timeline.count()),
            [*SNAPSHOT_KEY, "previous_date"],
        )
        .select(*totals.columns)
    )
