"""Ledger tables with one row per listing or review, merged from snapshots arriving in any order.

Each snapshot row is first converted to a ledger entry. Merging entries is commutative, associative
and idempotent, so reruns are always safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staylake.functions.dates import parse_iso_date
from staylake.operators.joins import skew_join
from staylake.operators.snapshots import latest_first_order
from staylake.schema import SNAPSHOT_KEY


def listing_entries(properties: DataFrame) -> DataFrame:
    """Convert each property dimension row to a ledger entry."""
    return properties.select(
        "listing_id",
        "city_slug",
        "listing_name",
        "room_type",
        "accommodates",
        "price",
        "price_tier",
        *_first_last_seen_columns(parse_iso_date("snapshot_date")),
        F.lit(1).cast("bigint").alias("sightings"),
        F.array(F.struct(*SNAPSHOT_KEY)).alias("seen_in"),
    )


def fold_listings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge entries, keeping the latest state of each listing.

    ``seen_in`` tracks the listing's distinct snapshots to prevent double counting.
    """
    listing_window = _unbounded_window("listing_id")
    seen_in = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("seen_in").over(listing_window)))
    )
    merged = _merge_entries(stored, incoming, "listing_id", {"seen_in": seen_in})
    return merged.withColumn("sightings", F.size("seen_in").cast("bigint"))


def review_entries(reviews: DataFrame) -> DataFrame:
    """Convert each clean review row to a ledger entry."""
    return reviews.select(
        F.col("id").alias("review_id"),
        "city_slug",
        "listing_id",
        F.col("date").alias("review_date"),
        "reviewer_id",
        "comments",
        *_first_last_seen_columns(F.col("snapshot_date")),
        F.lit(False).alias("edited"),
        F.lit(False).alias("vanished"),
    )


def fold_reviews(
    stored: DataFrame, incoming: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Merge entries, keeping each review's latest record and flagging if its text ever changed.

    ``snapshots`` lists the snapshots that contain reviews. A review is marked ``vanished`` if its
    city has such a snapshot after the review was last seen.
    """
    review_window = _unbounded_window("review_id")
    comments = F.struct("comments")
    comments_changed = F.min(comments).over(review_window) != F.max(comments).over(
        review_window
    )
    is_edited = F.bool_or("edited").over(review_window) | comments_changed
    latest_dates = snapshots.groupBy("city_slug").agg(
        F.max("snapshot_date").alias("latest")
    )
    merged = _merge_entries(stored, incoming, "review_id", {"edited": is_edited})
    return (
        skew_join(merged, latest_dates, ["city_slug"], "left")
        .withColumn("vanished", F.col("latest") > F.col("last_seen"))
        .select(*merged.columns)
    )


def _first_last_seen_columns(snapshot_date: Column) -> list[Column]:
    return [snapshot_date.alias("first_seen"), snapshot_date.alias("last_seen")]


def _latest_first_window(key: str) -> WindowSpec:
    """Return a window that orders each key's entries from latest to earliest.

    A key has at most one entry per snapshot. If a snapshot is redelivered, the incoming entry
    takes precedence over the stored one.
    """
    return Window.partitionBy(key).orderBy(*latest_first_order("last_seen"), "_stored")


def _unbounded_window(key: str) -> WindowSpec:
    return _latest_first_window(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _merge_entries(
    stored: DataFrame, incoming: DataFrame, key: str, aggregates: dict[str, Column]
) -> DataFrame:
    entries = stored.withColumn("_stored", F.lit(True)).unionByName(
        incoming.withColumn("_stored", F.lit(False))
    )
    first_seen = F.min("first_seen").over(_unbounded_window(key))
    recency_rank = F.row_number().over(_latest_first_window(key))
    ranked = entries.withColumns(
        {**aggregates, "first_seen": first_seen, "_age": recency_rank}
    )
    return ranked.filter(F.col("_age") == 1).drop("_age", "_stored")
