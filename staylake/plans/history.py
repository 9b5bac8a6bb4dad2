"""Maintain the cross-snapshot tables: property history, current listings and the review ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.history import ledgers
from staylake.history.properties import (
    PROPERTY_SCD2,
    to_property_history_rows,
    build_property_versions,
)
from staylake.operators.snapshots import dated
from staylake.plans.concurrency import run_concurrently
from staylake.sources.lake import OPEN_VERSIONS, Lake
from staylake.sources.scope import Scope
from staylake.sources.scratch import checkpointed

PROPERTY_HISTORY = "property_history"
CURRENT_LISTINGS = "current_listings"
REVIEW_LEDGER = "review_ledger"


def update_histories(lake: Lake, snapshots: Scope | None = None) -> None:
    """Update the three history tables from the given gold and silver snapshots (default: all)."""
    history_step = partial(update_property_history, lake, snapshots)
    listings_step = partial(
        upsert_current_listings, lake, lake.gold("dim_property").read(snapshots)
    )
    reviews_step = partial(
        merge_review_ledger, lake, lake.silver("reviews").read(snapshots)
    )
    run_concurrently(lake.spark, [history_step, listings_step, reviews_step])


def update_property_history(lake: Lake, snapshots: Scope | None = None) -> None:
    """Apply the given gold snapshots (default: all) to the history using the cheapest strategy."""
    properties = lake.gold("dim_property")
    if snapshots is None:
        rebuild_history(lake, properties.read())
    elif _can_merge_incrementally(lake, properties.read(), snapshots):
        merge_history(lake, properties.read(snapshots))
    else:
        repair_history(lake, properties.read(), snapshots)


def rebuild_history(lake: Lake, properties: DataFrame) -> None:
    """Rebuild and overwrite the property history from the full property dimension."""
    lake.versions(PROPERTY_HISTORY).overwrite(build_property_versions(properties))


def merge_history(lake: Lake, updates: DataFrame) -> None:
    """Merge newer listing observations into the property history, creating it if needed.

    Only open versions are read.
    """
    history = lake.versions(PROPERTY_HISTORY)
    observations = to_property_history_rows(updates)
    history.merge(observations, "listing_id", PROPERTY_SCD2.merge, among=OPEN_VERSIONS)


def repair_history(lake: Lake, properties: DataFrame, changed: Scope) -> None:
    """Repair the property history after the ``changed`` snapshots arrived late or were reloaded.

    The history doesn't record unchanged observations, so the versions of the affected listings are
    rebuilt from the full ``properties`` dimension. All other versions are preserved.
    """
    history = lake.versions(PROPERTY_HISTORY)
    affected_ids = changed.select(properties).select("listing_id")
    if history.exists():
        affected_ids = affected_ids.union(
            changed.select(history.read_for_update()).select("listing_id")
        )
    replace_versions(
        lake, properties.join(affected_ids, "listing_id", "left_semi"), changed
    )


def replace_versions(
    lake: Lake, properties: DataFrame, invalidated: Scope = Scope.snapshots()
) -> None:
    """Rebuild the versions of a subset of listings, given all their property dimension rows.

    Other listings' versions are preserved unless opened by one of the ``invalidated`` snapshots.
    """

    def apply_rebuilt(existing: DataFrame, rebuilt: DataFrame) -> DataFrame:
        return (
            invalidated.exclude(existing)
            .join(rebuilt, "listing_id", "left_anti")
            .unionByName(rebuilt)
        )

    versions = checkpointed(build_property_versions(properties))
    lake.versions(PROPERTY_HISTORY).merge(
        versions, "listing_id", apply_rebuilt, also=invalidated
    )


def upsert_current_listings(lake: Lake, properties: DataFrame) -> None:
    """Upsert any snapshots of the property dimension, keeping each listing's latest state."""
    entries = ledgers.listing_entries(properties)
    lake.history(CURRENT_LISTINGS).merge(entries, "listing_id", ledgers.fold_listings)


def merge_review_ledger(lake: Lake, reviews: DataFrame) -> None:
    """Merge any snapshots of clean reviews into the ledger, keeping one row per review."""
    registry = lake.registry("review_snapshots")
    known_scope = Scope.of(registry.read()) if registry.exists() else Scope.snapshots()
    new_scope = Scope.of(reviews) - known_scope
    if new_scope:
        registry.append(new_scope.frame(lake.spark).coalesce(1))
    merge_fn = partial(
        ledgers.fold_reviews,
        snapshots=dated((known_scope | new_scope).frame(lake.spark)),
    )
    lake.history(REVIEW_LEDGER).merge(
        ledgers.review_entries(reviews), "review_id", merge_fn
    )


def _can_merge_incrementally(
    lake: Lake, properties: DataFrame, snapshots: Scope
) -> bool:
    """Check that the snapshots are new to the history and their listings weren't observed since.

    Snapshot dates vary by city, so a later snapshot only matters if it shares a listing.
    """
    history = lake.versions(PROPERTY_HISTORY)
    if not (snapshots and history.exists()):
        return False
    if not snapshots.select(history.read_for_update()).isEmpty():
        return False
    incoming = snapshots.select(properties).select(
        "listing_id", F.col("snapshot_date").alias("ours")
    )
    date_filter = F.col("snapshot_date") >= min(
        snapshot_date for _, snapshot_date in snapshots
    )
    existing = snapshots.exclude(properties).filter(date_filter)
    return (
        existing.join(incoming, "listing_id").filter("snapshot_date >= ours").isEmpty()
    )
