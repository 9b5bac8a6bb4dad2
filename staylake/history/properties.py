"""SCD Type 2 history of properties. Validity is based on snapshot dates, not ingestion time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import parse_iso_date
from staylake.operators.scd2 import Scd2
from staylake.warehouse.staging import STAGING_MODELS

# A change in any of these attributes creates a new property version.
TRACKED_COLUMNS = [
    "price_tier",
    "property_type",
    "room_type",
    "accommodates",
    "bedrooms",
]

PROPERTY_SCD2 = Scd2(key="listing_id", tracked=TRACKED_COLUMNS, tie_break="city_slug")


def to_property_history_rows(properties: DataFrame) -> DataFrame:
    """Convert property dimension rows to the history schema."""
    staged = STAGING_MODELS["stg_dim_property"].build(properties)
    return PROPERTY_SCD2.sightings(staged, parse_iso_date("snapshot_date"))


def build_property_versions(properties: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history from property dimension rows."""
    return PROPERTY_SCD2.build(to_property_history_rows(properties))


def diff_histories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each version in either history as ``added``, ``removed``, ``revised`` or ``same``."""
    version_key = ["listing_id", "valid_from"]
    details = F.struct("valid_to", "city_slug", *TRACKED_COLUMNS)
    old, new = F.col("old"), F.col("new")
    is_unchanged = old.valid_to.eqNullSafe(new.valid_to) & (
        old.city_slug == new.city_slug
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(is_unchanged, "same")
        .otherwise("revised")
    )
    return (
        before.select(*version_key, details.alias("old"))
        .join(after.select(*version_key, details.alias("new")), version_key, "full")
        .select(
            *version_key,
            change_type.alias("change"),
            F.coalesce(new, old).alias("details"),
        )
        .select(*version_key, "change", "details.*")
    )
