"""Silver table audits: consistency checks across the three tables of a snapshot."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.parsing import to_id, to_integer
from staylake.operators.frames import union_with_label
from staylake.operators.joins import skew_join
from staylake.operators.snapshots import join_with_delivery_flag
from staylake.schema import SNAPSHOT_KEY
from staylake.silver.cleaning import parse_rows
from staylake.silver.rules import RULES

ID_COLUMNS = {
    "listings": ["id", "host_id"],
    "calendar": ["listing_id"],
    "reviews": ["id", "listing_id", "reviewer_id"],
}

_LISTING_KEY = [*SNAPSHOT_KEY, "listing_id"]
_AVAILABILITY_DAYS = 30


def find_orphans(
    raw_listings: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count cleaned rows with no silver listing, per table and listing id, with the ``cause``."""
    listing_status_df = (
        parse_rows(raw_listings, "listings")
        .groupBy(*SNAPSHOT_KEY, F.col("id").alias("listing_id"))
        .agg(F.bool_or(RULES["listings"].rejection.isNull()).alias("kept"))
    )
    listing_snapshots_df = raw_listings.select(
        *SNAPSHOT_KEY, F.lit(True).alias("has_file")
    ).distinct()
    counts_by_table = {
        table: df.groupBy(*_LISTING_KEY).agg(F.count("*").alias("orphan_count"))
        for table, df in child_tables.items()
    }
    orphans_df = (
        union_with_label(counts_by_table, "table_name")
        .join(listing_status_df, _LISTING_KEY, "left")
        .filter(~F.col("kept").eqNullSafe(True))
    )
    cause = (
        F.when(F.isnull("has_file"), "no_listings_file")
        .when(F.isnull("kept"), "listing_unknown")
        .otherwise("listing_rejected")
    )
    return skew_join(orphans_df, listing_snapshots_df, SNAPSHOT_KEY, "left").select(
        "table_name", *_LISTING_KEY, "orphan_count", cause.alias("cause")
    )


def reconcile_listing_counts(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compare each listing's stated review and available night counts with reviews and calendar.

    A computed count is null, not 0, when its source table is missing from the snapshot.
    """
    days_ahead = F.datediff("date", "snapshot_date")
    is_available_in_window = F.col("available") & days_ahead.between(
        0, _AVAILABILITY_DAYS - 1
    )
    stated_counts_df = listings.select(
        *SNAPSHOT_KEY,
        F.col("id").alias("listing_id"),
        F.col("number_of_reviews").alias("stated_reviews"),
        to_integer("availability_30").alias("stated_open_nights"),
    )
    with_reviews_df = _with_count(
        stated_counts_df, reviews, F.lit(True), "counted_reviews"
    )
    return _with_count(
        with_reviews_df, calendar, is_available_in_window, "counted_open_nights"
    ).select(
        *_LISTING_KEY,
        "stated_reviews",
        "counted_reviews",
        (F.col("stated_reviews") == F.col("counted_reviews")).alias("reviews_agree"),
        "stated_open_nights",
        "counted_open_nights",
        (F.col("stated_open_nights") == F.col("counted_open_nights")).alias(
            "nights_agree"
        ),
    )


def wide_ids(clean: DataFrame, table: str) -> DataFrame:
    """Count rows and distinct ids that overflow a 32-bit integer, per snapshot and id column."""
    id_columns = ID_COLUMNS[table]
    parsed_ids = {
        name: to_id(name) for name in id_columns if name not in RULES[table].parsers
    }
    value = F.col("value")
    overflowing_id = F.when(~value.between(-(2**31), 2**31 - 1), value)
    return (
        clean.withColumns(parsed_ids)
        .unpivot(SNAPSHOT_KEY, id_columns, "column_name", "value")
        .groupBy(*SNAPSHOT_KEY, "column_name")
        .agg(
            F.count(value).alias("rows_with_id"),
            F.count(overflowing_id).alias("wide_rows"),
            F.count_distinct(overflowing_id).alias("wide_ids"),
            F.max(value).alias("max_id"),
        )
    )


def _with_count(
    listings: DataFrame, child_df: DataFrame, condition: Column, count_column: str
) -> DataFrame:
    counts_df = child_df.groupBy(*_LISTING_KEY).agg(
        F.count_if(condition).alias(count_column)
    )
    joined_df = join_with_delivery_flag(listings, counts_df, "listing_id", count_column)
    count = F.when(F.col("delivered"), F.coalesce(count_column, F.lit(0)))
    return joined_df.withColumn(count_column, count).drop("delivered")
