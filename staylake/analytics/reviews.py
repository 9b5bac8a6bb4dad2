"""Reports on review activity as a proxy for demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.frames import move_columns_first, union_all
from staylake.operators.snapshots import latest_per_key
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed

_MONTH_KEY = ["city_slug", "review_month"]
_MONTHLY_COUNTS = ["reviews", "listings", "reviewers", "new_reviewers"]
_MONTHS_PER_YEAR = 12

# HLL sketches with 2**14 buckets use at most 16 kB and have a standard error of about 0.8%.
_SKETCH_SIZE_BITS = 14
_SKETCH_COLUMNS = {"reviewers": "reviewer_id", "listings": "listing_id"}
# Indexed by the number of snapshot key columns that are rolled up.
_LEVELS = ["snapshot", "city", "total"]


def monthly_activity(reviews: DataFrame) -> DataFrame:
    """Count reviews, reviewed listings and reviewers per city and month, zero-filling gaps.

    Reviews are deduplicated across snapshots. A reviewer counts as new in the month of their
    first review in any city.
    """
    unique_reviews = checkpointed(
        latest_per_key(reviews, "id")
        .filter(F.col("date").isNotNull())
        .withColumn("review_month", F.trunc("date", "month"))
        .select(*_MONTH_KEY, "listing_id", "reviewer_id")
    )
    review_counts = unique_reviews.groupBy(*_MONTH_KEY).agg(
        F.count("*").alias("reviews"), F.count_distinct("listing_id").alias("listings")
    )
    first_month = F.min("review_month").over(Window.partitionBy("reviewer_id"))
    reviewer_counts = (
        unique_reviews.filter(F.col("reviewer_id").isNotNull())
        .select(*_MONTH_KEY, "reviewer_id")
        .distinct()
        .withColumn("is_new", F.col("review_month") == first_month)
        .groupBy(*_MONTH_KEY)
        .agg(
            F.count("*").alias("reviewers"), F.count_if("is_new").alias("new_reviewers")
        )
    )
    month_range = F.sequence(
        F.min("review_month"), F.max("review_month"), F.expr("INTERVAL 1 MONTH")
    )
    month_spine = unique_reviews.groupBy("city_slug").agg(
        F.explode(month_range).alias("review_month")
    )
    trailing_year_window = (
        Window.partitionBy("city_slug")
        .orderBy("review_month")
        .rowsBetween(1 - _MONTHS_PER_YEAR, 0)
    )
    return (
        union_all([review_counts, reviewer_counts, month_spine])
        .fillna(0)
        .groupBy(*_MONTH_KEY)
        .agg(*(F.sum(name).alias(name) for name in _MONTHLY_COUNTS))
        .withColumn(
            "trailing_year_reviews", F.sum("reviews").over(trailing_year_window)
        )
    )


def build_snapshot_sketches(reviews: DataFrame) -> DataFrame:
    """Build one row of HLL sketches per snapshot, which can be merged to estimate distinct counts."""
    sketches = [
        F.hll_sketch_agg(id_column, _SKETCH_SIZE_BITS).alias(name)
        for name, id_column in _SKETCH_COLUMNS.items()
    ]
    reviews_with_reviewer = reviews.filter(F.col("reviewer_id").isNotNull())
    return reviews_with_reviewer.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("review_rows"), *sketches
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers and listings per snapshot, per city and overall from sketches."""
    level = F.get(F.lit(_LEVELS), F.bit_count(F.grouping_id()))
    estimates = sketches.rollup(*SNAPSHOT_KEY).agg(
        level.alias("level"),
        F.sum("review_rows").alias("review_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        ),
    )
    return move_columns_first(estimates, ["level"])
