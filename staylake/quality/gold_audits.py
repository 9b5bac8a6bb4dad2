"""Audit the property dimension for distribution drift and price outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.numbers import is_positive_finite
from staylake.operators.joins import skew_join
from staylake.operators.medians import large_group_medians
from staylake.operators.snapshots import join_previous_snapshot, build_timeline
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed

OUTLIER_FACTOR = 10


def compute_distribution_drift(
    properties: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's distribution drift between consecutive snapshots.

    ``shifted_share`` is the total variation distance, from 0 to 1: the share of rows that would
    have to change to restore the previous distribution. ``rising_value`` is the value whose share
    increased most, and ``rising_share`` is that increase. Null counts as a value.
    """
    group_key = [*SNAPSHOT_KEY, "column_name"]
    value_counts = checkpointed(
        properties.withColumns({name: F.col(name).cast("string") for name in columns})
        .unpivot(SNAPSHOT_KEY, list(columns), "column_name", "value")
        .groupBy(*group_key, "value")
        .count()
    )
    totals = value_counts.groupBy(*group_key).agg(F.sum("count").alias("total"))
    shares = skew_join(value_counts, totals, group_key).withColumn(
        "share", F.col("count") / F.col("total")
    )
    share_delta = F.col("share") - F.col("previous_share")
    return (
        join_previous_snapshot(
            shares, build_timeline(value_counts), ["column_name", "value"], ["share"]
        )
        .fillna(0.0, ["share", "previous_share"])
        .groupBy(*group_key, "previous_date")
        .agg(
            (F.sum(F.abs(share_delta)) / 2).alias("shifted_share"),
            F.max_by("value", F.struct(share_delta, "value")).alias("rising_value"),
            F.max(share_delta).alias("rising_share"),
        )
    )


def find_price_outliers(
    properties: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return listings priced more than ``factor`` times above or below their ``typical_price``.

    Calendar prices reach gold without a range check. ``typical_price`` is the median of the
    snapshot's positive prices, so the comparison works in any currency. Non-positive and
    non-finite prices are flagged too.
    """
    price = F.col("price")
    median_price = F.col("median")
    priced_listings = checkpointed(
        properties.select(*SNAPSHOT_KEY, "listing_id", price).dropna()
    )
    medians = large_group_medians(
        priced_listings.filter(is_positive_finite(price)), SNAPSHOT_KEY, "price"
    )
    outlier_reason = (
        F.when(~is_positive_finite(price), "impossible")
        .when(price > median_price * factor, "too_high")
        .when(price * factor < median_price, "too_low")
    )
    return (
        skew_join(priced_listings, medians, SNAPSHOT_KEY, "left")
        .select(
            *priced_listings.columns,
            median_price.alias("typical_price"),
            outlier_reason.alias("problem"),
        )
        .filter(F.isnotnull("problem"))
    )
