"""A like-for-like price index that models ln(price) with listing and snapshot fixed effects.

Demeaning log prices within each listing removes the listing effects from the least squares
problem, leaving one normal equation per snapshot. Spark aggregates these equations over all
listings, and a task then solves each city's system, which has only one row per snapshot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.numbers import is_positive_finite
from staylake.operators.tasks import register_pickle_by_value
from staylake.schema import SNAPSHOT_KEY

register_pickle_by_value(__name__)

BASE_INDEX = 100.0

_SCHEMA = "city_slug string, snapshot_date date, base_date date, listings bigint, price_index double"


def price_index(priced_listings: DataFrame) -> DataFrame:
    """Compute each snapshot's price index relative to its city's first snapshot.

    The index is null if no chain of shared listings connects the two snapshots.
    """
    return (
        _build_normal_equations(priced_listings)
        .groupBy("city_slug")
        .applyInPandas(_solve_city, _SCHEMA)
    )


def _build_normal_equations(priced_listings: DataFrame) -> DataFrame:
    """Compute the weighted listing ``overlap`` for each pair of snapshots.

    Diagonal entries also hold the snapshot's listing count and sum of demeaned log prices.
    """
    listing_window = Window.partitionBy("city_slug", "id")
    log_price = F.log("price")
    # Listings in the same set of snapshots have equal weights, so aggregate before pairing dates.
    pattern_totals = (
        priced_listings.where(is_positive_finite("price"))
        .select(
            *SNAPSHOT_KEY,
            F.sort_array(F.collect_list("snapshot_date").over(listing_window)).alias(
                "seen_on"
            ),
            (log_price - F.avg(log_price).over(listing_window)).alias("deviation"),
        )
        .groupBy(*SNAPSHOT_KEY, "seen_on")
        .agg(F.count("*").alias("listings"), F.sum("deviation").alias("deviation"))
    )
    return (
        pattern_totals.withColumn("other_date", F.explode("seen_on"))
        .groupBy(*SNAPSHOT_KEY, "other_date")
        .agg(
            F.sum(F.col("listings") / F.size("seen_on")).alias("overlap"),
            F.sum("listings").alias("listings"),
            F.sum("deviation").alias("deviation"),
        )
    )


def _solve_city(equations: pd.DataFrame) -> pd.DataFrame:
    diagonal = equations[equations.snapshot_date == equations.other_date]
    snapshots = diagonal.sort_values("snapshot_date")
    matrix = equations.pivot(
        index="snapshot_date", columns="other_date", values="overlap"
    )
    overlap = matrix.fillna(0).to_numpy()
    normal_matrix = np.diag(snapshots.listings) - overlap

    # Fixing the base snapshot's effect at 0 makes all connected snapshots' effects identifiable.
    free_mask = _connected_to_base_snapshot(overlap > 0)
    free_mask[0] = False
    effects = np.full(len(snapshots), np.nan)
    effects[0] = 0
    effects[free_mask] = np.linalg.solve(
        normal_matrix[np.ix_(free_mask, free_mask)], snapshots.deviation[free_mask]
    )
    return snapshots[[*SNAPSHOT_KEY, "listings"]].assign(
        base_date=snapshots.snapshot_date.iloc[0],
        price_index=BASE_INDEX * np.exp(effects),
    )


def _connected_to_base_snapshot(adjacency: np.ndarray) -> np.ndarray:
    reachable = adjacency[0]
    while ((next_reachable := adjacency[reachable].any(axis=0)) != reachable).any():
        reachable = next_reachable
    return reachable.copy()
