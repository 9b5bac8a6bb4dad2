"""K-means market segmentation of listings by price, size and availability."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.numbers import is_positive_finite
from staylake.functions.parsing import to_integer
from staylake.operators.joins import skew_join
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed

SEGMENTS = 6
SCORES = ["price_score", "size_score", "availability_score"]

_SEED = 7
_MAX_ITERATIONS = 60
# K-means has converged once centroids move less than this many standard deviations.
_TOLERANCE = 0.005
_CELLS_PER_STDDEV = 20


def segment_listings(listings: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Return the z-scores and ``segment`` of each listing that has all three features."""
    scored = compute_z_scores(listings)
    grid_cells = checkpointed(_aggregate_to_grid(scored))
    num_segments = min(num_segments, grid_cells.count())
    if num_segments < 2:
        return scored.withColumn("segment", F.lit(0))
    assemble = VectorAssembler(inputCols=SCORES, outputCol="features").transform
    kmeans = KMeans(
        k=num_segments,
        weightCol="listings",
        predictionCol="segment",
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    return kmeans.fit(assemble(grid_cells)).transform(assemble(scored)).drop("features")


def compute_z_scores(listings: DataFrame) -> DataFrame:
    """Standardize the features per city, which makes prices comparable across currencies."""
    feature_cols = [
        F.log("price"),
        F.col("accommodates"),
        to_integer("availability_365"),
    ]
    features = checkpointed(
        listings.filter(is_positive_finite("price"))
        .select(
            *SNAPSHOT_KEY,
            F.col("id").alias("listing_id"),
            *(
                col.cast("double").alias(name)
                for name, col in zip(SCORES, feature_cols)
            ),
        )
        .dropna()
    )
    stats = features.groupBy("city_slug").agg(
        *(F.avg(name).alias(f"{name}_mean") for name in SCORES),
        *(_deviation(name).alias(f"{name}_deviation") for name in SCORES),
    )
    z_scores = [
        F.expr(f"coalesce(({name} - {name}_mean) / {name}_deviation, 0D) AS {name}")
        for name in SCORES
    ]
    return skew_join(features, stats, ["city_slug"]).select(
        *SNAPSHOT_KEY, "listing_id", *z_scores
    )


def _aggregate_to_grid(scored: DataFrame) -> DataFrame:
    """Bin listings into weighted grid points, so iteration cost doesn't grow with the data."""
    bin_cols = [F.floor(F.col(name) * _CELLS_PER_STDDEV) for name in SCORES]
    mean_cols = [F.avg(name).alias(name) for name in SCORES]
    grid_cells = scored.groupBy(*bin_cols).agg(
        F.count("*").alias("listings"), *mean_cols
    )
    return grid_cells.select("listings", *SCORES)


def _deviation(col_name: str) -> Column:
    """Return the population stddev, or null for a constant column to avoid rounding noise."""
    return F.when(F.min(col_name) < F.max(col_name), F.stddev_pop(col_name))
