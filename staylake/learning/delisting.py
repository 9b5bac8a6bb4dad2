"""Predict permanent delisting with a logistic regression trained on earlier snapshots."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staylake.functions.numbers import clamped
from staylake.functions.parsing import to_flag, to_integer
from staylake.learning.splits import TRAIN, split
from staylake.operators.joins import skew_join
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed

CURRENT = "current"

# L2 regularization strength, as a number of pseudo-observations in which no feature has an effect.
_PRIOR_ROWS = 10.0
_MAX_ITERATIONS = 30
_DAYS_PER_YEAR = 365


def score_delisting_risk(listings: DataFrame) -> DataFrame:
    """Return the ``split``, ``delisted`` label and ``risk`` score for each listing and snapshot.

    Rows in a city's latest snapshot have no label yet; theirs are the actionable predictions.
    """
    listing_window = Window.partitionBy("city_slug", "id").orderBy("snapshot_date")
    features = [
        F.coalesce(feature.cast("double"), F.lit(0.0))
        for feature in _delisting_features(listing_window)
    ]
    listing_features = listings.select(
        *SNAPSHOT_KEY,
        "id",
        F.lead("snapshot_date").over(listing_window).isNull().alias("is_last"),
        F.array(*features).alias("signs"),
    )
    latest_dates = listings.groupBy("city_slug").agg(
        F.max("snapshot_date").alias("latest")
    )
    has_label = F.col("snapshot_date") < F.col("latest")
    dataset = checkpointed(
        skew_join(listing_features, latest_dates, ["city_slug"]).select(
            *SNAPSHOT_KEY,
            F.col("id").alias("listing_id"),
            split(has_label, CURRENT).alias("split"),
            F.when(has_label, F.col("is_last")).alias("delisted"),
            "signs",
        )
    )
    return _with_risk(dataset).select(
        *SNAPSHOT_KEY, "listing_id", "split", "delisted", "risk"
    )


def _with_risk(df: DataFrame) -> DataFrame:
    encoded = df.withColumn("features", array_to_vector(F.col("signs")))
    train = encoded.filter(F.col("split") == TRAIN)
    train_count, delisted_count = train.agg(
        F.count("*"), F.count_if("delisted")
    ).first()
    if delisted_count in (0, train_count):
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        return df.withColumn("risk", F.lit((delisted_count + 1) / (train_count + 2)))
    regression = LogisticRegression(
        regParam=_PRIOR_ROWS / train_count, maxIter=_MAX_ITERATIONS, tol=1e-5
    )
    model = regression.fit(train.withColumn("label", F.col("delisted").cast("double")))
    return model.transform(encoded).withColumn(
        "risk", vector_to_array(F.col("probability"))[1]
    )


def _delisting_features(listing_window: WindowSpec) -> list[Column]:
    """Build delisting features from each row's own and earlier snapshots only, to avoid leakage."""
    availability_rate = (
        clamped(to_integer("availability_365"), 0, _DAYS_PER_YEAR) / _DAYS_PER_YEAR
    )
    years_since_review = F.datediff("snapshot_date", "last_review") / _DAYS_PER_YEAR
    return [
        availability_rate == 0,
        availability_rate,
        availability_rate - F.lag(availability_rate).over(listing_window),
        ~F.col("has_availability"),
        F.col("number_of_reviews") == 0,
        F.log1p(clamped("number_of_reviews", 0, 1000)),
        clamped(years_since_review, 0, 3),
        5 - clamped("review_scores_rating", 1, 5),
        to_flag("host_is_superhost"),
        F.col("instant_bookable"),
        F.log(F.row_number().over(listing_window)),
    ]
