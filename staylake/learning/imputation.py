"""Impute missing prices with an additive model of ln(price).

City, home, neighbourhood and seasonal effects are fitted once each, in order, to the residuals of
the preceding terms. City, neighbourhood and seasonal effects are held in DataFrames, so their
cardinality is not limited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.numbers import clamped, is_positive_finite
from staylake.learning.splits import TRAIN, split
from staylake.operators.joins import skew_join
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed

UNPRICED = "unpriced"

# Feature hashing keeps the regression small enough to solve exactly for any number of home types.
_HASHED_FEATURES = 512
# Shrinkage strength, as a number of pseudo-observations with zero effect.
_PRIOR_LISTINGS = 5.0
_TYPICAL_RATING = 4.5


def impute_prices(priced_listings: DataFrame) -> DataFrame:
    """Return each listing's ``split``, ``predicted_price`` and actual or imputed ``filled_price``.

    The prediction is null only if the training set is empty.
    """
    features = _home_features()
    dataset = checkpointed(
        priced_listings.select(
            *SNAPSHOT_KEY,
            F.col("id").alias("listing_id"),
            split(is_positive_finite("price"), UNPRICED).alias("split"),
            "price",
            F.col("neighbourhood_cleansed").alias("neighbourhood"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    filled_price = F.when(
        F.col("split") == UNPRICED, F.col("predicted_price")
    ).otherwise(F.col("price"))
    return _with_predictions(dataset, list(features)).select(
        *SNAPSHOT_KEY,
        "listing_id",
        "split",
        "price",
        "predicted_price",
        filled_price.alias("filled_price"),
    )


def _with_predictions(df: DataFrame, features: list[str]) -> DataFrame:
    train = df.filter(F.col("split") == TRAIN)
    train_count, min_price, max_price, mean_log_price = train.agg(
        F.count("*"), F.min("price"), F.max("price"), F.avg(F.log("price"))
    ).first()
    if min_price == max_price:
        return df.withColumn("predicted_price", F.lit(min_price).cast("double"))

    df = checkpointed(
        _add_group_effect(df.withColumn("fitted", F.lit(mean_log_price)), ["city_slug"])
    )
    df = checkpointed(_add_regression(df, features, train_count))
    df = _add_group_effect(df, ["city_slug", "neighbourhood"])
    df = _add_group_effect(df, SNAPSHOT_KEY)
    return df.withColumn(
        "predicted_price", clamped(F.exp("fitted"), min_price, max_price)
    )


def _add_group_effect(df: DataFrame, group_key: Sequence[str]) -> DataFrame:
    effect = F.sum(_log_price_residual()) / (
        F.count(_log_price_residual()) + _PRIOR_LISTINGS
    )
    joined = skew_join(
        df, df.groupBy(*group_key).agg(effect.alias("effect")), group_key, "left"
    )
    return _add_effect(joined.fillna({"effect": 0.0}))


def _add_regression(df: DataFrame, features: list[str], train_count: int) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    encoded = hasher.transform(df).drop(*features)
    ridge = LinearRegression(
        predictionCol="effect",
        regParam=_PRIOR_LISTINGS / train_count,
        standardization=False,
        solver="normal",
    )
    model = ridge.fit(
        encoded.withColumn("label", _log_price_residual()).dropna(subset="label")
    )
    return _add_effect(model.transform(encoded).drop("features"))


def _add_effect(df: DataFrame) -> DataFrame:
    return df.withColumn("fitted", F.col("fitted") + F.col("effect")).drop("effect")


def _log_price_residual() -> Column:
    """Return the ln(price) residual of the current fit, or null outside the training set."""
    return F.when(F.col("split") == TRAIN, F.log("price") - F.col("fitted"))


def _home_features() -> dict[str, Column]:
    """Build home features. Strings are categorical, numbers are continuous, nulls are ignored."""
    log_guests = F.log(clamped("accommodates", 1, 32))
    return {
        "room": F.lower("room_type"),
        "home": F.lower("property_type"),
        "guests": log_guests,
        "guests_unknown": log_guests.isNull().cast("double"),
        "bedroom_count": clamped("bedrooms", 0, 8).cast("string"),
        "bathroom_count": F.ceil(clamped("bathrooms", 0, 6)).cast("string"),
        "rating": clamped("review_scores_rating", 1, 5) - _TYPICAL_RATING,
        "superhost": F.col("host_is_superhost"),
    }
