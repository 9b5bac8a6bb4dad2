"""Exact lower medians: the value at position ceil(n/2), without interpolation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.columns import ColumnOrName

# Buckets have a relative width of 0.1%, so fewer than 1.5 million cover all doubles.
_BUCKETS_PER_LOG_UNIT = 1000
_LOG_MAX_DOUBLE = 710.0


def array_median(values: ColumnOrName) -> Column:
    """Return the lower median of an array without nulls. Intended for groups of bounded size."""
    return F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))


def large_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's row count (``rows``) and the lower ``median`` of its non-null values.

    Groups may be of any size, and keys must not be null. Rows are first counted per distinct value.
    The counts are then summed into narrow buckets to locate the one containing the median, so a
    single task only has to sort the distinct values of that bucket.
    """
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows"))
        .withColumn("band", _log_bucket(F.col(value_col)))
    )
    window = Window.partitionBy(*keys)
    weight = F.when(F.col("band").isNotNull(), F.col("rows")).otherwise(0)
    rows_before = F.sum(weight).over(window.orderBy("band")) - weight
    median_rank = F.shiftright(F.sum(weight).over(window) + 1, 1)
    buckets = histogram.groupBy(*keys, "band").agg(F.sum("rows").alias("rows"))
    median_buckets = (
        buckets.select(
            *keys,
            "band",
            weight.alias("weight"),
            (median_rank - rows_before).alias("position"),
        )
        .filter(F.col("position").between(1, F.col("weight")))
        .drop("weight")
    )
    medians = (
        histogram.join(median_buckets, [*keys, "band"])
        .withColumn("reached", F.sum("rows").over(window.orderBy(value_col)))
        .filter(F.col("reached") >= F.col("position"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias("median"))
    )
    return (
        buckets.groupBy(*keys)
        .agg(F.sum("rows").alias("rows"))
        .join(medians, list(keys), "left")
    )


def _log_bucket(value: Column) -> Column:
    """Return a non-decreasing log-scale bucket index. NaN shares the top bucket with infinity."""
    magnitude = F.least(F.log1p(F.abs(value)), F.lit(_LOG_MAX_DOUBLE))
    signed_log = F.when(value < 0, -magnitude).when(value >= 0, magnitude)
    return F.floor(signed_log * _BUCKETS_PER_LOG_UNIT)
