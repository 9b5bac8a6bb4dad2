"""Join helpers that preserve parallelism when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At a few hundred bytes each, this many rows fit on any executor.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_few(df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its maximum row count is within the limit."""
    return F.broadcast(df) if at_most <= MAX_BROADCAST_ROWS else df


def skew_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join whose skewed partitions AQE can split.

    Spark only splits a skewed partition when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That rules out joins where one side was just
    aggregated by ``join_keys``, or the result is aggregated by them next. Also joining on a hash of
    the keys gives the join its own partitioning, which avoids both cases. A side that turns out to
    be small is still broadcast.
    """
    right_keys = [f"_right_{name}" for name in join_keys]
    conditions = [
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in zip(join_keys, right_keys)
    ]
    conditions.append(F.xxhash64(*join_keys) == F.xxhash64(*right_keys))
    if condition is not None:
        conditions.append(condition)
    renamed_right = right.withColumnsRenamed(dict(zip(join_keys, right_keys)))
    return left.join(renamed_right, conditions, how).drop(*right_keys)
