"""Deterministic deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from staylake.functions.columns import ColumnOrName, quoted
from staylake.operators.histograms import Histogram
from staylake.operators.shares import TASK_COLUMN, repartition_by_range, task_count

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampNTZType)
_DAYS_PER_BLOCK = 8
# Rows are counted in this many hash buckets, regardless of the number of groups.
_GROUP_STATS_BUCKETS = 1024


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key. Tied rows must be identical.

    Each task shuffles only one row per key, regardless of the number of duplicates. Fixed-width
    values use a hash aggregation. Strings force Spark to sort, in which case ranking whole rows is
    cheaper than aggregating each column.
    """
    if not _has_fixed_width(df, key_cols):
        return top_per_key(df, key_cols, [order_col], 1)
    value_cols = [quoted(name) for name in df.columns if name not in key_cols]
    agg_exprs = [
        F.expr(f"min_by({name}, {quoted(order_col)}) AS {name}") for name in value_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs)


def first_per_key_in_ranges(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    order_col: str,
    rows_per_task: int,
    histogram: Histogram | None = None,
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, into balanced range partitions sorted by key.

    A single shuffle both co-locates duplicates and partitions the rows for writing. Range
    boundaries fall between values of ``group_cols``, a prefix of ``key_cols``. Without a
    ``histogram`` of those columns, the rows are counted eagerly to size the partitions and scanned
    again to find the boundaries.
    """
    stats = _GroupStats.of(df, group_cols, rows_per_task, histogram)
    pre_deduplicated = stats.thinned(df, key_cols, order_col)
    partitioned = repartition_by_range(
        pre_deduplicated, group_cols, stats.count, rows_per_task, histogram
    )
    window_cols = (
        [*key_cols, TASK_COLUMN] if TASK_COLUMN in partitioned.columns else key_cols
    )
    return (
        _first_per_key_by_sort(partitioned, window_cols, order_col)
        .drop(TASK_COLUMN)
        .sortWithinPartitions(*key_cols)
    )


def first_per_key_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    order_col: str,
    rows_per_task: int,
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, for mostly unique keys too numerous for map tasks.

    Rows are partitioned by ``group_cols``, a prefix of ``key_cols``, so they compress well in the
    shuffle and later per-group steps need no further shuffle. The rows are counted eagerly to size
    the partitions.
    """
    stats = _GroupStats.of(df, group_cols, rows_per_task)
    if stats.count <= rows_per_task:
        return first_per_key(df, key_cols, order_col)
    num_partitions = task_count(df.sparkSession, stats.count, rows_per_task)
    return _first_per_key_by_sort(
        stats.thinned(df, key_cols, order_col).repartition(num_partitions, *group_cols),
        key_cols,
        order_col,
    )


def first_value_per_day(
    df: DataFrame, key_cols: Sequence[str], date_col: str, order_col: str, value: Column
) -> DataFrame:
    """Return the ``value`` that :func:`first_per_key` would keep per key and day, without dates.

    Each key has one row per block of consecutive days, with nulls in its ``values`` array for
    missing days. When a key's days are co-located, this divides the shuffled row count by the
    block size.
    """
    epoch_day = F.unix_date(date_col)
    slot = F.pmod(epoch_day, F.lit(_DAYS_PER_BLOCK))
    agg_sql = ", ".join(
        f"min_by(_value, {quoted(order_col)}) FILTER (WHERE _slot = {index})"
        for index in range(_DAYS_PER_BLOCK)
    )
    return (
        df.withColumns({"_value": value, "_slot": slot, "_block": epoch_day - slot})
        .groupBy(*key_cols, "_block")
        .agg(F.expr(f"array({agg_sql})").alias("values"))
        .drop("_block")
    )


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    limit: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based rank in ``rank_col`` if given.

    Spark applies the limit on both sides of the shuffle, so each task shuffles at most ``limit``
    rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    top_rows = df.withColumn("_position", row_number).filter(f"_position <= {limit}")
    return (
        top_rows.withColumnRenamed("_position", rank_col)
        if rank_col
        else top_rows.drop("_position")
    )


@dataclass(frozen=True)
class _GroupStats:
    """Row count and skew statistics for a grouped DataFrame.

    ``crowded`` is a predicate for rows in groups too large for one task, or None if there are none.
    """

    count: int
    crowded: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        rows_per_task: int,
        histogram: Histogram | None = None,
    ) -> _GroupStats:
        if histogram is not None:
            skewed_hashes = histogram.crowd_hashes
            return cls(
                histogram.size,
                F.xxhash64(*group_cols).isin(skewed_hashes) if skewed_hashes else None,
            )
        bucket = F.pmod(F.xxhash64(*group_cols), F.lit(_GROUP_STATS_BUCKETS))
        bucket_sizes = dict(df.groupBy(bucket).count().collect())
        row_count = sum(bucket_sizes.values())
        skew_threshold = row_count / _GROUP_STATS_BUCKETS + rows_per_task
        skewed_buckets = sorted(
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > skew_threshold
        )
        return cls(row_count, bucket.isin(skewed_buckets) if skewed_buckets else None)

    def thinned(
        self, df: DataFrame, key_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        """Deduplicate skewed groups with map-side reduction, leaving other rows unchanged."""
        if self.crowded is None:
            return df
        deduplicated = first_per_key(df.filter(self.crowded), key_cols, order_col)
        return df.filter(~self.crowded).unionByName(deduplicated)


def _first_per_key_by_sort(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate like :func:`first_per_key` by sorting, matching how ``min_by`` skips nulls."""
    sort_order = (
        F.asc_nulls_last(order_col)
        if _has_fixed_width(df, key_cols)
        else F.asc(order_col)
    )
    return top_per_key(df, key_cols, [sort_order], 1)


def _has_fixed_width(df: DataFrame, key_cols: Sequence[str]) -> bool:
    value_fields = [field for field in df.schema if field.name not in key_cols]
    return all(isinstance(field.dataType, _FIXED_WIDTH) for field in value_fields)
