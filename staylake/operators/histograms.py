"""Single-pass table histograms used to balance rows across Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.sources.literals import typed_frame
from staylake.sources.scope import Scope

ROW_COUNT_COLUMN = "_rows"

# Sampling this many rows per task keeps task sizes within a few percent of the target.
_DRAWS_PER_TASK = 4096
_BINS_PER_TASK = 64


class Bin(NamedTuple):
    """A contiguous id range within one table partition, such as a snapshot.

    Attributes:
        rows: Sums to the exact row count across all bins of a partition.
        size: Estimated row count of the id range, excluding any hot key.
        crowd: Estimated row count of the bin's hot key, an id with over ``rows_per_task`` rows.
        crowd_hash: The ``xxhash64`` of the partition values and the hot key.
    """

    partition: tuple
    lowest_id: int | None
    rows: int
    size: int
    crowd: int
    crowd_hash: int | None


@dataclass(frozen=True)
class Histogram:
    """The exact row count and approximate id distribution of each table partition.

    ``types`` holds the SQL types of the partition columns, followed by that of the id column. The
    distribution only affects task assignment, never the results.
    """

    types: dict[str, str]
    bins: list[Bin]

    @classmethod
    def of(
        cls, rows: DataFrame, columns: Sequence[str], rows_per_task: int
    ) -> Histogram:
        """Build the histogram eagerly. Null ids count toward row totals but not task sizes."""
        *partition_cols, id_col = columns
        stride = max(1, rows_per_task // _DRAWS_PER_TASK)
        sampled_id = F.when(F.rand(seed=0) < 1 / stride, F.col(id_col)).alias(id_col)
        counts = (
            rows.select(*partition_cols, sampled_id)
            .groupBy(*columns)
            .agg(F.count("*").alias(ROW_COUNT_COLUMN))
        )

        size = F.when(F.isnotnull(id_col), F.col(ROW_COUNT_COLUMN) * stride).otherwise(
            0
        )
        rows_before = (
            F.sum(size).over(Window.partitionBy(*partition_cols).orderBy(id_col)) - size
        )
        # A hot key exceeds the bin capacity, so each bin contains at most one.
        is_hot_key = size > rows_per_task
        bins = (
            counts.withColumn(
                "_bin", F.floor(rows_before * _BINS_PER_TASK / rows_per_task)
            )
            .groupBy(*partition_cols, "_bin")
            .agg(
                F.struct(*partition_cols).alias("partition"),
                F.min(id_col).alias("lowest_id"),
                F.sum(ROW_COUNT_COLUMN).alias("rows"),
                F.sum(F.when(~is_hot_key, size).otherwise(0)).alias("size"),
                F.max(F.when(is_hot_key, size).otherwise(0)).alias("crowd"),
                F.max(F.when(is_hot_key, F.xxhash64(*columns))).alias("crowd_hash"),
            )
            .select(*Bin._fields)
        )
        return cls(
            dict(rows.select(*columns).dtypes), [Bin(*row) for row in bins.collect()]
        )

    def __add__(self, other: Histogram) -> Histogram:
        return replace(self, bins=self.bins + other.bins)

    @property
    def size(self) -> int:
        """The estimated number of rows with a non-null id."""
        return sum(bin_.size + bin_.crowd for bin_ in self.bins)

    @property
    def crowd_hashes(self) -> list[int]:
        """The hashes of the hot keys: ids with more rows than the per-task target."""
        return sorted({bin_.crowd_hash for bin_ in self.bins if bin_.crowd})

    def within(self, scope: Scope) -> Histogram:
        """Return the histogram filtered to the partitions in ``scope``."""
        bins = [
            bin_
            for bin_ in self.bins
            if tuple(map(str, bin_.partition)) in scope.members
        ]
        return replace(self, bins=bins)

    def tallies(self, spark: SparkSession) -> DataFrame:
        """Return one row per bin. :data:`ROW_COUNT_COLUMN` sums to each partition's exact count."""
        *partition_types, _ = self.types.items()
        counts = [(*bin_.partition, bin_.rows) for bin_ in self.bins]
        return typed_frame(
            spark, dict([*partition_types, (ROW_COUNT_COLUMN, "bigint")]), counts
        ).coalesce(1)

    def ranges(self, num_tasks: int) -> Iterator[tuple]:
        """Yield balanced half-open id ranges as (partition, low, high, task). None is unbounded."""
        range_starts: dict[tuple, dict[int, int | None]] = {}
        rows_before = 0
        total = sum(bin_.size for bin_ in self.bins) + 1
        for bin_ in sorted(self.bins, key=_nulls_first_sort_key):
            task_id = (rows_before + bin_.size // 2) * num_tasks // total
            range_starts.setdefault(bin_.partition, {}).setdefault(
                task_id, bin_.lowest_id
            )
            rows_before += bin_.size
        for partition, min_id_by_task in range_starts.items():
            _, *bounds = min_id_by_task.values()
            for low, high, task_id in zip(
                [None, *bounds], [*bounds, None], min_id_by_task
            ):
                yield partition, low, high, task_id


def _nulls_first_sort_key(each: Bin) -> list[tuple]:
    return [(value is not None, value) for value in (*each.partition, each.lowest_id)]
