"""Repartition DataFrames by row count.

Spark sizes tasks by compressed bytes. A calendar row takes a few bytes in a file or a shuffle but
over a hundred in a sort or a hash table, so tasks sized that way would hold gigabytes or spill.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.histograms import Histogram
from staylake.operators.joins import MAX_BROADCAST_ROWS
from staylake.sources.literals import typed_frame

TASK_COLUMN = "_task"

# To use idle cores, a full-size task is split into at most this many smaller tasks.
_MAX_CUTS = 8
# Above this many tasks, Spark buffers shuffled rows, so a task id on each row would cost memory.
# The limit also bounds the number of ranges that each row is compared with.
_MAX_NUMBERED_TASKS = 200


def task_count(spark: SparkSession, count: int, rows_per_task: int) -> int:
    """Return the number of tasks for ``count`` rows, averaging at most ``rows_per_task`` each."""
    required_tasks = count / rows_per_task
    return max(
        1,
        ceil(required_tasks),
        min(int(required_tasks * _MAX_CUTS), spark.sparkContext.defaultParallelism),
    )


def repartition_by_range(
    rows: DataFrame,
    columns: Sequence[str],
    count: int,
    rows_per_task: int,
    histogram: Histogram | None = None,
) -> DataFrame:
    """Range-partition about ``count`` rows evenly by ``columns``, keeping equal values together.

    Spark evaluates the input an extra time to sample range boundaries. Passing a ``histogram``
    avoids that pass, unless there are too many tasks. The result then includes :data:`TASK_COLUMN`,
    which the next step must add to its grouping keys to avoid a shuffle.
    """
    num_tasks = task_count(rows.sparkSession, count, rows_per_task)
    # The task id column widens each row, so increase the task count proportionally.
    adjusted_tasks = num_tasks + ceil(num_tasks / len(rows.columns))
    if (
        histogram is not None
        and num_tasks > 1
        and adjusted_tasks <= _MAX_NUMBERED_TASKS
    ):
        ranges = list(histogram.ranges(adjusted_tasks))
        if len(ranges) <= MAX_BROADCAST_ROWS:
            return _with_task_id(rows, columns, ranges).repartitionById(
                adjusted_tasks, TASK_COLUMN
            )
    return rows.repartitionByRange(num_tasks, *columns)


def _with_task_id(
    rows: DataFrame, columns: Sequence[str], ranges: Sequence[tuple]
) -> DataFrame:
    """Add the task id of each row's range. Rows outside all ranges default to task 0."""
    *partition_types, (id_col, id_type) = rows.select(*columns).dtypes
    range_schema = {f"_range_{name}": data_type for name, data_type in partition_types}
    range_schema |= {"_low": id_type, "_high": id_type}
    range_rows = [
        (*values, low, high, task_id) for values, low, high, task_id in ranges
    ]
    lookup = typed_frame(
        rows.sparkSession, range_schema | {TASK_COLUMN: "int"}, range_rows
    )
    conditions = [
        *(
            F.col(name).eqNullSafe(F.col(f"_range_{name}"))
            for name, _ in partition_types
        ),
        F.isnull("_low") | (F.col(id_col) >= F.col("_low")),
        F.isnull("_high") | (F.col(id_col) < F.col("_high")),
    ]
    return (
        rows.join(F.broadcast(lookup), conditions, "left")
        .drop(*range_schema)
        .fillna({TASK_COLUMN: 0})
    )
