"""Limit the input split size for tables that are many times larger in memory than on disk.

A split of Spark's default size holds about 30 million calendar rows. A task would need gigabytes
to sort them, or to buffer them for a shuffle into many partitions, and would spill to disk.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

MAX_SPLIT_BYTES = 16 * 1024**2

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_UNITS = ["", "k", "m", "g", "t", "p"]


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Run ``read_fn`` with input splits of at most :data:`MAX_SPLIT_BYTES`.

    The split size is configured on the session that opens the files. A separate session opens
    them, so the configuration of ``spark`` is unchanged and applies to all downstream steps.
    """
    if _parse_byte_size(spark.conf.get(_SPLIT_SETTING)) <= MAX_SPLIT_BYTES:
        return read_fn(spark.read)
    settings = spark.conf.getAll | {_SPLIT_SETTING: str(MAX_SPLIT_BYTES)}
    df = read_fn(_session_with_settings(spark, frozenset(settings.items())).read)
    # A union inherits the session of its first DataFrame, which is empty and gets optimized away.
    return spark.createDataFrame([], df.schema).limit(0).union(df)


@lru_cache(maxsize=8)
def _session_with_settings(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings:
        # Keys without the "spark." prefix configure file systems and file formats.
        if not key.startswith("spark.") or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** _UNITS.index(unit)
