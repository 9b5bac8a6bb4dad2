"""Readers for the silver and gold tables of a data lake written by another pipeline.

The expected layout is ``cleaned/city=C/snapshot_date=D/T/`` and
``star_schema/table=T/city=C/snapshot_date=D/``. The files may contain their own ``city`` and
``snapshot_date`` columns, which partition discovery would override with the values in the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.frames import move_columns_first
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.filesystem import FileSystem
from staylake.sources.partitions import extract_partition_value


def foreign_silver(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Read all snapshots of a cleaned table, or return None if there are none."""
    df = _read(spark, f"{root}/cleaned/city=*/snapshot_date=*/{table}")
    return df and df.withColumn(
        "snapshot_date", F.col("snapshot_date").try_cast("date")
    )


def foreign_gold(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Read all snapshots of a star schema table with dates as strings, or return None if absent."""
    return _read(spark, f"{root}/star_schema/table={table}/city=*/snapshot_date=*")


def _read(spark: SparkSession, path_glob: str) -> DataFrame | None:
    if not FileSystem(spark).glob(path_glob):
        return None
    options = {
        "mergeSchema": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.parquet",
    }
    url = F.col("_metadata.file_path")
    partition_keys = {"city_slug": "city", "snapshot_date": "snapshot_date"}
    partition_values = {
        name: extract_partition_value(url, key) for name, key in partition_keys.items()
    }
    return move_columns_first(
        spark.read.parquet(path_glob, **options).withColumns(partition_values),
        SNAPSHOT_KEY,
    )
