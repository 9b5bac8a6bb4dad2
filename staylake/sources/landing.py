"""The landing folder: one Parquet file or folder per input table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from staylake.schema import INPUT_SCHEMAS, TABLES
from staylake.sources.filesystem import FileSystem
from staylake.sources.splits import read_in_small_splits

_SMALL_SPLIT_TABLES = {f"raw_{table}" for table in TABLES}


class Landing:
    """Reads the input tables of a landing folder with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the input table exists in the landing folder."""
        return FileSystem(self.spark).exists(self._path(name))

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""

        def read(reader: DataFrameReader) -> DataFrame:
            return reader.schema(INPUT_SCHEMAS[name]).parquet(self._path(name))

        if name in _SMALL_SPLIT_TABLES:
            return read_in_small_splits(self.spark, read)
        return read(self.spark.read)

    def raw(self, table: str) -> DataFrame:
        """Read the raw ``listings``, ``calendar`` or ``reviews`` records."""
        return self.table(f"raw_{table}")

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the three raw tables, keyed by name."""
        return {table: self.raw(table) for table in TABLES}

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
