"""Build small DataFrames from literal values such as settings and folder names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_frame(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str | None]]
) -> DataFrame:
    """Create a DataFrame of string columns.

    Uses Arrow so that Spark knows the data size and needs no Python worker to read it.
    """
    rows = list(rows)
    arrays = [
        pa.array([row[index] for row in rows], pa.string())
        for index in range(len(columns))
    ]
    return spark.createDataFrame(pa.table(arrays, names=list(columns)))


def typed_frame(
    spark: SparkSession,
    column_types: Mapping[str, str],
    rows: Iterable[Sequence[object]],
) -> DataFrame:
    """Create a DataFrame of strings, dates and integers, given the SQL type of each column."""
    string_rows = (
        [None if value is None else str(value) for value in row] for row in rows
    )
    typed_columns = [
        F.col(name).cast(data_type) for name, data_type in column_types.items()
    ]
    return text_frame(spark, list(column_types), string_rows).select(*typed_columns)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that Spark optimizes out of any query plan."""
    null_struct = F.lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)
