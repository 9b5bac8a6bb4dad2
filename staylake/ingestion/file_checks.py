"""Validate source file parts before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.schema import TABLES, required_columns
from staylake.sources.pieces import profile_pieces, table_of_url


def validate_file_parts(file_parts: DataFrame) -> DataFrame:
    """Return a validation ``verdict`` for each file part, with its counts and missing columns."""
    table = F.col("table_name")
    header = F.col("header")
    parts_with_table = file_parts.withColumn("table_name", table_of_url()).select(
        "file_id",
        "table_name",
        F.when(table.isNotNull(), F.col("content")).alias("content"),
    )
    required = F.coalesce(
        *(
            F.when(table == name, F.lit(sorted(required_columns(name))))
            for name in TABLES
        )
    )
    missing = F.array_except(required, header)
    validation_status = (
        F.when(table.isNull(), "unknown_table")
        .when(header.isNull(), "unreadable")
        .when(F.size(missing) > 0, "missing_columns")
        .when(F.col("records") == 0, "empty")
        .when(F.col("ragged_records") > 0, "ragged")
        .otherwise("ok")
    )
    return profile_pieces(parts_with_table).select(
        "file_id",
        "table_name",
        validation_status.alias("verdict"),
        F.array_size(header).alias("header_columns"),
        "records",
        "ragged_records",
        F.array_join(missing, ",").alias("missing_columns"),
    )
