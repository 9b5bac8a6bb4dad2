"""Raw table audits: column profiles, parse failures and duplicate key conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.text import blank_to_null
from staylake.schema import SNAPSHOT_KEY, SOURCE_COLUMNS
from staylake.silver.cleaning import silver_key, parse_valid_rows
from staylake.silver.rules import RULES

# HLL sketches with 2**13 buckets estimate a distinct count with a standard error of about 1.2%.
_SKETCH_SIZE_BITS = 13


def column_profile(raw: DataFrame, table: str) -> DataFrame:
    """Compute null counts, lengths and approximate distinct counts per column in a single pass."""
    # Hash the values first because HLL sketches ignore empty strings.
    stats_exprs = [f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({name}) AS null_count,
            min(length({name})) AS min_length,
            max(length({name})) AS max_length,
            hll_sketch_estimate(
                hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {_SKETCH_SIZE_BITS})
            ) AS distinct_values
        )""" for name in SOURCE_COLUMNS[table]]
    return raw.agg(F.array(*map(F.expr, stats_exprs)).alias("columns")).select(
        F.inline("columns")
    )


def parse_failures(raw: DataFrame, table: str) -> DataFrame:
    """Count parse failures per snapshot and column, and report the most frequent failing value.

    Rows are pre-aggregated by their combination of failed values. Nearly all rows have none, so
    this reduces the table to a few rows per snapshot before it is unpivoted to one row per column.
    """
    rules = RULES[table]
    failed_values = [
        F.when(F.isnull(rules.values[name]), blank_to_null(name)).alias(
            f"failed_{name}"
        )
        for name in rules.parsers
    ]
    present_counts = [
        F.count(blank_to_null(name)).alias(f"present_{name}") for name in rules.parsers
    ]
    stack_args = ", ".join(
        f"'{name}', failed_{name}, present_{name}" for name in rules.parsers
    )
    failed_value = F.col("failure")
    count = F.col("count")
    failure_count = F.when(failed_value.isNotNull(), count).otherwise(0)
    return (
        raw.groupBy(*SNAPSHOT_KEY, *failed_values)
        .agg(*present_counts)
        .selectExpr(
            *SNAPSHOT_KEY,
            f"stack({len(rules.parsers)}, {stack_args}) AS (column_name, failure, count)",
        )
        .groupBy(*SNAPSHOT_KEY, "column_name", "failure")
        .agg(F.sum(count).alias("count"))
        .groupBy(*SNAPSHOT_KEY, "column_name")
        .agg(
            F.sum(count).alias("present_values"),
            F.sum(failure_count).alias("failed_values"),
            F.min_by(failed_value, F.struct(-failure_count, failed_value)).alias(
                "top_failure"
            ),
            F.max(failure_count).alias("top_failure_count"),
        )
    )


def key_conflicts(raw: DataFrame, table: str) -> DataFrame:
    """Find duplicate keys among valid rows, counting their ``copies`` and distinct ``variants``."""
    key_columns = silver_key(table)
    id_column, *date_columns = RULES[table].key
    non_key_values = F.struct(
        *(name for name in SOURCE_COLUMNS[table] if name not in key_columns)
    )
    return (
        parse_valid_rows(raw.withColumn("content", non_key_values), table)
        .groupBy(*key_columns, "content")
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("row_id"))
        .groupBy(
            *SNAPSHOT_KEY,
            F.col(id_column).alias("key_id"),
            F.coalesce(*date_columns, F.lit(None).cast("date")).alias("key_date"),
        )
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min("row_id").alias("kept_row_id"),
        )
        .filter(F.col("copies") > 1)
    )
