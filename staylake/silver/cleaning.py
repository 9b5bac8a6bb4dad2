"""Apply the cleaning rules to raw rows from any number of snapshots at once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.dedup import (
    first_per_key,
    first_per_key_in_groups,
    first_per_key_in_ranges,
)
from staylake.operators.frames import (
    move_columns_first,
    union_with_label,
    with_columns_no_pushdown,
)
from staylake.operators.histograms import Histogram
from staylake.operators.joins import skew_join
from staylake.schema import ROWS_PER_TASK, SNAPSHOT_KEY, SOURCE_COLUMNS
from staylake.silver.rules import RULES


def silver_key(table: str) -> list[str]:
    """Return the primary key columns of a silver table."""
    return [*SNAPSHOT_KEY, *RULES[table].key]


def parse_rows(raw: DataFrame, table: str) -> DataFrame:
    """Parse and normalize the values of every raw row."""
    rules = RULES[table]
    checked_exprs = {check.column: rules.values[check.column] for check in rules.checks}
    unchecked_exprs = {
        name: expr for name, expr in rules.values.items() if name not in checked_exprs
    }
    return with_columns_no_pushdown(raw.drop("landed_at"), checked_exprs).withColumns(
        unchecked_exprs
    )


def parse_valid_rows(raw: DataFrame, table: str) -> DataFrame:
    """Return the parsed rows that pass the table's checks, without deduplicating them."""
    df = parse_rows(raw, table)
    for check in RULES[table].checks:
        df = df.filter(check.passes(check.column))
    return df


def deduplicate(valid_df: DataFrame, table: str) -> DataFrame:
    """Keep the first row for each key, in source file order.

    The result doesn't depend on how rows are batched, so this can also merge stored and new rows.
    Tables with many rows per id, such as the calendar, are counted eagerly and partitioned by id.
    """
    # Put the id first, since sorts resolve most comparisons on the leading key column alone.
    id_column, *other_key_columns = RULES[table].key
    group_columns = [id_column, *SNAPSHOT_KEY]
    if other_key_columns:
        key_columns = [*group_columns, *other_key_columns]
        deduped_df = first_per_key_in_groups(
            valid_df, group_columns, key_columns, "row_id", ROWS_PER_TASK[table]
        )
    else:
        deduped_df = first_per_key(valid_df, group_columns, "row_id")
    return move_columns_first(deduped_df, silver_key(table))


def deduplicate_for_write(
    valid_df: DataFrame, table: str, histogram: Histogram | None = None
) -> DataFrame:
    """Return the same rows as :func:`deduplicate`, partitioned for the silver file layout.

    Passing a precomputed ``histogram`` avoids scanning the rows to plan the partitions.
    """
    key_columns = silver_key(table)
    group_columns = _snapshot_and_id_columns(table)
    deduped_df = first_per_key_in_ranges(
        valid_df, group_columns, key_columns, "row_id", ROWS_PER_TASK[table], histogram
    )
    return move_columns_first(deduped_df, key_columns)


def compute_id_histogram(parsed_df: DataFrame, table: str) -> Histogram:
    """Compute the row count and id distribution of parsed rows per snapshot."""
    return Histogram.of(
        parsed_df, _snapshot_and_id_columns(table), ROWS_PER_TASK[table]
    )


def raw_histogram(raw: DataFrame, table: str) -> Histogram:
    """Compute the total raw row count and the id distribution of valid rows per snapshot."""
    rules = RULES[table]
    checked_exprs = {check.column: rules.values[check.column] for check in rules.checks}
    valid_id = F.when(rules.rejection.isNull(), F.col(rules.key[0]))
    return compute_id_histogram(
        raw.withColumns(checked_exprs).withColumn(rules.key[0], valid_id), table
    )


def clean_table(raw: DataFrame, table: str) -> DataFrame:
    """Parse, validate and deduplicate a raw table into one silver row per snapshot and key."""
    return deduplicate(parse_valid_rows(raw, table), table)


def clean_tables(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply :func:`clean_table` to each of the given raw tables."""
    return {table: clean_table(df, table) for table, df in raw.items()}


def rejected(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return every raw row that :func:`clean_table` drops, with its ``reason`` and ``raw_values``.

    For a ``duplicate``, ``kept_row_id`` identifies the row that was kept instead.
    """
    rejected_by_table = {
        table: _find_rejected_rows(df, table) for table, df in raw.items()
    }
    return union_with_label(rejected_by_table, "table_name")


def _snapshot_and_id_columns(table: str) -> list[str]:
    return [*SNAPSHOT_KEY, RULES[table].key[0]]


def _find_rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    key_columns = silver_key(table)
    source_columns = SOURCE_COLUMNS[table]
    duplicate_keys_df = (
        parse_valid_rows(raw, table)
        .groupBy(*key_columns)
        .agg(F.min("row_id").alias("kept_row_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    checked_df = parse_rows(
        raw.withColumn("raw_values", F.array(*source_columns)), table
    ).select(
        "row_id", *key_columns, "raw_values", RULES[table].rejection.alias("reason")
    )
    is_invalid = F.col("reason").isNotNull()
    return (
        skew_join(
            checked_df, duplicate_keys_df, key_columns, "left", condition=~is_invalid
        )
        .filter(is_invalid | (F.col("row_id") != F.col("kept_row_id")))
        .select(
            "row_id",
            *SNAPSHOT_KEY,
            F.coalesce("reason", F.lit("duplicate")).alias("reason"),
            "kept_row_id",
            F.map_from_arrays(F.lit(source_columns), "raw_values").alias("raw_values"),
        )
    )
