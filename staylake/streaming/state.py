"""Table-backed streaming state that stays correct when a micro-batch is replayed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.silver.cleaning import deduplicate
from staylake.sources.scope import Scope
from staylake.sources.table import Table

# A log partition is compacted once this many batches have appended files to it.
BATCHES_PER_COMPACTION = 8


class BatchLog:
    """A log of the valid rows received from a source table. Readers must deduplicate by key.

    Writes are append-only, except for periodic compaction of a partition to the first row per
    key.
    """

    def __init__(self, state_table: Table, source_table: str):
        self._stored = state_table
        self._source_table = source_table

    def add(self, rows: DataFrame, batch_id: int, scope: Scope) -> DataFrame:
        """Append a batch, and return all rows in the affected partitions, given by ``scope``."""
        batch_id_col = F.lit(batch_id).cast("bigint")
        self._stored.append(rows.withColumn("batch_id", batch_id_col))

        def compact(existing: DataFrame, _: DataFrame) -> DataFrame:
            return deduplicate(existing, self._source_table).withColumn(
                "batch_id", batch_id_col
            )

        logged_rows = self._stored.read(scope)
        batch_counts = logged_rows.groupBy(*scope.columns).agg(
            F.count_distinct("batch_id").alias("n")
        )
        if compaction_scope := Scope.of(
            batch_counts.filter(f"n >= {BATCHES_PER_COMPACTION}"), scope.columns
        ):
            self._stored.update(logged_rows.limit(0), compaction_scope, compact)
            logged_rows = self._stored.read(scope)
        return logged_rows.drop("batch_id")


class RunningCounts:
    """Running row counts per ``key``, stored in the column ``name``."""

    def __init__(self, state_table: Table, key: Sequence[str], name: str):
        self._stored = state_table
        self._key = key
        self._name = name

    def add(
        self, rows: DataFrame, batch_id: int, weight: str | None = None
    ) -> DataFrame:
        """Add a batch to the running counts, and return all counts in the affected partitions.

        If ``weight`` is given, sum that column of pre-aggregated counts instead of counting rows.
        """
        count_expr = F.sum(weight) if weight else F.count("*")
        counts = rows.groupBy(*self._key).agg(
            count_expr.alias(self._name),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        scope = self._stored.partitions_of(rows)
        self._stored.update(counts, scope, self._add_once)
        return self._stored.read(scope).drop("batch_id")

    def _add_once(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Merge a batch's counts idempotently, so replaying the last batch doesn't double-count."""
        is_new_batch = F.min("batch_id") < F.max("batch_id")
        total = F.when(is_new_batch, F.sum(self._name)).otherwise(F.max(self._name))
        grouped = existing.unionByName(incoming).groupBy(*self._key)
        return grouped.agg(total.alias(self._name), F.max("batch_id").alias("batch_id"))
