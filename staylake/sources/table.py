"""Tables stored as plain partitioned Parquet that any engine can read."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import compress

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staylake.functions.columns import quoted
from staylake.operators.shares import repartition_by_range
from staylake.sources.filesystem import FileSystem, WorkFolder
from staylake.sources.partitions import folders, replace_partitions
from staylake.sources.scope import Scope, filter_to_scope
from staylake.sources.splits import read_in_small_splits

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

_SCHEMA_FILE = "_schema.json"
_SCOPE_FILE = "_scope.json"
_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"
_CATALOG_COMMENT = "An external table of a staylake lake"
# Snappy, the default, barely compresses IDs and hashed keys, which make up most of these tables.
_FILE_OPTIONS = {"compression": "zstd"}


class Table:
    """A Parquet table that supports one writer process at a time.

    The schema is stored alongside the data, so that empty tables can be read, partition columns
    keep their types, and columns added by later snapshots are visible without opening every file.

    Rows derived from the table itself can't be recomputed after a partial overwrite. They are fully
    staged first, and the next write publishes anything an interrupted write left staged.

    ``derived`` maps generated partition columns to their SQL expressions. These columns exist only
    in partition paths and are hidden from readers and writers.

    With ``rows_per_task``, staged data is published in range partitions of about that many rows,
    and each read task scans only a few of the resulting files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        derived: Mapping[str, str] | None = None,
        rows_per_task: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._derived = dict(derived or {})
        self._rows_per_task = rows_per_task
        self._files = FileSystem(spark)
        parent, _, name = path.rpartition("/")
        self._staging = f"{parent}/_staging/{name}"
        self._lock = threading.Lock()

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._files.exists(f"{self.path}/{_SCHEMA_FILE}")

    def read(self, scope: Scope | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``scope``. Pruned partitions are not listed."""
        if not self.exists():
            raise FileNotFoundError(
                f"no table at {self.path}: run the job that stores it first"
            )
        schema = self._stored_schema()
        exprs = [
            self._stored_value(field)
            for field in schema
            if field.name not in self._derived
        ]
        if scope is not None and self._has_folders_for(scope):
            paths = filter(
                self._files.exists, folders(self.path, self.partition_by, scope)
            )
            return self._scan(schema, *paths).selectExpr(*exprs)
        return filter_to_scope(self._scan(schema, self.path).selectExpr(*exprs), scope)

    def partitions_of(self, df: DataFrame) -> Scope:
        """Return the partitions that the rows of ``df`` belong to."""
        return Scope.of(self._located(df), self.partition_by)

    def stored_among(self, scope: Scope) -> Scope:
        """Return the partitions in ``scope`` that exist in storage."""
        exists_mask = map(
            self._files.exists, folders(self.path, self.partition_by, scope)
        )
        return Scope(scope.columns, frozenset(compress(scope, exists_mask)))

    def register(self, name: str) -> None:
        """Register this as an external table in the Spark catalog, with its current schema."""
        catalog = self.spark.catalog
        location = self._files.stat(self.path).path
        if catalog.tableExists(name):
            if catalog.getTable(name).description != _CATALOG_COMMENT:
                raise ValueError(f"the catalog has another table named {name}")
            self.spark.sql(f"DROP TABLE {name}")
        catalog.createTable(
            name, location, "parquet", self._stored_schema(), _CATALOG_COMMENT
        )

    def read_for_update(self) -> DataFrame:
        """Recover any interrupted write, then read the table as the next write will see it."""
        with self._writing():
            return self.read()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        with self._writing():
            self._write_all(df)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        with self._writing():
            self._extend_schema(df)
            writer = self._arranged(df).write.options(**_FILE_OPTIONS)
            writer.parquet(self.path, "append", self.partition_by)

    def replace(
        self, df: DataFrame, scope: Scope | None, *, arranged: bool = False
    ) -> None:
        """Overwrite the rows in ``scope`` with ``df``, or the whole table if ``scope`` is None.

        The scope's columns must be a prefix or a superset of the partition columns. Set ``arranged``
        if ``df`` is already range-partitioned and sorted, to replace whole partitions without
        another shuffle.
        """

        def replace_in_scope(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return scope.exclude(existing_df).unionByName(
                incoming_df, allowMissingColumns=True
            )

        with self._writing():
            if scope is None:
                self._write_all(df, arranged)
            elif self._has_folders_for(scope):
                self._write(df, scope, arranged)
            else:
                self._update(df, scope.project(self.partition_by), replace_in_scope)

    def update(
        self,
        incoming_df: DataFrame,
        scope: Scope,
        merge_fn: MergeFn,
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions in ``scope`` with ``merge_fn(existing_df, incoming_df)``.

        Set ``arranged`` if the output of ``merge_fn`` is already range-partitioned and sorted.
        """
        with self._writing():
            self._update(incoming_df, scope, merge_fn, arranged)

    def merge(
        self,
        incoming_df: DataFrame,
        merge_key: str,
        merge_fn: MergeFn,
        also: Scope | None = None,
        among: Scope | None = None,
    ) -> None:
        """Merge ``incoming_df`` into the partitions that contain or will contain one of its keys.

        ``among``, if given, limits the partitions searched for existing keys. Partitions with rows
        in ``also`` are merged too. Only partitions whose rows change are rewritten.
        """
        with self._writing():
            if not self.exists():
                self._update(incoming_df, self.partitions_of(incoming_df), merge_fn)
                return
            matched_df = self.read(among).join(incoming_df, merge_key, "left_semi")
            if also:
                matched_df = matched_df.unionByName(self.read(also))
            affected_scope = self.partitions_of(
                matched_df.unionByName(incoming_df, allowMissingColumns=True)
            )
            staging_folder = self._files.work_folder(self._staging, "update")
            existing_df = self.read(affected_scope)
            staging_table = Table(self.spark, staging_folder.path)
            staging_table._write_all(merge_fn(existing_df, incoming_df))
            changed_scope = self._differing(existing_df, staging_table.read())
            if extra_scope := changed_scope - affected_scope:
                staging_table.append(self.read(extra_scope))
            self._commit(staging_folder, changed_scope)

    def _scan(self, schema: StructType, *paths: str) -> DataFrame:
        def read(reader: DataFrameReader) -> DataFrame:
            return reader.schema(schema).option("basePath", self.path).parquet(*paths)

        return (
            read_in_small_splits(self.spark, read)
            if self._rows_per_task
            else read(self.spark.read)
        )

    @contextmanager
    def _writing(self) -> Iterator[None]:
        with self._lock:
            for folder in self._files.children(self._staging):
                is_staged = self._files.exists(f"{folder.path}/{_STAGED}")
                if is_staged and not self._files.exists(f"{folder.path}/{_PUBLISHED}"):
                    self._publish(folder.path)
            yield

    def _update(
        self,
        incoming_df: DataFrame,
        scope: Scope,
        merge_fn: MergeFn,
        arranged: bool = False,
    ) -> None:
        target_paths = folders(self.path, self.partition_by, scope)
        if not (self.exists() and any(map(self._files.exists, target_paths))):
            self._write(merge_fn(incoming_df.limit(0), incoming_df), scope, arranged)
            return
        staging_folder = self._files.work_folder(self._staging, "update")
        Table(self.spark, staging_folder.path)._write_all(
            merge_fn(self.read(scope), incoming_df)
        )
        self._commit(staging_folder, scope)

    def _differing(self, before_df: DataFrame, after_df: DataFrame) -> Scope:
        """Detect changed partitions by comparing the sums of their row hashes."""

        def hash_rows(df: DataFrame, sign: int) -> DataFrame:
            columns = [quoted(name) for name in sorted(df.columns)]
            row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast(
                "decimal(20, 0)"
            )
            return self._located(df).select(
                *self.partition_by, (row_hash * sign).alias("_hash")
            )

        grouped_hashes = (
            hash_rows(before_df, -1)
            .union(hash_rows(after_df, 1))
            .groupBy(*self.partition_by)
        )
        hash_diff_df = grouped_hashes.agg(F.sum("_hash").alias("_balance"))
        return Scope.of(hash_diff_df.filter("_balance != 0"), self.partition_by)

    def _commit(self, staging_folder: WorkFolder, scope: Scope) -> None:
        self._files.write_text(
            f"{staging_folder.path}/{_SCOPE_FILE}", json.dumps(list(scope))
        )
        self._files.write_text(f"{staging_folder.path}/{_STAGED}", "")
        self._publish(staging_folder.path)
        staging_folder.remove()

    def _publish(self, staging_path: str) -> None:
        members = json.loads(self._files.read_text(f"{staging_path}/{_SCOPE_FILE}"))
        scope = Scope(tuple(self.partition_by), frozenset(map(tuple, members)))
        df = scope.select(self._located(Table(self.spark, staging_path).read()))
        if self._rows_per_task:
            sort_columns = [*self.partition_by, *self._sort_by]
            repartitioned_df = repartition_by_range(
                df, sort_columns, df.count(), self._rows_per_task
            )
            self._write(
                repartitioned_df.sortWithinPartitions(*sort_columns),
                scope,
                arranged=True,
            )
        else:
            self._write(df, scope)
        self._files.write_text(f"{staging_path}/{_PUBLISHED}", "")

    def _write(self, df: DataFrame, scope: Scope, arranged: bool = False) -> None:
        self._extend_schema(df)
        if not scope:
            return
        if self.partition_by:
            output_df = self._located(df) if arranged else self._arranged(df)
            replace_partitions(
                output_df, self.path, self.partition_by, scope, "parquet", _FILE_OPTIONS
            )
        else:
            self._write_all(df)

    def _write_all(self, df: DataFrame, arranged: bool = False) -> None:
        output_df = self._located(df) if arranged else self._arranged(df)
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.options(**_FILE_OPTIONS).parquet(
            self.path, "overwrite", self.partition_by
        )
        self._extend_schema(df)

    def _has_folders_for(self, scope: Scope) -> bool:
        return list(scope.columns) == self.partition_by[: len(scope.columns)]

    def _located(self, df: DataFrame) -> DataFrame:
        for name, sql in self._derived.items():
            df = df.withColumn(name, F.expr(sql))
        return df

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows by partition for well-sized files, splitting large partitions."""
        if not self.partition_by:
            return df
        rebalanced_df = self._located(df).hint("rebalance", *self.partition_by)
        return rebalanced_df.sortWithinPartitions(*self.partition_by, *self._sort_by)

    def _stored_value(self, field: StructField) -> str:
        """Return a column's SQL, restoring empty partition values that Spark reads as null."""
        name = quoted(field.name)
        if field.name in self.partition_by and field.dataType == StringType():
            return f"coalesce({name}, '') AS {name}"
        return name

    def _stored_schema(self) -> StructType:
        return StructType.fromJson(
            json.loads(self._files.read_text(f"{self.path}/{_SCHEMA_FILE}"))
        )

    def _extend_schema(self, df: DataFrame) -> None:
        schema = self._located(df).schema
        fields = list(self._stored_schema()) if self.exists() else []
        existing_names = {field.name.lower() for field in fields}
        new_fields = [
            field for field in schema if field.name.lower() not in existing_names
        ]
        if new_fields:
            fields += [StructField(field.name, field.dataType) for field in new_fields]
            self._files.write_text(
                f"{self.path}/{_SCHEMA_FILE}", StructType(fields).json()
            )
