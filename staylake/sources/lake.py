"""Data lake layout: the location and partitioning of each table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from staylake.schema import ROWS_PER_TASK, SNAPSHOT_KEY
from staylake.sources.scope import Scope
from staylake.sources.scratch import new_scratch_folder
from staylake.sources.table import Table

OPEN_VERSIONS = Scope(("closed_on",), frozenset({("open",)}))

_CITY_PARTITION_COLUMNS = ["city_slug"]
_SILVER_SORT_COLUMNS = {
    "listings": ["id"],
    "calendar": ["listing_id", "date"],
    "reviews": ["id"],
}


class Lake:
    """All lake layers under one root path, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        if not root or not root.strip():
            raise ValueError("a lake needs a target location")
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_folder(spark, "lake").path)

    @property
    def raw_folder(self) -> str:
        """Path of the bronze layer, which stores the publisher's CSV text unchanged."""
        return f"{self.root}/raw"

    def downloads(self) -> Table:
        """Return the table of decompressed files pending upload to the bronze layer."""
        return self._table("downloads", [*SNAPSHOT_KEY, "table_name"])

    def landed(self, table: str) -> Table:
        """Return a table of delivered records, stored as strings with their source file."""
        return self._table(f"landed/{table}")

    def registry(self, name: str) -> Table:
        """Return the load registry's ``marks`` table or the ``state`` table derived from it."""
        return self._table(f"registry/{name}")

    def silver(self, table: str) -> Table:
        """Return the cleaned ``listings``, ``calendar`` or ``reviews`` table."""
        sort_by = _SILVER_SORT_COLUMNS[table]
        rows_per_task = ROWS_PER_TASK[table]
        return self._table(
            f"silver/{table}", SNAPSHOT_KEY, sort_by, rows_per_task=rows_per_task
        )

    def quarantine(self) -> Table:
        """Return the table of raw rows rejected during cleaning."""
        return self._table("quarantine", SNAPSHOT_KEY)

    def gold(self, table: str) -> Table:
        """Return a star schema table or the underlying calendar prices table."""
        return self._table(f"gold/{table}", SNAPSHOT_KEY)

    def mart(self, name: str) -> Table:
        """Return an aggregate table for analysts, partitioned by snapshot."""
        return self._table(f"marts/{name}", SNAPSHOT_KEY)

    def history(self, name: str) -> Table:
        """Return a table that spans snapshots. A merge rewrites only changed city partitions."""
        return self._table(f"history/{name}", _CITY_PARTITION_COLUMNS)

    def versions(self, name: str) -> Table:
        """Return an SCD type 2 table, partitioned by end date to avoid rewriting closed versions."""
        derived = {"closed_on": "coalesce(string(valid_to), 'open')"}
        return self._table(
            f"history/{name}", [*derived, *_CITY_PARTITION_COLUMNS], derived=derived
        )

    def monitoring(self, name: str) -> Table:
        """Return a metrics table with a few rows per snapshot."""
        return self._table(f"monitoring/{name}")

    def stream_progress(self, stream: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/streams/{stream}/progress"

    def stream_table(
        self, stream: str, name: str, partition_by: Sequence[str]
    ) -> Table:
        """Return a table that is private to one stream."""
        return self._table(f"streams/{stream}/{name}", partition_by)

    def _table(
        self,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        derived: Mapping[str, str] | None = None,
        rows_per_task: int | None = None,
    ) -> Table:
        if path not in self._tables:
            location = f"{self.root}/{path}"
            table = Table(
                self.spark, location, partition_by, sort_by, derived, rows_per_task
            )
            self._tables.setdefault(path, table)
        return self._tables[path]
