"""The set of snapshots, or other table partitions, that a job processes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylake.functions.columns import quoted, text_literal
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.literals import text_frame

# A scope identifies partitions, so it grows with cities and dates, not with row count. Exceeding
# this limit means that it was built from the wrong columns.
MAX_MEMBERS = 1_000_000


@dataclass(frozen=True)
class Scope:
    """An immutable set of partition values, stored as tuples of strings.

    Unlike a DataFrame, it is unaffected by later writes to its source table.
    """

    columns: tuple[str, ...]
    members: frozenset[tuple[str, ...]]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str] = SNAPSHOT_KEY) -> Scope:
        """Collect the distinct values of ``columns``. With no columns, match the whole table."""
        if not columns:
            return cls((), frozenset({()}))
        distinct_rows = (
            rows.select(*columns).distinct().limit(MAX_MEMBERS + 1).collect()
        )
        if len(distinct_rows) > MAX_MEMBERS:
            raise ValueError(
                f"{list(columns)} have too many values to be partition columns"
            )
        return cls(
            tuple(columns), frozenset(tuple(map(str, row)) for row in distinct_rows)
        )

    @classmethod
    def snapshots(cls, *snapshots: tuple[str, date | str]) -> Scope:
        """Build a scope from (city slug, snapshot date) pairs."""
        return cls(
            tuple(SNAPSHOT_KEY), frozenset((city, str(day)) for city, day in snapshots)
        )

    def __iter__(self) -> Iterator[tuple[str, ...]]:
        return iter(sorted(self.members))

    def __len__(self) -> int:
        return len(self.members)

    def __or__(self, other: Scope) -> Scope:
        return replace(self, members=self.members | other.members)

    def __sub__(self, other: Scope) -> Scope:
        return replace(self, members=self.members - other.members)

    def project(self, columns: Sequence[str]) -> Scope:
        """Widen the scope by projecting it onto a subset of its columns."""
        indices = [self.columns.index(name) for name in columns]
        members = frozenset(
            tuple(member[index] for index in indices) for member in self.members
        )
        return Scope(tuple(columns), members)

    def within(self, column: str, value: str) -> Scope:
        """Narrow the scope by prepending a ``column`` fixed to ``value``."""
        members = frozenset((value, *member) for member in self.members)
        return Scope((column, *self.columns), members)

    def below(self, value: str) -> Scope:
        """Filter the leading column to ``value``, then drop it. Inverse of :meth:`within`."""
        members = frozenset(member[1:] for member in self.members if member[0] == value)
        return Scope(self.columns[1:], members)

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the rows inside the scope."""
        return rows.filter(self._condition(rows.schema))

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows outside the scope."""
        return rows.filter(f"({self._condition(rows.schema)}) IS NOT TRUE")

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of string columns with one row per member."""
        return text_frame(spark, self.columns, self)

    def _condition(self, schema: StructType) -> str:
        """Build the SQL predicate. Values that fail to cast, like 30 February, match nothing.

        Per-column IN lists enable partition and row group pruning. A final IN list of full tuples
        selects the exact members.
        """
        if not self.columns or not self.members:
            return "true" if self.members else "false"
        column_types = {
            name: schema[name].dataType.simpleString() for name in self.columns
        }

        def cast_literal(name: str, value: str) -> str:
            return f"try_cast({text_literal(value)} AS {column_types[name]})"

        def build_in_predicate(names: tuple[str, ...]) -> str:
            members = (
                f"({', '.join(map(cast_literal, names, member))})"
                for member in self.project(names)
            )
            return f"({', '.join(map(quoted, names))}) IN ({', '.join(members)})"

        return " AND ".join(
            map(build_in_predicate, dict.fromkeys([*zip(self.columns), self.columns]))
        )


def filter_to_scope(rows: DataFrame, scope: Scope | None) -> DataFrame:
    """Return the rows inside ``scope``, or all rows if it is None."""
    return rows if scope is None else scope.select(rows)
