"""Type 2 slowly changing dimensions: one row per version, valid over [valid_from, valid_to)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.keys import surrogate_key
from staylake.operators.joins import skew_join


@dataclass(frozen=True)
class Scd2:
    """The SCD Type 2 versioning rules for one dimension.

    A key is observed at most once per source and date, so each key has few rows regardless of the
    size of the dimension.

    Attributes:
        key: Natural key that identifies a dimension member over time.
        tracked: Columns whose changes open a new version. Comparisons are null-safe.
        tie_break: Column used to deduplicate a key's observations on one date; the lowest is kept.
    """

    key: str
    tracked: Sequence[str]
    tie_break: str

    def sightings(self, df: DataFrame, effective_date: Column) -> DataFrame:
        """Convert rows to observations: the open versions that ``build`` and ``merge`` expect."""
        return df.select(
            self.key,
            effective_date.alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"),
            surrogate_key(self.key, effective_date).alias("version_id"),
            *(name for name in df.columns if name != self.key),
        )

    def build(self, observations: DataFrame) -> DataFrame:
        """Build the full history in one shuffle. Changes close versions; missing keys do not."""
        window = Window.partitionBy(self.key).orderBy("valid_from", self.tie_break)

        def filter_changed(df: DataFrame, value: Column) -> DataFrame:
            has_changed = ~value.eqNullSafe(F.lag(value).over(window))
            return (
                df.withColumn("_changed", has_changed)
                .filter("_changed")
                .drop("_changed")
            )

        deduplicated = filter_changed(observations, F.col("valid_from"))
        versions = filter_changed(deduplicated, F.struct(*self.tracked))
        return versions.withColumn("valid_to", F.lead("valid_from").over(window))

    def merge(self, history: DataFrame, observations: DataFrame) -> DataFrame:
        """Merge newer observations into ``history``. Closed versions are not shuffled.

        Observations no newer than a key's open version are ignored, so the merge is idempotent.
        Late-arriving data requires rebuilding the key's history.
        """
        is_open = F.col("valid_to").isNull()
        current = history.filter(is_open).withColumn("_opened", F.col("valid_from"))
        current_valid_from = F.max("_opened").over(Window.partitionBy(self.key))
        is_outdated = F.isnull("_opened") & (F.col("valid_from") <= current_valid_from)
        combined = (
            current.unionByName(observations, allowMissingColumns=True)
            .withColumn("_outdated", is_outdated.eqNullSafe(True))
            .filter(~F.col("_outdated"))
            .drop("_opened", "_outdated")
        )
        return history.filter(~is_open).unionByName(self.build(combined))

    def as_of(self, history: DataFrame, dates: Sequence[date]) -> DataFrame:
        """Return the versions valid on each of ``dates``, with the date in an ``as_of`` column."""
        date_array = F.lit(sorted(set(dates))).cast("array<date>")
        return history.select(F.explode(date_array).alias("as_of"), "*").filter(
            valid_on("as_of")
        )

    def attach(self, events: DataFrame, date_col: str, history: DataFrame) -> DataFrame:
        """Left-join each event to its key's version valid on ``date_col`` (point-in-time join)."""
        return skew_join(
            events, history, [self.key], "left", condition=valid_on(date_col)
        )

    def changes(self, history: DataFrame) -> DataFrame:
        """Return a row per version and tracked attribute that differs from the previous version."""
        window = Window.partitionBy(self.key).orderBy("valid_from")
        comparisons = [
            F.struct(
                F.lit(name).alias("attribute"),
                F.lag(name).over(window).cast("string").alias("old_value"),
                F.col(name).cast("string").alias("new_value"),
            )
            for name in self.tracked
        ]
        days = F.datediff("valid_from", F.lag("valid_from").over(window))
        return (
            history.withColumns(
                {"comparisons": F.array(*comparisons), "days_since_version": days}
            )
            .filter(F.col("days_since_version").isNotNull())
            .select(
                self.key,
                F.col("valid_from").alias("changed_on"),
                F.inline("comparisons"),
                "days_since_version",
            )
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        )


def valid_on(date_col: str) -> Column:
    """Return a predicate that matches versions valid on the date in ``date_col``."""
    not_yet_closed = F.col("valid_to").isNull() | (F.col(date_col) < F.col("valid_to"))
    return (F.col("valid_from") <= F.col(date_col)) & not_yet_closed
