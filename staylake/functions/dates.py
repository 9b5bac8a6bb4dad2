"""Date and time expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.columns import ColumnOrName, as_column, reused

# Dates outside this year range are typos or placeholders.
FIRST_PLAUSIBLE_YEAR = 1900
LAST_PLAUSIBLE_YEAR = 2099

_SATURDAY = 5


def format_iso_date(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``, the gold layer's storage format for dates."""
    return as_column(day).cast("string")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for an invalid date."""
    return as_column(text).try_cast("date")


@reused
def plausible_iso_text(day: ColumnOrName) -> Column:
    """Apply :func:`format_iso_date`, returning null outside the plausible year range."""
    return F.when(
        F.year(day).between(FIRST_PLAUSIBLE_YEAR, LAST_PLAUSIBLE_YEAR),
        format_iso_date(day),
    )


@reused
def date_key(day: ColumnOrName) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= _SATURDAY


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, the storage format for timestamps."""
    return F.convert_timezone(
        None, F.lit("UTC"), as_column(timestamp).cast("timestamp_ntz")
    )


def utc_now() -> Column:
    """Return the start time of the current query in UTC."""
    return to_utc_ntz(F.current_timestamp())
