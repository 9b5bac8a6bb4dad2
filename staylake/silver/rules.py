"""Cleaning rules for the three source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.parsing import (
    to_date,
    to_decimal,
    to_flag,
    to_id,
    to_integer,
    to_money,
)
from staylake.functions.text import blank_to_null, title_case

ColumnParser = Callable[[str], Column]

# Listings with a nightly price outside this range, in local currency, are rejected as invalid.
MIN_LISTED_PRICE = 0
MAX_LISTED_PRICE = 10_000


@dataclass(frozen=True)
class Check:
    """A rule that rejects a row with ``reason`` unless its parsed ``column`` satisfies ``passes``."""

    reason: str
    column: str
    passes: ColumnParser = F.isnotnull


@dataclass(frozen=True)
class TableRules:
    """Cleaning rules for one table. Columns without a rule pass through unchanged.

    Attributes:
        key: Columns that uniquely identify a row within a snapshot.
        parsers: Per-column functions that cast a string to another type, or to null on failure.
        normalizers: Per-column functions that normalize a string without changing its type.
        checks: Validation rules, in order. The first failure determines the rejection reason.
    """

    key: Sequence[str]
    parsers: Mapping[str, ColumnParser]
    normalizers: Mapping[str, ColumnParser]
    checks: Sequence[Check]

    @property
    def columns(self) -> list[str]:
        """The columns required to clean the table."""
        return [*self.parsers, *self.normalizers]

    @cached_property
    def values(self) -> dict[str, Column]:
        """The parsing and normalization expressions, keyed by column name."""
        return {
            name: transform(name)
            for name, transform in {**self.parsers, **self.normalizers}.items()
        }

    @cached_property
    def rejection(self) -> Column:
        """The rejection reason for a parsed row, or null if the row is valid."""
        return F.coalesce(
            *(
                F.when(~check.passes(check.column), check.reason)
                for check in self.checks
            )
        )


def _price_in_range(name: str) -> Column:
    return F.isnull(name) | F.col(name).between(MIN_LISTED_PRICE, MAX_LISTED_PRICE)


RULES = {
    "listings": TableRules(
        key=["id"],
        parsers={
            "id": to_id,
            "last_scraped": to_date,
            "host_since": to_date,
            "accommodates": to_integer,
            "bathrooms": to_decimal,
            "bedrooms": to_integer,
            "beds": to_integer,
            "price": to_money,
            "minimum_nights": to_integer,
            "maximum_nights": to_integer,
            "has_availability": to_flag,
            "number_of_reviews": to_integer,
            "first_review": to_date,
            "last_review": to_date,
            "review_scores_rating": to_decimal,
            "review_scores_cleanliness": to_decimal,
            "review_scores_location": to_decimal,
            "instant_bookable": to_flag,
        },
        normalizers={
            "host_name": blank_to_null,
            "neighbourhood_cleansed": title_case,
            "property_type": F.trim,
            "room_type": F.trim,
        },
        checks=[
            Check("bad_id", "id"),
            Check("price_out_of_range", "price", _price_in_range),
        ],
    ),
    "calendar": TableRules(
        key=["listing_id", "date"],
        parsers={
            "listing_id": to_id,
            "date": to_date,
            "available": to_flag,
            "price": to_money,
            "adjusted_price": to_money,
            "minimum_nights": to_integer,
            "maximum_nights": to_integer,
        },
        normalizers={},
        checks=[Check("bad_listing_id", "listing_id"), Check("bad_date", "date")],
    ),
    "reviews": TableRules(
        key=["id"],
        parsers={
            "listing_id": to_id,
            "id": to_id,
            "date": to_date,
            "reviewer_id": to_id,
        },
        normalizers={"reviewer_name": F.trim, "comments": blank_to_null},
        checks=[Check("bad_id", "id"), Check("bad_listing_id", "listing_id")],
    ),
}
