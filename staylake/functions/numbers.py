"""Numeric binning, and rounding that is unaffected by floating-point error or row order."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.columns import ColumnOrName, as_column, reused


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite. Nulls propagate."""
    return F.abs(value) < math.inf


def is_positive_finite(value: ColumnOrName) -> Column:
    """Return whether the value is positive and finite (has a finite logarithm). Nulls propagate."""
    return (as_column(value) > 0) & is_finite(value)


@reused
def clamped(value: ColumnOrName, lowest: float, highest: float) -> Column:
    """Clamp the value to ``[lowest, highest]``, returning null for null or NaN."""
    clamped_value = F.least(F.greatest(value, F.lit(lowest)), F.lit(highest))
    return F.when(F.isnotnull(value) & ~F.isnan(value), clamped_value)


def band(
    value: ColumnOrName,
    upper_limits: Mapping[str, float],
    top_label: str,
    null_label: str,
) -> Column:
    """Return the first label whose exclusive upper limit exceeds the value, else ``top_label``."""
    value = as_column(value)
    label = F.when(value.isNull(), null_label)
    for name, limit in upper_limits.items():
        label = label.when(value < limit, name)
    return label.otherwise(top_label)


@reused
def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    digits: int,
    *,
    half_even: bool = False,
) -> Column:
    """Round the exact quotient of two integers, returning null if the denominator is 0.

    Rounds half away from zero by default, or half to even if ``half_even`` is set.
    """
    quotient = F.try_divide(as_column(numerator).cast("decimal(20,0)"), denominator)
    return (F.bround if half_even else F.round)(quotient, digits).cast("double")


def rounded_percent(part: ColumnOrName, total: ColumnOrName, digits: int) -> Column:
    """Return the percentage of ``total``, rounded half away from zero; null if ``total`` is 0."""
    return rounded_ratio(as_column(part) * 100, total, digits)


@reused
def rounded_integer_mean(value: ColumnOrName, digits: int) -> Column:
    """Aggregate an integer column to its mean, rounded half away from zero."""
    return rounded_ratio(F.sum(value), F.count(value), digits)


@reused
def rounded_decimal_mean(value: ColumnOrName, digits: int) -> Column:
    """Aggregate doubles to their mean using decimal arithmetic, rounded half away from zero.

    The mean of 4.83 and 4.84 is 4.835 and rounds up, whereas a floating-point sum can fall on
    either side of the tie depending on row order. Groups containing a value that can't be cast to
    decimal, such as NaN, fall back to double arithmetic.
    """
    decimal_value = as_column(value).try_cast("decimal(30,18)")
    exact_mean = F.round(F.try_avg(decimal_value), digits).cast("double")
    all_castable = F.count(decimal_value) == F.count(value)
    return F.coalesce(F.when(all_castable, exact_mean), F.round(F.avg(value), digits))
