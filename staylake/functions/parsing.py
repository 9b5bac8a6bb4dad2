"""Lenient parsers for raw strings. Malformed values become null regardless of ANSI mode.

Spark's casts tolerate more leading and trailing characters than these parsers do, and each failed
cast incurs the cost of an exception. Values that start and end with a digit therefore take a fast
path and are cast directly. All others are first validated by a regex, which is several times slower.
"""

from __future__ import annotations

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.columns import ColumnOrName, as_column, reused

_INTEGER_PATTERN = r"^\s*[+-]?\d+(?:\.\d*)?\s*\z"
_BARE_FRACTION_PATTERN = r"^\s*[+-]?\.\d+\s*\z"
_DECIMAL_PATTERN = (
    r"^\s*(?:[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|Infinity)|NaN)\s*\z"
)
_DATE_PATTERN = r"(?s)^\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?\s*\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@reused
def to_id(text: ColumnOrName) -> Column:
    """Parse a 64-bit ID without precision loss: ``'7'``, ``'07'`` and ``'7.0'`` all become 7."""
    return _parse_integral(as_column(text), "bigint")


@reused
def to_integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, truncating any fraction. Return null for exponents or overflow."""
    return _parse_integral(as_column(text), "int")


@reused
def to_decimal(text: ColumnOrName) -> Column:
    """Parse a double from decimal or scientific notation, ``NaN`` or a signed ``Infinity``."""
    text = as_column(text)
    return F.when(
        _has_digit_ends(text) | text.rlike(_DECIMAL_PATTERN), text.try_cast("double")
    )


@reused
def to_money(text: ColumnOrName) -> Column:
    """Parse an amount such as ``$1,234.50``. Return null for any other currency symbol."""
    return to_decimal(_remove_characters(text, "$,"))


@reused
def to_percent(text: ColumnOrName) -> Column:
    """Parse a percentage on a 0 to 100 scale: ``95%`` becomes 95."""
    return to_decimal(_remove_characters(text, "%"))


@reused
def to_flag(text: ColumnOrName) -> Column:
    """Parse ``t`` as true and ``f`` as false. Return null for anything else."""
    text = as_column(text)
    return F.when(text == "t", True).when(text == "f", False)


@reused
def to_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day date, ignoring any time. A missing month or day defaults to 1."""
    text = as_column(text)
    use_fast_path = _has_digit_ends(text, lowest="1") & (
        F.instr(text, "-") == len("yyyy-")
    )
    return F.when(use_fast_path | text.rlike(_DATE_PATTERN), F.try_to_date(text))


def to_string_array(text: ColumnOrName) -> Column:
    """Parse a JSON array of strings. Return null for anything else."""
    # Spark stops parsing after the first JSON value. Wrap the input in an outer array with a null
    # sentinel so that trailing content is detected.
    wrapped_json = F.concat(F.lit("["), as_column(text), F.lit(",null]"))
    parsed = F.from_json(wrapped_json, "array<array<string>>", _STRICT_JSON_OPTIONS)
    return F.when(F.size(parsed) == 2, F.get(parsed, 0))


def _parse_integral(text: Column, data_type: str) -> Column:
    return (
        F.when(_has_digit_ends(text) & ~text.contains("."), text.try_cast(data_type))
        .when(
            text.rlike(_INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(data_type),
        )
        .when(text.rlike(_BARE_FRACTION_PATTERN), 0)
    )


def _has_digit_ends(text: Column, lowest: str = "0") -> Column:
    """Return whether the string starts with a digit >= ``lowest`` and ends with any digit."""
    char_after_nine = ":"
    return (
        (text >= lowest)
        & (text < char_after_nine)
        & F.lit(digits).contains(text.substr(-1, 1))
    )


def _remove_characters(text: ColumnOrName, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character))
    return as_column(text)
