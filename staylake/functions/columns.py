"""Helpers for referencing columns and building column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps
from typing import ParamSpec

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

Arguments = ParamSpec("Arguments")


def reused(build: Callable[Arguments, Column]) -> Callable[Arguments, Column]:
    """Memoize an expression builder. Calls with ``Column`` arguments bypass the cache.

    Each operator in an expression costs about a dozen JVM calls, which adds up to seconds per job
    for the cleaning rules.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Column:
        has_column_args = any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (build if has_column_args else cached_build)(*args, **kwargs)

    return wrapper


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier. File headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return ``text`` as an SQL literal, hex-encoded so that no character needs escaping."""
    return f"string(X'{text.encode().hex()}')"
