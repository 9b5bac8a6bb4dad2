"""Text normalization for grouping variant spellings of the same name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.columns import ColumnOrName, as_column


def title_case(text: ColumnOrName) -> Column:
    """Trim spaces and capitalize each word. Words are delimited by spaces only, not hyphens."""
    return F.initcap(F.trim(text))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty or space-only strings with null. Other values are returned untrimmed."""
    return F.when(F.trim(text) != "", as_column(text))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into sorted, distinct lowercase words, dropping punctuation and symbols."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(tokens))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two arrays, or null if either is null or both are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return F.try_divide(intersection_size, F.array_size(F.array_union(left, right)))
