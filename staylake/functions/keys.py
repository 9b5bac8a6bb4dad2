"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.columns import ColumnOrName, as_column, reused


@reused
def surrogate_key(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Return the MD5 hash of the ``|``-delimited natural key, or null if any part is null.

    The key depends only on the row, so facts can derive their dimension keys without a join. Nulls
    propagate because skipping them would cause key collisions between unrelated rows.
    """
    natural_key = as_column(first).cast("string")
    for part in others:
        natural_key = F.concat(natural_key, F.lit("|"), as_column(part).cast("string"))
    return F.md5(natural_key)
