"""DataFrame reshaping helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.columns import ColumnOrName, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union like :func:`union_all`, adding each row's source name as a leading ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def move_columns_first(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Move the columns in ``col_names`` to the front."""
    leading_cols = list(map(quoted, col_names))
    return df.selectExpr(*leading_cols, f"* EXCEPT ({', '.join(leading_cols)})")


def repartition_across_cores(df: DataFrame, *key_cols: ColumnOrName) -> DataFrame:
    """Repartition by ``key_cols`` across all cores, for work that is costly for its input size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key_cols)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on the new columns.

    Use this for expensive expressions that are filtered on later. Spark pushes a filter below a
    projection by inlining the projected expression, which is then evaluated twice. Filters on a
    generator's output are not pushed down, while filters on all other columns still reach the scan.
    """
    temp_names = {name: f"_computed_{index}" for index, name in enumerate(columns)}
    generated = df.select(
        "*", F.stack(F.lit(1), *columns.values()).alias(*temp_names.values())
    )
    renamed = generated.withColumns(
        {name: F.col(temp_name) for name, temp_name in temp_names.items()}
    )
    return renamed.drop(*temp_names.values())
