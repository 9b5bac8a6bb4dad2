"""Helpers to inspect Spark results and compare them with expected rows or a DuckDB query."""

from __future__ import annotations

import io
import math
import re
import threading
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}

# All threads share stdout, and concurrent steps may capture their query plans at the same time.
_STDOUT_LOCK = threading.Lock()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final AQE plan if ``df`` has been collected."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_parquet_scans(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the Parquet scans that read ``column``, including in subqueries."""
    df.collect()
    plan = get_physical_plan(df)
    final_plans = "".join(
        re.findall(r"(?s)== Final Plan ==.*?== Initial Plan ==", plan)
    )
    scan_ids = set(re.findall(r"Scan parquet +\((\d+)\)", final_plans))
    return sum(
        bool(re.search(rf"\({scan_id}\) Scan.*\n.*\b{column}#", plan))
        for scan_id in scan_ids
    )


def connect_duckdb(folder: str):
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` matches the query's column names, types and rows, ignoring order."""
    connection = connect_duckdb(folder)
    connection.execute(f"CREATE TEMP TABLE expected AS {sql}")
    expected_schema = connection.execute("DESCRIBE expected").fetchall()
    expected_types = {name: data_type for name, data_type, *_ in expected_schema}
    assert {
        name: _DUCKDB_TYPES[spark_type] for name, spark_type in df.dtypes
    } == expected_types
    columns = ", ".join(f'"{name}"' for name in df.columns)
    expected = connection.execute(f"SELECT {columns} FROM expected").fetchall()
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames have the same rows, comparing only the columns of ``expected``."""
    assert_same_rows(actual.select(*expected.columns).collect(), expected.collect())


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats
