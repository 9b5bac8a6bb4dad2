"""Builders for small input tables. Rows specify only the values relevant to the test."""

from __future__ import annotations

import csv
import gzip
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylake.schema import INPUT_SCHEMAS, SOURCE_COLUMNS
from staylake.silver.cleaning import clean_table

WINTER, SPRING, SUMMER, AUTUMN = (date(2025, month, 10) for month in (1, 4, 7, 10))
NOON = datetime(2025, 11, 1, 12)

# All places, people and addresses in the tests are fictional.
CITIES = [
    {
        "city_slug": slug,
        "city": slug.title(),
        "country": "Norland",
        "currency": "NOR",
        "url_country": "norland",
        "url_region": "coast",
        "url_city": slug,
    }
    for slug in ("aria", "brill")
]


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), _parse_schema(schema))


def raw_rows(*rows: Mapping) -> list[dict]:
    """Build raw records in file order, defaulting to Aria's winter snapshot."""
    defaults = {"city_slug": "aria", "snapshot_date": WINTER, "landed_at": NOON}
    return [
        {"row_id": row_id, **defaults, **row}
        for row_id, row in enumerate(rows, start=1)
    ]


def raw(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    """Build a raw table, converting non-null source values to strings."""
    records = [
        row | {name: _to_optional_str(row.get(name)) for name in SOURCE_COLUMNS[table]}
        for row in raw_rows(*rows)
    ]
    return frame(spark, INPUT_SCHEMAS[f"raw_{table}"], records)


def silver(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    """Build a cleaned silver table from the given raw records."""
    return clean_table(raw(spark, table, *rows), table)


def cities(spark: SparkSession) -> DataFrame:
    return frame(spark, INPUT_SCHEMAS["cities"], CITIES)


def make_calendar_record(
    listing_id: int, days_ahead: int, price: object, available: str = "t", **overrides
) -> dict:
    """Build a raw calendar record dated ``days_ahead`` days after the winter snapshot."""
    values = {
        "listing_id": listing_id,
        "date": WINTER + timedelta(days_ahead),
        "price": price,
    }
    return (
        {name: _to_optional_str(value) for name, value in values.items()}
        | {"available": available}
        | overrides
    )


def mark(event_id: int, status: str, minute: int, snapshot_date: date = WINTER) -> dict:
    """Build a registry event for an Aria snapshot, timestamped ``minute`` minutes after noon."""
    snapshot = {"city_slug": "aria", "snapshot_date": snapshot_date}
    marked_at = NOON + timedelta(minutes=minute)
    return {"event_id": event_id, **snapshot, "status": status, "marked_at": marked_at}


def build_file_url(city: str, snapshot_date: date | str, table: str) -> str:
    return f"https://data.example.org/norland/coast/{city}/{snapshot_date}/data/{table}.csv.gz"


def to_csv_text(
    header: Sequence[str], rows: Iterable[Mapping], line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO(newline="")
    writer = csv.DictWriter(buffer, header, lineterminator=line_terminator)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def piece(file_id: int, url: str, text: str) -> dict:
    return {"file_id": file_id, "url": url, "content": gzip.compress(text.encode())}


def write_landing(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a landing folder. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def list_data_files(folder: str) -> set[str]:
    """List a folder's data files recursively. Every write produces new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def _to_optional_str(value: object) -> str | None:
    return None if value is None else str(value)


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def _to_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    spark_schema = _parse_schema(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
