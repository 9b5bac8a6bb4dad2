"""Tests for reading and writing bronze-layer CSV files."""

from __future__ import annotations

import gzip
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from staylake.plans import silver
from staylake.plans.gold import build_gold
from staylake.schema import INPUT_SCHEMAS, SOURCE_COLUMNS
from staylake.sources import bronze
from staylake.sources.pieces import read_piece_chunks, read_piece_records
from staylake.sources.scope import Scope
from tests.builders import (
    SPRING,
    SUMMER,
    WINTER,
    cities,
    to_csv_text,
    frame,
    make_calendar_record,
    piece,
)
from tests.compare import collect_sorted_rows

REVIEW_COLUMNS = SOURCE_COLUMNS["reviews"]

# Synthetic values that exercise CSV parsing edge cases.
COMMENTS = [
    'she said "fine", twice',
    "one\ntwo\r\nthree\n\n",
    "ends in \\",
    '\\"',
    "  padded  ",
    "#1 很好 😀",
    "\n" + ",".join(REVIEW_COLUMNS) + "\n",
    "long " * 50_000,
]


def _write_source_file(lake, day, name: str, text: str) -> None:
    path = Path(lake.raw_folder, "city=aria", f"snapshot_date={day}", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )


def _land_reviews(spark, lake, tmp_path):
    files = bronze.find_files(spark, lake.raw_folder, "reviews")
    return bronze.land_files(spark, files, "reviews", str(tmp_path / "landed"))


def test_values_round_trip_across_headers_line_endings_and_compression(
    spark, lake, tmp_path
):
    records = [{"id": "1", "comments": comment} for comment in COMMENTS]
    _write_source_file(
        lake, WINTER, "reviews.csv", to_csv_text(REVIEW_COLUMNS, records)
    )
    _write_source_file(
        lake,
        SPRING,
        "reviews.csv.gz",
        to_csv_text(REVIEW_COLUMNS[::-1], records, "\r\n"),
    )
    _write_source_file(
        lake, SUMMER, "reviews.csv", "\ufeff" + to_csv_text(["comments", "id"], records)
    )
    assert collect_sorted_rows(
        _land_reviews(spark, lake, tmp_path),
        "snapshot_date",
        "row_id",
        "id",
        "comments",
    ) == [
        (day, row_id, "1", comment)
        for day in (WINTER, SPRING, SUMMER)
        for row_id, comment in enumerate(COMMENTS, start=1)
    ]


def test_file_and_piece_readers_match_on_mixed_line_endings(spark, lake, tmp_path):
    body = '1,c\n2,\r\n\r\n3,"a\r\nb"\r\n\n4\r\n"5\r",x \r\n6,"y,\r"\n7,"z\r",surplus\r\n8,""\r\n'
    headers = {
        WINTER: "id,comments\r\n",
        SPRING: "id,comments\n",
        SUMMER: "\r\n\nid,comments\r\n",
    }
    for day, header in headers.items():
        _write_source_file(lake, day, "reviews.csv", header + body)
    ids = ["1", "2", "3", "4", "5\r", "6", "7", "8"]
    records = list(zip(ids, ["c", None, "a\r\nb", None, "x ", "y,\r", "z\r", None]))
    assert collect_sorted_rows(
        _land_reviews(spark, lake, tmp_path),
        "snapshot_date",
        "row_id",
        "id",
        "comments",
    ) == [
        (day, row_id, *record)
        for day in headers
        for row_id, record in enumerate(records, start=1)
    ]
    pieces = [piece(1, "", header + body) for header in headers.values()]
    parsed_df = read_piece_records(
        frame(spark, INPUT_SCHEMAS["source_files"], pieces), REVIEW_COLUMNS
    )
    assert collect_sorted_rows(parsed_df, "id", "comments") == sorted(records * 3)


def test_rerun_with_empty_or_missing_calendar_clears_rows_and_uses_listing_prices(
    spark, lake
):
    calendar_columns = SOURCE_COLUMNS["calendar"]
    listing_columns = SOURCE_COLUMNS["listings"]
    for day in (WINTER, SPRING, SUMMER):
        _write_source_file(
            lake,
            day,
            "listings.csv",
            to_csv_text(listing_columns, [{"id": 7, "price": 50}]),
        )
        _write_source_file(
            lake,
            day,
            "calendar.csv",
            to_csv_text(calendar_columns, [make_calendar_record(7, 0, 150)]),
        )
    silver.load_silver_from_bronze(lake)

    _write_source_file(lake, WINTER, "calendar.csv", to_csv_text(calendar_columns, []))
    Path(lake.raw_folder, f"city=aria/snapshot_date={SPRING}/calendar.csv").unlink()
    silver.load_silver_from_bronze(lake)

    build_gold(lake, cities(spark))
    prices = collect_sorted_rows(
        lake.gold("fact_listings").read(), "snapshot_date", "price"
    )
    assert [price for _, price in prices] == [50.0, 50.0, 150.0]
    for name in (silver.METRICS, silver.SCHEMA_DRIFT):
        monitoring_df = lake.monitoring(name).read().filter("table_name = 'calendar'")
        header_only = [(WINTER,)] if name == silver.SCHEMA_DRIFT else []
        assert collect_sorted_rows(monitoring_df, "snapshot_date") == [
            *header_only,
            (SUMMER,),
        ]


def test_write_chunks_preserves_trailing_bytes_and_overwrites_existing_pieces(
    spark, lake
):
    def write_and_read_back(*texts: str) -> dict[str, str]:
        pieces = [piece(piece_no, "", text) for piece_no, text in enumerate(texts)]
        partition_values = {
            "city_slug": "aria",
            "snapshot_date": str(WINTER),
            "table_name": "reviews",
        }
        source_df = frame(spark, INPUT_SCHEMAS["source_files"], pieces).withColumns(
            {name: F.lit(value) for name, value in partition_values.items()}
        )
        bronze.write_chunks(
            read_piece_chunks(source_df, 2), lake.raw_folder, Scope.of(source_df)
        )
        return {
            folder.name: b"".join(map(Path.read_bytes, files)).decode()
            for folder in Path(lake.raw_folder).rglob("piece=*")
            if (files := list(folder.glob("part-*")))
        }

    texts = ["", "id\n1", "id\n11\n2\n3\n41", "id\né\n\nxé", "id\r\n"]
    assert write_and_read_back(*texts) == {
        f"piece={piece_no}": text for piece_no, text in enumerate(texts)
    }
    assert {text for text in write_and_read_back("new\n", "").values() if text} == {
        "new\n"
    }


def test_unknown_columns_are_kept_and_colliding_columns_are_renamed(
    spark, lake, tmp_path
):
    _write_source_file(
        lake, WINTER, "reviews.csv", "id,ID,city_slug,stars.avg\n1,2,3,4,5\n6\n"
    )
    _write_source_file(lake, SPRING, "reviews.csv", "Stars.Avg,id\n8,7\n")
    columns = ["id", "id_column_2", "city_slug_column_3", "`stars.avg`", "city_slug"]
    assert collect_sorted_rows(_land_reviews(spark, lake, tmp_path), *columns) == [
        ("1", "2", "3", "4", "aria"),
        ("6", None, None, None, "aria"),
        ("7", None, None, "8", "aria"),
    ]


def test_each_piece_is_parsed_with_its_own_header(spark, lake, tmp_path):
    random, expected = Random(1), []
    for piece_no in range(60):
        header = random.sample(REVIEW_COLUMNS, random.randint(1, len(REVIEW_COLUMNS)))
        record = ",".join([*(f"{name} {piece_no}" for name in header), "surplus"])
        _write_source_file(
            lake,
            WINTER,
            f"file=reviews.csv/piece={piece_no}/part",
            f"{','.join(header)}\n{record}",
        )
        expected.append(
            [
                f"{name} {piece_no}" if name in header else None
                for name in REVIEW_COLUMNS
            ]
        )
    sorted_rows = collect_sorted_rows(
        _land_reviews(spark, lake, tmp_path), "row_id", *REVIEW_COLUMNS
    )
    assert [values for _, *values in sorted_rows] == expected


def test_pieces_are_stored_byte_for_byte_and_read_in_numeric_order(
    spark, lake, tmp_path
):
    slug = "são tomé/50%"
    texts = {
        piece_no: to_csv_text(
            REVIEW_COLUMNS, [{"id": piece_no, "comments": c} for c in COMMENTS], "\r\n"
        )
        for piece_no in (10, 9)
    }
    pieces = frame(
        spark, INPUT_SCHEMAS["source_files"], [piece(n, "", texts[n]) for n in texts]
    )
    partition_values = {
        "city_slug": slug,
        "snapshot_date": str(WINTER),
        "table_name": "reviews",
    }
    source_df = pieces.withColumns(
        {name: F.lit(value) for name, value in partition_values.items()}
    )
    bronze.write_chunks(
        read_piece_chunks(source_df, 20),
        lake.raw_folder,
        Scope.snapshots((slug, WINTER)),
    )

    stored_texts = {
        path.read_bytes().decode() for path in Path(lake.raw_folder).rglob("part-*")
    }
    assert stored_texts == set(texts.values())
    sorted_rows = collect_sorted_rows(
        _land_reviews(spark, lake, tmp_path), "row_id", "city_slug", "id"
    )
    assert [row[1:] for row in sorted_rows] == [
        (slug, n) for n in ("9", "10") for _ in COMMENTS
    ]


def test_rejected_file_blocks_only_its_snapshot_and_schema_drift_is_recorded(lake):
    reviews = [{"id": "1", "listing_id": "2"}]
    _write_source_file(
        lake, WINTER, "reviews.csv", to_csv_text(REVIEW_COLUMNS, reviews * 3)
    )
    _write_source_file(
        lake, SPRING, "reviews.csv", to_csv_text([*REVIEW_COLUMNS, "stars"], reviews)
    )
    _write_source_file(
        lake, SUMMER, "reviews.csv", to_csv_text(REVIEW_COLUMNS, reviews)
    )
    _write_source_file(
        lake, SUMMER, "calendar.csv", to_csv_text(SOURCE_COLUMNS["calendar"][1:], [])
    )
    _write_source_file(
        lake, "2025-02-30", "reviews.csv", to_csv_text(REVIEW_COLUMNS, reviews)
    )

    with pytest.raises(silver.RejectedFilesError) as exc_info:
        silver.load_silver_from_bronze(lake)

    reasons = {rejection.reason for rejection in exc_info.value.refusals}
    assert reasons == {"lacks the columns listing_id", "'2025-02-30' is not a date"}
    assert collect_sorted_rows(silver.read_quality_metrics(lake)) == [
        ("aria", WINTER, "reviews", 3, 1, 2, 0.6667),
        ("aria", SPRING, "reviews", 1, 1, 0, 0.0),
    ]
    assert {"stars", silver.INGESTED_AT} < set(lake.silver("reviews").read().columns)
    drift = lake.monitoring("schema_drift").read()
    assert collect_sorted_rows(drift, "snapshot_date", "drifted") == [
        (WINTER, False),
        (SPRING, True),
    ]
