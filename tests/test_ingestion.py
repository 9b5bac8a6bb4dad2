"""Tests for snapshot discovery, the registry, and reading and validating file parts."""

from __future__ import annotations

import gzip
from datetime import timedelta
from operator import itemgetter
from random import Random

import pytest

from staylake.ingestion import marks, queries
from staylake.ingestion.discovery import extract_published_snapshots
from staylake.ingestion.file_checks import validate_file_parts
from staylake.ingestion.registry import Registry
from staylake.schema import INPUT_SCHEMAS, SOURCE_COLUMNS
from staylake.sources.pieces import read_piece_chunks, read_piece_records
from staylake.sources.scope import Scope
from tests.builders import (
    NOON,
    WINTER,
    cities,
    to_csv_text,
    build_file_url,
    frame,
    mark,
    piece,
    write_landing,
)
from tests.compare import assert_same_rows, collect_sorted_rows

REVIEW_COLUMNS = SOURCE_COLUMNS["reviews"]
REVIEWS_URL = build_file_url("aria", WINTER, "reviews")


def _pieces(spark, *rows):
    return frame(spark, INPUT_SCHEMAS["source_files"], rows)


def test_discovery_counts_each_page_once_and_ignores_similar_urls(spark):
    url = build_file_url("aria", WINTER, "listings")
    pages = [
        url + url,
        "x" * 300_000 + f"<!-- {url}",
        "oldnorland/coast/brill/2025-02-305",
        url.upper()
        + build_file_url("xaria", WINTER, "listings")
        + url.replace("coast", "hills"),
        None,
    ]
    rows = [(page_id, NOON, html) for page_id, html in enumerate(pages)]
    published = extract_published_snapshots(
        frame(spark, INPUT_SCHEMAS["index_pages"], rows), cities(spark)
    )
    assert collect_sorted_rows(published, "city_slug", "snapshot_date", "pages") == [
        ("aria", "2025-01-10", 2),
        ("brill", "2025-02-30", 1),
    ]


def test_registry_state_matches_sequential_event_replay(spark):
    rng = Random(1)
    days = [WINTER + timedelta(offset) for offset in range(150)]
    events = [
        mark(event_id, rng.choice([*marks.STAGES, "Done"]), rng.randrange(4) * 45, day)
        for event_id, day in enumerate(rng.choices(days, k=600))
    ]
    entries, expected_transitions = {}, []
    for event in sorted(events, key=itemgetter("marked_at", "event_id")):
        day, status = event["snapshot_date"], event["status"]
        status_before = entries.get(day, {}).get("status")
        if status == "downloaded" or (status == "uploaded" and status_before is None):
            entries[day] = {}
        if day in entries and status in marks.STAGES:
            entries[day] |= {"status": status, status: event["marked_at"]}
        expected_transitions.append(
            (event["event_id"], status_before, entries.get(day, {}).get("status"))
        )
    fields = ["status", *marks.STAGES]
    expected = [
        ("aria", day, *map(entry.get, fields)) for day, entry in entries.items()
    ]

    event_log = frame(spark, INPUT_SCHEMAS["registry_events"], events + events[::3])
    assert_same_rows(marks.replay_events(event_log).collect(), expected)
    assert_same_rows(
        marks.replay_events(marks.compact_events(event_log)).collect(), expected
    )
    transitions = collect_sorted_rows(
        marks.status_transitions(event_log), "event_id", "status_before", "status_after"
    )
    assert_same_rows(transitions, expected_transitions)


def test_new_status_event_applies_despite_clock_skew(spark, lake):
    registry = Registry(lake)
    snapshot = Scope.snapshots(("aria", WINTER))
    future_event = mark(1, marks.UPLOADED, minute=10**8)
    registry.record(frame(spark, INPUT_SCHEMAS["registry_events"], [future_event]))
    registry.mark(snapshot, marks.PROCESSED)
    assert registry.snapshots_in(marks.PROCESSED) == snapshot


def test_registry_rejects_unknown_stage(lake):
    with pytest.raises(ValueError, match="not one of"):
        Registry(lake).mark(Scope.snapshots(("aria", WINTER)), "done")


def test_review_files_round_trip_in_any_column_order_and_line_ending(spark, tmp_path):
    rng = Random(2)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\\",
        " ",
        "é",
        "很好",
        "😀",
        "null",
        "x" * 200,
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    file_parts, expected = [], []
    for file_id, line_ending in enumerate(["\n", "\r\n"]):
        records = [
            {name: make_random_text() for name in REVIEW_COLUMNS} for _ in range(5000)
        ]
        records[0]["comments"] = "long " * 100_000
        header = rng.sample(REVIEW_COLUMNS, len(REVIEW_COLUMNS))
        file_parts.append(
            piece(file_id, REVIEWS_URL, to_csv_text(header, records, line_ending))
        )
        expected += [
            (file_id, *(value or None for value in row.values())) for row in records
        ]
    truncated_part = {
        **file_parts[0],
        "file_id": 8,
        "content": file_parts[0]["content"][:-4],
    }
    listings_part = {
        **file_parts[0],
        "file_id": 9,
        "url": build_file_url("aria", WINTER, "listings"),
    }

    landing_dir = write_landing(
        tmp_path, source_files=[*file_parts, truncated_part, listings_part]
    )
    assert_same_rows(queries.read_review_files(spark, landing_dir).collect(), expected)


def test_records_are_aligned_to_their_file_header(spark):
    text = '\ufeffb,new,a\n1,2,3,4\n\n5\n"",,6'
    records = read_piece_records(
        _pieces(spark, piece(1, REVIEWS_URL, text)), ["a", "b", "absent"]
    )
    assert collect_sorted_rows(records, "a", "b", "absent", "extra_columns.new") == [
        (None, "5", None, None),
        ("3", "1", None, "2"),
        ("6", None, None, None),
    ]


def test_concatenated_chunks_equal_decompressed_bytes(spark):
    text = "é,ü\r\n" * 500 + "no line end"
    chunks_df = read_piece_chunks(
        _pieces(spark, piece(1, REVIEWS_URL, text)), chunk_bytes=100
    )
    chunks = [chunk for _, chunk in collect_sorted_rows(chunks_df, "chunk_no", "csv")]
    assert len(chunks) > 20
    assert all(chunk.endswith(b"\n") for chunk in chunks[:-1])
    assert b"".join(chunks) == text.encode()


def test_file_validation_reports_first_applicable_status(spark):
    header = ",".join(REVIEW_COLUMNS) + "\n"
    valid_gzip = gzip.compress(header.encode())
    # The corrupt payloads are synthetic test data.
    corrupt_payloads = [
        None,
        b"",
        b"<html>502</html>",
        valid_gzip[:-1],
        valid_gzip[:-8] + bytes(8),
        valid_gzip + b"tail",
    ]
    file_parts = _pieces(
        spark,
        piece(1, REVIEWS_URL, header + '1,2,3,4,5,"two\nlines"\n'),
        piece(2, REVIEWS_URL, header + "1,2\n1,2,3,4,5,6\n1,2,3,4,5,6,7\n"),
        piece(3, REVIEWS_URL, header),
        piece(4, REVIEWS_URL, "listing_id,ID,reviewer_id,reviewer_name,comments\n"),
        piece(5, REVIEWS_URL, ""),
        piece(6, build_file_url("aria", WINTER, "old_reviews"), header),
        *[
            (file_id, REVIEWS_URL, content)
            for file_id, content in enumerate(corrupt_payloads, start=7)
        ],
    )
    assert [
        row[2:] for row in collect_sorted_rows(validate_file_parts(file_parts))
    ] == [
        ("ok", 6, 1, 0, ""),
        ("ragged", 6, 3, 2, ""),
        ("empty", 6, 0, 0, ""),
        ("missing_columns", 5, 0, 0, "date,id"),
        ("missing_columns", 0, 0, 0, ",".join(sorted(REVIEW_COLUMNS))),
        ("unknown_table", None, None, None, None),
        *[("unreadable", None, None, None, None)] * len(corrupt_payloads),
    ]
