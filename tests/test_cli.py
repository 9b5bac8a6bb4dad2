"""End-to-end CLI tests, from a local mirror of the source files to the data marts."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from staylake import catalog
from staylake.cli import EXIT_FAILURE, main
from staylake.ingestion.discovery import DEFAULT_BASE_URL
from staylake.plans.warehouse import register_views
from staylake.schema import SOURCE_COLUMNS
from tests.builders import (
    CITIES,
    SPRING,
    WINTER,
    to_csv_text,
    list_data_files,
    build_file_url,
    make_calendar_record,
    raw_rows,
    write_landing,
)
from tests.compare import assert_same_frames, collect_sorted_rows

_LISTING = {
    "id": "7",
    "last_scraped": "2025-01-09",
    "host_id": "5",
    "neighbourhood_cleansed": "docks",
    "price": "$50",
}
_REVIEW = {"id": "1", "listing_id": "7", "reviewer_id": "3", "comments": "two\nlines"}
_RULE = {"rule_id": 1, "table_name": "reviews", "metric": "drop_rate", "max_value": 0.1}


def _publish(mirror: Path, day, **tables: list[dict]) -> None:
    for table, records in tables.items():
        path = mirror / build_file_url("aria", day, table).removeprefix(
            f"{DEFAULT_BASE_URL}/"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(to_csv_text(SOURCE_COLUMNS[table], records).encode())
        )


def test_pipeline_loads_two_quarterly_snapshots_end_to_end(
    spark, lake, tmp_path, capsys
):
    landing = write_landing(tmp_path / "landing", cities=CITIES, dq_thresholds=[_RULE])
    lake_args = ["--lake", lake.root]
    mirror = tmp_path / "mirror"
    job_args = [*lake_args, "--landing", landing]
    spring_args = ["--snapshot", "aria", str(SPRING)]

    def ingest_and_upload(day) -> None:
        assert (
            main(["ingest", *job_args, "--mirror", str(mirror), "--dates", str(day)])
            == 0
        )
        assert main(["upload", *job_args]) == 0

    _publish(
        mirror,
        WINTER,
        listings=[_LISTING],
        calendar=[make_calendar_record(7, 0, 150)],
        reviews=[_REVIEW],
    )
    ingest_and_upload(WINTER)
    assert main(["refresh", *job_args, "--with-models"]) == 0
    assert main(["inventory", *lake_args]) == 0
    assert main(["test", *lake_args]) == 0

    _publish(mirror, SPRING, listings=[_LISTING, {"id": "8"}], reviews=[_REVIEW] * 2)
    ingest_and_upload(SPRING)
    assert main(["silver", *lake_args, *spring_args]) == 0
    assert main(["gold", *job_args, *spring_args]) == 0
    assert main(["history", *lake_args, *spring_args]) == 0
    assert main(["models", *lake_args, *spring_args]) == 0
    # The spring snapshot has no calendar, a listing with no neighbourhood, and a duplicate review.
    assert (
        main(["inventory", *lake_args, "--output", str(tmp_path / "inventory")])
        == EXIT_FAILURE
    )
    missing = spark.read.parquet(str(tmp_path / "inventory" / "missing"))
    assert collect_sorted_rows(missing, "table_name") == [("calendar",)]
    assert main(["test", *lake_args]) == EXIT_FAILURE
    assert main(["monitor", *job_args, *spring_args]) == EXIT_FAILURE

    query = """
        SELECT snapshot_date, total_listings, price_tier, valid_to
        FROM mart_neighbourhood_summary JOIN property_history USING (snapshot_date)
        WHERE neighbourhood = 'Docks' AND listing_id = 7
    """
    assert main(["sql", *lake_args, query, "--output", str(tmp_path / "answer")]) == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (str(WINTER), 1, "mid-range", SPRING),
        (str(SPRING), 1, "budget", None),
    ]

    views = register_views(lake)
    for name in ("staging.stg_dim_host", "intermediate.int_listing_enriched"):
        assert_same_frames(spark.table(name), views[name.split(".")[1]].rows)
    assert collect_sorted_rows(
        spark.table("monitoring.threshold_breaches"), "snapshot_date"
    ) == [(SPRING,)]
    assert collect_sorted_rows(spark.table("registry.state"), "status") == [
        ("complete",),
        ("uploaded",),
    ]

    assert main(["land", *job_args, "--mirror", str(mirror)]) == 0
    assert (
        collect_sorted_rows(lake.landed("reviews").read(), "comments")
        == [("two\nlines",)] * 3
    )
    assert main(["sketch", *lake_args]) == 0
    assert "|total|NULL|NULL|2|1|1|" in capsys.readouterr().out.replace(" ", "")

    assert main(["mark", "complete", *lake_args, *spring_args]) == 0
    capsys.readouterr()
    assert main(["status", *lake_args]) == 0
    assert "aria|complete|2|" in capsys.readouterr().out.replace(" ", "")
    assert main(["status", *lake_args, "--entries"]) == 0
    assert f"aria|{SPRING}|complete|" in capsys.readouterr().out.replace(" ", "")


def test_landed_tables_are_streamed_quarantined_and_rebuilt(spark, lake, tmp_path):
    tables = {
        "raw_listings": raw_rows(_LISTING),
        "raw_calendar": raw_rows(make_calendar_record(7, 0, 150)),
        "raw_reviews": raw_rows(_REVIEW, _REVIEW),
    }
    landing = write_landing(tmp_path / "landing", **tables)
    inbox = str(tmp_path / "inbox")
    for name in tables:
        spark.read.parquet(f"{landing}/{name}.parquet").write.parquet(f"{inbox}/{name}")
    job_args = ["--lake", lake.root, "--landing", landing]

    assert main(["stream", "silver", *job_args, "--inbox", inbox]) == 0
    streamed_files = list_data_files(f"{lake.root}/silver")
    assert main(["reload", *job_args]) == 0
    assert list_data_files(f"{lake.root}/silver") == streamed_files
    assert main(["quarantine", *job_args]) == 0
    assert collect_sorted_rows(lake.quarantine().read(), "table_name", "reason") == [
        ("reviews", "duplicate")
    ]
    assert main(["rebuild", *job_args, "--source", "landing"]) == 0
    assert collect_sorted_rows(
        lake.gold("fact_listings").read(), "listing_id", "price"
    ) == [(7, 150.0)]


def test_named_query_result_is_written_as_parquet(spark, messy_folder, tmp_path):
    output = str(tmp_path / "answer")
    assert (
        main(["query", "normalize_text", "--landing", messy_folder, "--output", output])
        == 0
    )
    assert ("Old Town",) in collect_sorted_rows(
        spark.read.parquet(output), "neighbourhood"
    )


def test_job_reports_missing_upstream_table(lake, capsys):
    assert main(["models", "--lake", lake.root]) == EXIT_FAILURE
    assert "run the job that stores it first" in capsys.readouterr().err


def test_upload_requires_lake_argument(capsys):
    with pytest.raises(SystemExit):
        main(["upload", "--landing", "anywhere"])
    assert "--lake" in capsys.readouterr().err


def test_every_query_is_listed(capsys):
    assert main(["list"]) == 0
    assert set(catalog.get_all_queries()) < set(capsys.readouterr().out.split())
