"""Tests for audits and data quality reports, using hand-computed expected results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from staylake.ingestion import queries as ingestion
from staylake.plans import queries as plans
from staylake.quality import queries as quality
from tests.builders import (
    CITIES,
    NOON,
    SPRING,
    SUMMER,
    WINTER,
    build_file_url,
    mark,
    make_calendar_record,
    raw_rows,
    write_landing,
)
from tests.compare import assert_same_rows, collect_sorted_rows

BIGINT_ID = 2**31
LATER = NOON + timedelta(hours=1)
SILVER_PREFIX = f"cleaned/city=aria/snapshot_date={WINTER}/listings"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    def make_file_columns(day, **types: str) -> list[dict]:
        file_key = {"city_slug": "aria", "snapshot_date": day, "table_name": "reviews"}
        return [
            {**file_key, "column_name": name, "data_type": dtype}
            for name, dtype in types.items()
        ]

    def make_rule(rule_id: int, table: str, metric: str, **fields) -> dict:
        return {"rule_id": rule_id, "table_name": table, "metric": metric, **fields}

    published_dates = [WINTER, SPRING, SUMMER, "2025-13-01"]
    page = " ".join(build_file_url("aria", day, "reviews") for day in published_dates)
    reported_stats = {
        "number_of_reviews": "1",
        "availability_30": "1",
        "review_scores_rating": "4.5",
    }
    return write_landing(
        tmp_path_factory.mktemp("audits"),
        cities=CITIES,
        index_pages=[{"page_id": 1, "fetched_at": NOON, "html": page}],
        registry_events=[
            mark(1, "uploaded", 0),
            mark(2, "complete", 1),
            mark(3, "downloaded", 0, SPRING),
            mark(4, "uploaded", 0, SUMMER),
        ],
        lake_objects=[
            (f"raw/city=aria/snapshot_date={WINTER}/listings.csv", 0, NOON),
            (f"{SILVER_PREFIX}/part-{'c' * 32}.parquet", 1, NOON),
            (f"{SILVER_PREFIX}/part-{'a' * 32}.parquet", 2, LATER),
            (f"{SILVER_PREFIX}/part-{'b' * 32}.parquet", 4, LATER),
            (f"{SILVER_PREFIX}/_SUCCESS", 0, NOON),
            ("raw/city=aria/snapshot_date=2025-02-30/listings.csv", 8, NOON),
        ],
        file_columns=[
            *make_file_columns(WINTER, id="int", date="date", stars="int"),
            *make_file_columns(SUMMER, date="date", id="bigint", Stars="int"),
        ],
        dq_thresholds=[
            make_rule(1, "listings", "drop_rate", max_value=0.5),
            make_rule(2, "listings", "drop_rate", max_value=0.49),
            make_rule(
                3, "calendar", "clean_row_count", min_value=2.0, max_value=float("nan")
            ),
            make_rule(4, "listings", "null_rate", column_name="price", max_value=0.5),
            make_rule(5, "listings", "null_rate", column_name="no such", max_value=0.0),
        ],
        raw_listings=raw_rows(
            {"id": "1", "price": "$100", **reported_stats},
            {"id": "01", "price": "$100", **reported_stats},
            {
                "id": "2",
                "price": "N/A",
                "number_of_reviews": "2",
                "neighbourhood_cleansed": "",
            },
            {"id": "2", "price": " "},
            {"id": str(BIGINT_ID), "price": "£10"},
            {"id": "3", "price": "10000.01"},
            *(
                {"id": str(listing_id), "price": price, "snapshot_date": SPRING}
                for listing_id, price in enumerate(
                    ["0", "9", "10", "100", "1000", "1001"], start=1
                )
            ),
        ),
        raw_calendar=raw_rows(
            make_calendar_record(1, 29, 100),
            make_calendar_record(1, 30, 100),
            make_calendar_record(3, 0, 100),
            make_calendar_record(4, 0, 100),
            make_calendar_record(1, 0, 100, snapshot_date=SUMMER),
        ),
        raw_reviews=raw_rows(
            {"id": "1", "listing_id": "1"}, {"id": "2", "listing_id": "x"}
        ),
    )


def test_inventory_counts_data_files_and_groups_the_rest_as_other(spark, folder):
    assert collect_sorted_rows(ingestion.lake_inventory(spark, folder)) == [
        ("bronze", "listings", "aria", WINTER, 1, 1, 0, NOON),
        ("other", None, None, None, 2, 1, 8, NOON),
        ("silver", "listings", "aria", WINTER, 3, 0, 7, LATER),
    ]


def test_missing_inputs_excludes_empty_files_and_download_only_snapshots(spark, folder):
    missing = ingestion.missing_inputs(spark, folder)
    assert collect_sorted_rows(
        missing.groupBy("snapshot_date", "layer", "snapshot_absent").count()
    ) == [
        (WINTER, "bronze", False, 2),
        (WINTER, "gold", False, 5),
        (WINTER, "silver", False, 2),
        (SUMMER, "bronze", True, 3),
    ]


def test_latest_write_ties_are_broken_by_highest_write_id(spark, folder):
    stale = collect_sorted_rows(
        ingestion.stale_rerun_files(spark, folder), "write_id", "current_write_id"
    )
    assert stale == [("a" * 32, "b" * 32), ("c" * 32, "b" * 32)]


def test_download_is_pending_until_uploaded(spark, folder):
    pending = ingestion.pending_downloads(spark, folder).filter(
        "file_name = 'calendar.csv.gz'"
    )
    assert collect_sorted_rows(pending, "url", "registry_status") == [
        (build_file_url("aria", SPRING, "calendar"), "downloaded"),
        (build_file_url("aria", "2025-13-01", "calendar"), None),
    ]


def test_freshness_ignores_invalid_dates(spark, folder):
    assert collect_sorted_rows(ingestion.source_freshness(spark, folder)) == [
        ("aria", WINTER, SUMMER, 2, 181),
        ("brill", None, None, 0, None),
    ]


def test_row_count_shift_compares_with_previous_non_empty_snapshot(spark, folder):
    shifts = quality.row_count_shift(spark, folder).filter("table_name = 'calendar'")
    assert collect_sorted_rows(shifts.drop("city_slug", "table_name")) == [
        (WINTER, 4, None, None, None),
        (SPRING, 0, WINTER, 4, -1.0),
        (SUMMER, 1, WINTER, 4, -0.75),
    ]


def test_null_rates_count_unparseable_values_but_not_empty_strings(spark, folder):
    rates = plans.null_rates(spark, folder).filter(
        "table_name = 'listings' AND row_count = 3"
    )
    rates = dict(collect_sorted_rows(rates, "column_name", "null_rate"))
    assert len(rates) == 41
    assert [rates[name] for name in ("id", "price", "neighbourhood_cleansed")] == [
        0,
        2 / 3,
        2 / 3,
    ]


def test_alerts_only_on_threshold_breach(spark, folder):
    alerts = plans.dq_threshold_alerts(spark, folder)
    assert collect_sorted_rows(
        alerts, "rule_id", "snapshot_date", "observed", "breach"
    ) == [
        (2, WINTER, 0.5, "above"),
        (3, SUMMER, 1.0, "below"),
        (4, WINTER, 2 / 3, "above"),
    ]


def test_completeness_skips_nulls(spark, folder):
    assert collect_sorted_rows(plans.dq_metrics_summary(spark, folder)) == [
        ("aria", str(WINTER), "Aria", 3, 1, 1, 33.33, None, 1.5),
        ("aria", str(SPRING), "Aria", 6, 0, 0, 0.0, None, None),
    ]


def test_schema_drift_is_case_sensitive_and_ignores_column_order(spark, folder):
    assert collect_sorted_rows(
        quality.schema_drift(spark, folder), "column_name", "change", "old_type"
    ) == [
        ("Stars", "added", None),
        ("id", "retyped", "int"),
        ("stars", "removed", "int"),
    ]


def test_cast_failure_audit_ignores_blanks_and_breaks_ties_by_smallest_string(
    spark, folder
):
    failures = quality.cast_failure_audit(spark, folder).filter("failed_values > 0")
    assert collect_sorted_rows(failures.drop("city_slug", "snapshot_date")) == [
        ("listings", "price", 5, 2, "N/A", 1),
        ("reviews", "listing_id", 2, 1, "x", 1),
    ]


def test_duplicates_differing_only_in_key_format_do_not_conflict(spark, folder):
    conflicts = quality.duplicate_key_conflicts(spark, folder)
    assert collect_sorted_rows(conflicts, "key_id", "variants", "kept_row_id") == [
        (1, 1, 1),
        (2, 2, 3),
    ]


def test_orphan_rows_are_classified_by_cause(spark, folder):
    assert collect_sorted_rows(
        quality.orphan_rows(spark, folder), "snapshot_date", "listing_id", "cause"
    ) == [
        (WINTER, 3, "listing_rejected"),
        (WINTER, 4, "listing_unknown"),
        (SUMMER, 1, "no_listings_file"),
    ]


def test_reconciliation_uses_30_night_window_and_returns_null_for_missing_files(
    spark, folder
):
    listings = quality.listing_reconciliation(spark, folder).filter("listing_id <= 2")
    assert collect_sorted_rows(listings.drop("city_slug")) == [
        (WINTER, 1, 1, 1, True, 1, 1, True),
        (WINTER, 2, 2, 0, False, None, 0, None),
        (SPRING, 1, *[None] * 6),
        (SPRING, 2, *[None] * 6),
    ]


def test_wide_id_audit_flags_first_id_to_overflow_int32(spark, folder):
    wide_ids = quality.wide_id_audit(spark, folder).filter("wide_rows > 0")
    assert collect_sorted_rows(wide_ids) == [
        ("aria", WINTER, "listings", "id", 3, 1, 1, BIGINT_ID)
    ]


def test_value_drift_is_total_variation_distance(spark, folder):
    drifted = quality.value_drift(spark, folder).filter("shifted_share > 0")
    expected = [("aria", SPRING, "price_tier", WINTER, 5 / 6, "budget", 0.5)]
    assert_same_rows(drifted.collect(), expected)


def test_price_exactly_ten_times_the_median_is_not_an_outlier(spark, folder):
    assert collect_sorted_rows(
        quality.price_outliers(spark, folder), "price", "typical_price", "problem"
    ) == [
        (0.0, 100.0, "impossible"),
        (9.0, 100.0, "too_low"),
        (1001.0, 100.0, "too_high"),
    ]
