"""Tests for silver cleaning: validation, deduplication and rejection reasons."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylake.silver.cleaning import clean_table, rejected
from tests.builders import SPRING, WINTER, raw, silver
from tests.compare import collect_sorted_rows


def test_listings_require_valid_id_and_null_or_in_range_price(spark):
    prices = [None, "£10", "$0", "$10,000.00", "$10,000.01", "-$1", "NaN"]
    records = [
        {"id": listing_id, "price": price} for listing_id, price in enumerate(prices)
    ]
    listings_df = silver(spark, "listings", *records, {"id": "#9"}, {"id": None})
    assert collect_sorted_rows(listings_df, "id", "price") == [
        (0, None),
        (1, None),
        (2, 0.0),
        (3, 10_000.0),
    ]


def test_deduplication_keeps_first_valid_record_per_snapshot_and_parsed_id(spark):
    listings_df = silver(
        spark,
        "listings",
        {"id": "7", "name": "invalid", "price": "-1"},
        {"id": "7.0", "name": None},
        {"id": "07", "name": "repeat"},
        {"id": "7", "name": "later", "snapshot_date": SPRING},
        {"id": "7", "name": "next door", "city_slug": "brill"},
    )
    assert collect_sorted_rows(listings_df, "row_id", "name") == [
        (2, None),
        (4, "later"),
        (5, "next door"),
    ]


def test_calendar_prices_have_no_range_check(spark):
    calendar_df = silver(
        spark,
        "calendar",
        {"listing_id": 1, "date": "2025-1-10", "price": "$99,999"},
        {"listing_id": 1, "date": "2025-01-10", "price": "$5"},
    )
    assert collect_sorted_rows(calendar_df, "date", "price") == [(WINTER, 99_999.0)]


def test_review_text_is_not_trimmed_or_truncated(spark):
    comment = " first line\r\n" + "x" * 200_000 + " "
    reviews_df = silver(
        spark,
        "reviews",
        {"id": 1, "listing_id": 2**40, "reviewer_name": " Ode ", "comments": comment},
        {"id": 2, "listing_id": 2**40, "reviewer_name": "  ", "comments": "  "},
    )
    assert collect_sorted_rows(reviews_df, "reviewer_name", "comments") == [
        ("", None),
        ("Ode", comment),
    ]


def test_unknown_columns_pass_through(spark):
    raw_df = raw(spark, "calendar", {"listing_id": 1, "date": WINTER})
    cleaned_df = clean_table(raw_df.withColumn("fee.net", F.lit(" 5 ")), "calendar")
    assert collect_sorted_rows(cleaned_df, "`fee.net`") == [(" 5 ",)]


def test_rejected_rows_include_first_rejection_reason_and_raw_values(spark):
    listings = [
        {"id": "?", "price": "-1"},
        {"id": 1, "price": "-1"},
        {"id": 1},
        {"id": "01"},
    ]
    rejected_df = rejected({"listings": raw(spark, "listings", *listings)})
    assert collect_sorted_rows(
        rejected_df, "row_id", "reason", "kept_row_id", "raw_values.id"
    ) == [
        (1, "bad_id", None, "?"),
        (2, "price_out_of_range", None, "1"),
        (4, "duplicate", 3, "01"),
    ]
