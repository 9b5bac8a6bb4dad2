"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from staylake import catalog
from staylake.gold import star
from staylake.gold.pricing import calendar_prices, with_gold_price
from staylake.gold.queries import calendar_price_lookup
from staylake.history.properties import PROPERTY_SCD2, build_property_versions
from staylake.operators.joins import skew_join
from staylake.schema import SNAPSHOT_KEY, TABLES
from staylake.silver.cleaning import clean_table, rejected, parse_valid_rows
from staylake.silver.queries import clean_calendar
from staylake.sources.scope import Scope
from staylake.warehouse.queries import neighbourhood_summary
from tests.builders import SPRING, WINTER, make_calendar_record, raw, silver
from tests.compare import get_physical_plan, count_parquet_scans

CORE_QUERIES = [
    name
    for package in ("silver", "gold", "warehouse")
    for name in catalog.get_package_queries(package)
]


@pytest.mark.parametrize(
    "name", [*CORE_QUERIES, "property_as_of", "discover_snapshots"]
)
def test_plan_has_no_single_partition_cartesian_broadcast_or_python_operators(
    spark, messy_folder, settings, name
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan, *_ = get_physical_plan(
        catalog.get_all_queries()[name](spark, messy_folder)
    ).split("= Subqueries =")
    assert not re.findall("SinglePartition|Cartesian|Broadcast|Python|Arrow", plan)


@pytest.mark.parametrize("table", TABLES)
def test_duplicate_keys_are_dropped_before_shuffle(spark, table):
    duplicates_df = raw(
        spark, table, *[{"id": 1, "listing_id": 1, "date": WINTER}] * 5000
    )
    cleaned_df = clean_table(duplicates_df, table)
    assert len(cleaned_df.collect()) == 1
    [shuffled_row_count] = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", get_physical_plan(cleaned_df)
    )
    assert float(shuffled_row_count) <= spark.sparkContext.defaultParallelism


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_df = spark.range(200_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id)")
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    hot_key_rows_per_partition = joined_pdf[joined_pdf.key == 0].task.value_counts()
    assert sum(hot_key_rows_per_partition) == 100_000
    assert max(hot_key_rows_per_partition) < 50_000


def test_pricing_scans_stored_calendar_once(spark, lake):
    lake.silver("calendar").overwrite(
        silver(spark, "calendar", make_calendar_record(1, 0, 80))
    )
    prices_df = calendar_prices(lake.silver("calendar").read())
    priced_listings_df = with_gold_price(
        silver(spark, "listings", {"id": 1}), prices_df
    )
    assert count_parquet_scans(priced_listings_df, "listing_id") == 1


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("fact_listings", 1),
        ("listing_enriched", 1),
        ("property_history", 1),
        ("data_test_suite", 1),
        ("listing_reconciliation", 2),
    ],
)
def test_raw_calendar_and_reviews_are_scanned_once_each(
    spark, messy_folder, name, tables
):
    assert (
        count_parquet_scans(
            catalog.get_all_queries()[name](spark, messy_folder), "listing_id"
        )
        == tables
    )


@pytest.mark.parametrize(
    "name", ["listing_enriched", "data_test_suite", "top_hosts", "neighbourhood_trend"]
)
def test_raw_listings_are_scanned_once(spark, messy_folder, name):
    assert (
        count_parquet_scans(catalog.get_all_queries()[name](spark, messy_folder), "id")
        == 1
    )


def test_pricing_join_keys_always_include_listing_id(spark, messy_folder):
    plan = get_physical_plan(
        catalog.get_all_queries()["priced_listings"](spark, messy_folder)
    )
    left_join_keys = re.findall(r"Left keys .*", plan)
    assert left_join_keys and all(re.search(r"\bid#", keys) for keys in left_join_keys)


@pytest.mark.parametrize("job", ["rejected rows", "reviews at their version"])
def test_skewed_listing_reviews_are_split_across_partitions(spark, settings, job):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.shuffle.partitions", "64")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_key = F.expr("string(if(row_id % 2 = 0, 0, row_id))")
    row_ids_df = spark.range(100_000, numPartitions=8).toDF("row_id")
    review_template = (
        raw(spark, "reviews", {"date": SPRING})
        .drop("row_id")
        .select(F.struct("*"))
        .scalar()
    )
    reviews_df = row_ids_df.select("row_id", review_template.alias("fixed")).select(
        "row_id", "fixed.*"
    )
    reviews_df = reviews_df.withColumns(
        {"id": skewed_key, "listing_id": skewed_key}
    ).checkpoint()
    if job == "rejected rows":
        result_df = rejected({"reviews": reviews_df})
    else:
        grain_df = star.build_listing_grain(silver(spark, "listings", {"id": 0}))
        versions_df = build_property_versions(
            star.build_property_dimension(grain_df)
        ).drop(*SNAPSHOT_KEY)
        result_df = PROPERTY_SCD2.attach(
            parse_valid_rows(reviews_df, "reviews"), "date", versions_df
        )
    partition_ids = (
        result_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
    )
    assert len(partition_ids) >= 49_999 and partition_ids.value_counts().max() < 15_000


def test_unused_tables_and_columns_are_pruned(spark, messy_folder):
    mart_plan = get_physical_plan(neighbourhood_summary(spark, messy_folder))
    price_lookup_plan = get_physical_plan(calendar_price_lookup(spark, messy_folder))
    assert not re.findall("raw_calendar|description", mart_plan)
    assert not re.findall("adjusted_price|_nights", price_lookup_plan)


def test_snapshot_filter_is_pushed_down_through_cleaning(spark, messy_folder):
    winter_df = Scope.snapshots(("aria", WINTER)).select(
        clean_calendar(spark, messy_folder)
    )
    [pushed_filters] = re.findall("PushedFilters: .*", get_physical_plan(winter_df))
    assert "EqualTo(city_slug,aria)" in pushed_filters
    assert f"EqualTo(snapshot_date,{WINTER})" in pushed_filters
