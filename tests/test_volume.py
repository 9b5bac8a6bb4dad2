"""Tests for shuffle counts in silver loads and the number of rows processed per task."""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake import catalog
from staylake.crosscheck import statement
from staylake.ingestion.marks import UPLOADED
from staylake.ingestion.registry import Registry
from staylake.plans import silver, warehouse
from staylake.plans.gold import build_gold
from staylake.plans.refresh import refresh_pending
from staylake.schema import ROWS_PER_TASK, SOURCE_COLUMNS, TABLES
from staylake.silver.cleaning import deduplicate_for_write, parse_valid_rows
from staylake.sources import bronze
from staylake.sources.landing import Landing
from staylake.sources.partitions import replace_partitions
from staylake.sources.scope import Scope
from staylake.sources.table import Table
from staylake.streaming.jobs import silver_stream
from staylake.streaming.replay import replay
from tests.builders import (
    SPRING,
    WINTER,
    cities,
    to_csv_text,
    make_calendar_record,
    raw,
    raw_rows,
    write_landing,
)
from tests.compare import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    count_parquet_scans,
)

CALENDAR_RECORDS = [
    make_calendar_record(1, 0, 80),
    make_calendar_record(1, 1, 90),
    make_calendar_record(1, 0, 70),
]
SHARE = 100


def _count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\(\d+\) Exchange", get_physical_plan(df)))


def _make_large_calendar() -> list[dict]:
    """Build five nights for 200 listings, duplicating the first as unavailable at another price."""
    records = [
        make_calendar_record(listing_id, day, 80 + day)
        for listing_id in range(200)
        for day in range(5)
    ]
    return [
        *records,
        *(make_calendar_record(listing_id, 0, 1, "f") for listing_id in range(200)),
    ]


def _make_raw_tables(spark) -> dict[str, DataFrame]:
    record = {"id": 1, **make_calendar_record(1, 0, 80)}
    return {table: raw(spark, table, record, record) for table in TABLES}


@pytest.fixture
def silver_writes(monkeypatch) -> list[tuple[int, int]]:
    """Record (shuffle count, row count) for each non-empty write to a silver table."""
    writes = []

    def record_write(df: DataFrame, root: str, *args) -> None:
        if "/silver/" in root and (count := df.count()):
            writes.append((_count_shuffles(df), count))
        replace_partitions(df, root, *args)

    monkeypatch.setattr("staylake.sources.table.replace_partitions", record_write)
    return writes


@pytest.fixture
def small_shares(monkeypatch) -> None:
    monkeypatch.setitem(ROWS_PER_TASK, "calendar", SHARE)


def test_bronze_load_shuffles_once_and_reads_headers_without_sort_aggregate(
    lake, silver_writes
):
    file = Path(lake.raw_folder, "city=aria", f"snapshot_date={WINTER}", "calendar.csv")
    file.parent.mkdir(parents=True)
    records = [
        {"row_id": row_id, **record} for row_id, record in enumerate(CALENDAR_RECORDS)
    ]
    file.write_text(to_csv_text(["row_id", *SOURCE_COLUMNS["calendar"]], records))
    silver.load_silver_from_bronze(lake)
    assert silver_writes == [(1, 2)]
    assert collect_sorted_rows(lake.silver("calendar").read(), "price") == [
        (80,),
        (90,),
    ]
    assert "SortAggregate" not in get_physical_plan(
        bronze._list_files_with_headers(lake.spark, [str(file)])
    )


def test_hot_key_is_deduplicated_before_repartitioning(spark, small_shares):
    raw_df = raw(
        spark, "calendar", *[make_calendar_record(2, 0, 60)] * 5000, *CALENDAR_RECORDS
    )
    deduplicated_df = deduplicate_for_write(
        parse_valid_rows(raw_df, "calendar"), "calendar"
    )
    assert sorted(row.row_id for row in deduplicated_df.collect()) == [1, 5001, 5002]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", get_physical_plan(deduplicated_df)
    )
    assert max(
        map(float, shuffle_row_counts)
    ) <= spark.sparkContext.defaultParallelism + len(CALENDAR_RECORDS)


def test_full_load_shuffles_each_table_once(spark, lake, silver_writes):
    silver.load_silver(lake, _make_raw_tables(spark))
    assert silver_writes == [(1, 1)] * len(TABLES)


def test_store_silver_shuffles_each_table_once(spark, lake, silver_writes):
    listings_df = raw(spark, "listings", {"id": 1}, {"id": 1})
    silver.store_silver(
        lake,
        {
            "listings": listings_df,
            "calendar": raw(spark, "calendar", *CALENDAR_RECORDS),
        },
    )
    assert sorted(silver_writes) == [(1, 1), (1, 2)]


def test_reload_with_late_arriving_rows_shuffles_once(spark, lake, silver_writes):
    silver.load_silver(lake, {"calendar": raw(spark, "calendar", CALENDAR_RECORDS[0])})
    silver.reload_changed(lake, {"calendar": raw(spark, "calendar", *CALENDAR_RECORDS)})
    assert silver_writes == [(1, 1), (1, 2)]
    assert collect_sorted_rows(lake.silver("calendar").read(), "price") == [
        (80,),
        (90,),
    ]


def test_resumed_load_shuffles_each_table_once(spark, lake, silver_writes):
    tables = _make_raw_tables(spark)
    Registry(lake).mark(Scope.snapshots(("aria", WINTER)), UPLOADED)
    silver.store_silver(lake, {"listings": tables["listings"]})
    assert refresh_pending(lake, cities(spark), tables).completed
    assert silver_writes == [(1, 1)] * (1 + len(TABLES))


def test_large_snapshot_is_written_to_sorted_files_of_bounded_size(
    spark, lake, small_shares
):
    silver.store_silver(
        lake, {"calendar": raw(spark, "calendar", *_make_large_calendar())}
    )
    paths = Path(lake.silver("calendar").path).rglob("part-*")
    row_ids_per_file = [pq.read_table(path)["row_id"].to_pylist() for path in paths]
    assert max(map(len, row_ids_per_file)) <= 2 * SHARE
    assert [
        row_id for row_ids in sorted(row_ids_per_file) for row_id in row_ids
    ] == list(range(1, 1001))


@pytest.fixture
def large_calendar(tmp_path, small_shares) -> str:
    """Create a landing folder whose calendar far exceeds the rows-per-task target."""
    listing_rows = raw_rows({"id": "1", "availability_30": "5"}, {"id": "500"})
    review_rows = raw_rows({"id": "1", "listing_id": "1"})
    calendar_rows = raw_rows(*_make_large_calendar())
    return write_landing(
        tmp_path,
        raw_listings=listing_rows,
        raw_calendar=calendar_rows,
        raw_reviews=review_rows,
    )


def test_large_calendar_is_cleaned_in_partitions_of_bounded_size(spark, large_calendar):
    calendar_df = catalog.get_all_queries()["clean_calendar"](spark, large_calendar)
    assert "Aggregate" not in get_physical_plan(calendar_df)
    partition_counts_df = calendar_df.groupBy(F.spark_partition_id()).count()
    assert max(count for _, count in partition_counts_df.collect()) <= 2 * SHARE
    assert_matches_sql(calendar_df, statement("clean_calendar"), large_calendar)


def test_cleaning_dirty_calendar_matches_sql_when_repartitioned(
    spark, messy_folder, monkeypatch
):
    monkeypatch.setitem(ROWS_PER_TASK, "calendar", 20)
    calendar_df = catalog.get_all_queries()["clean_calendar"](spark, messy_folder)
    assert "REPARTITION_BY_NUM" in get_physical_plan(calendar_df)
    assert_matches_sql(calendar_df, statement("clean_calendar"), messy_folder)


def test_stream_stages_only_previously_written_snapshots(spark, lake, silver_writes):
    spring_records = [
        make_calendar_record(1, day, 60, snapshot_date=SPRING) for day in range(2)
    ]
    raw_df = raw(
        spark,
        "calendar",
        *CALENDAR_RECORDS,
        make_calendar_record(1, 2, 50),
        *spring_records,
    )
    replay(
        raw_df,
        "raw_calendar",
        ["row_id"],
        partial(silver_stream, lake, table="calendar"),
        2,
    )
    assert silver_writes == [(1, 2), (1, 3), (1, 2)]
    assert collect_sorted_rows(lake.silver("calendar").read(), "row_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_open_stay_runs_reuses_partitioning_from_calendar_cleaning(
    spark, large_calendar
):
    runs_df = catalog.get_all_queries()["open_stay_runs"](spark, large_calendar)
    assert _count_shuffles(runs_df) == 1
    assert_matches_sql(runs_df, statement("open_stay_runs"), large_calendar)


def test_large_calendar_is_reconciled_without_min_by_aggregation(spark, large_calendar):
    report_df = catalog.get_all_queries()["listing_reconciliation"](
        spark, large_calendar
    )
    assert "min_by" not in get_physical_plan(report_df)
    assert count_parquet_scans(report_df, "listing_id") == 2
    assert_matches_sql(report_df, statement("listing_reconciliation"), large_calendar)


@pytest.fixture
def full_splits(settings) -> None:
    """Pack files into input splits as for a large table, with a 4 MB open cost per file."""
    settings("spark.sql.files.minPartitionNum", "1")
    settings("spark.sql.files.openCostInBytes", "4m")


def _count_files_per_task(df: DataFrame) -> list[int]:
    task_files_df = df.select(
        F.spark_partition_id().alias("task"), F.input_file_name()
    ).distinct()
    return [count for _, count in task_files_df.groupBy("task").count().collect()]


@pytest.mark.parametrize(("split", "files"), [("128MB", 4), ("8m", 2)])
def test_silver_calendar_scan_limits_files_per_task(
    spark, lake, small_shares, full_splits, settings, split, files
):
    settings("spark.sql.files.maxPartitionBytes", split)
    silver.store_silver(
        lake, {"calendar": raw(spark, "calendar", *_make_large_calendar())}
    )
    calendar_df = lake.silver("calendar").read()
    assert max(_count_files_per_task(calendar_df)) == files
    assert sorted(row.row_id for row in calendar_df.collect()) == list(range(1, 1001))
    assert calendar_df.sparkSession is spark
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split


def test_marts_share_cached_join_of_facts_and_properties(spark, lake, monkeypatch):
    listings_df = raw(
        spark, "listings", *({"id": n, "host_id": 7, "accommodates": n} for n in (1, 2))
    )
    silver.store_silver(lake, {"listings": listings_df})
    build_gold(lake, cities(spark))
    plans, original_replace = {}, Table.replace

    def record_plan(table: Table, df: DataFrame, scope: Scope | None) -> None:
        plans[Path(table.path).name] = get_physical_plan(df)
        original_replace(table, df, scope)

    monkeypatch.setattr(Table, "replace", record_plan)
    warehouse.run_models(lake)
    for name in (warehouse.NEIGHBOURHOOD_MART, warehouse.HOST_MART):
        assert "InMemoryRelation" in plans[name]
        assert collect_sorted_rows(lake.mart(name).read(), "total_listings") == [(2,)]
    assert collect_sorted_rows(
        lake.mart(warehouse.HOST_MART).read(), "max_accommodates"
    ) == [(2,)]
    view_plan = get_physical_plan(spark.table("int_listing_enriched"))
    assert len(re.findall(r"\(\d+\) SortMergeJoin", view_plan)) == 2


def _land_in_twelve_files(spark, folder: Path, table: str) -> DataFrame:
    raw_df = raw(
        spark, table, *({"id": n, **make_calendar_record(n, 0, 80)} for n in range(120))
    )
    raw_df.coalesce(1).write.option("maxRecordsPerFile", 10).save(
        f"{folder}/raw_{table}.parquet"
    )
    return Landing(spark, str(folder)).raw(table)


def test_landing_calendar_scan_limits_files_per_task(spark, tmp_path, full_splits):
    calendar_df = _land_in_twelve_files(spark, tmp_path, "calendar")
    assert _count_files_per_task(calendar_df) == [4, 4, 4]
    assert calendar_df.count() == 120


def test_all_layers_use_zstd_compression(spark, lake):
    Registry(lake).mark(Scope.snapshots(("aria", WINTER)), UPLOADED)
    assert refresh_pending(lake, cities(spark), _make_raw_tables(spark)).completed
    footers = [pq.read_metadata(path) for path in Path(lake.root).rglob("part-*")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


@pytest.mark.parametrize("snapshots", [None, Scope.snapshots(("aria", WINTER))])
def test_facts_and_properties_share_range_partitioning(
    spark, lake, monkeypatch, snapshots
):
    monkeypatch.setitem(ROWS_PER_TASK, "listings", SHARE)
    listings_df = raw(spark, "listings", *({"id": n} for n in range(900)))
    silver.store_silver(lake, {"listings": listings_df})
    build_gold(lake, cities(spark), snapshots)

    def read_listing_ids_per_file(table: str) -> list[list[int]]:
        paths = Path(lake.gold(table).path).rglob("part-*")
        return sorted(pq.read_table(path)["listing_id"].to_pylist() for path in paths)

    fact_ids_per_file = read_listing_ids_per_file("fact_listings")
    assert fact_ids_per_file == read_listing_ids_per_file("dim_property")
    assert max(map(len, fact_ids_per_file)) <= 2 * SHARE
    assert [
        listing_id for listing_ids in fact_ids_per_file for listing_id in listing_ids
    ] == list(range(900))


def test_open_stay_runs_sorts_large_calendar_once(spark, large_calendar):
    runs_df = catalog.get_all_queries()["open_stay_runs"](spark, large_calendar)
    assert len(re.findall(r"\(\d+\) Sort\b", get_physical_plan(runs_df))) == 1
    assert collect_sorted_rows(runs_df, "nights", "total_price") == [(5, 410)] * 200


@pytest.mark.parametrize("table", ["listings", "reviews"])
def test_parsing_landing_listings_and_reviews_limits_files_per_task(
    spark, tmp_path, full_splits, table
):
    parsed_df = parse_valid_rows(_land_in_twelve_files(spark, tmp_path, table), table)
    assert _count_files_per_task(parsed_df) == [4, 4, 4]
    assert parsed_df.count() == 120
