"""Tests for table storage, scopes and scratch folders."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.schema import SNAPSHOT_KEY
from staylake.sources import scope, scratch
from staylake.sources.foreign import foreign_gold, foreign_silver
from staylake.sources.lake import Lake
from staylake.sources.partitions import replace_partitions
from staylake.sources.scope import Scope
from staylake.sources.table import Table
from tests.builders import SPRING, WINTER, list_data_files, frame
from tests.compare import collect_sorted_rows

# Contains characters with special meaning in paths, globs or SQL.
SPECIAL_CHARS_SLUG = "são tomé/50%=[x]*'+\\${env:HOME}"

STORED_ROWS = [
    ("", WINTER, 1),
    ("007", WINTER, 2),
    ("007", SPRING, 3),
    (SPECIAL_CHARS_SLUG, WINTER, 4),
]


def _rows(spark, rows) -> DataFrame:
    return frame(spark, "city_slug string, snapshot_date date, id int", rows)


def _table(spark, folder: Path, partition_by=SNAPSHOT_KEY) -> Table:
    table = Table(spark, str(folder / "table"), partition_by)
    table.overwrite(_rows(spark, STORED_ROWS))
    return table


def _upsert_by_id(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return incoming.unionByName(stored.join(incoming, "id", "left_anti"))


@pytest.mark.parametrize("partition_by", [SNAPSHOT_KEY, ["city_slug"], []])
def test_replace_clears_in_scope_snapshots_with_no_incoming_rows(
    spark, tmp_path, partition_by
):
    table = _table(spark, tmp_path, partition_by)
    assert collect_sorted_rows(table.read()) == STORED_ROWS
    replace_scope = Scope.snapshots(
        ("", WINTER), ("007", WINTER), (SPECIAL_CHARS_SLUG, WINTER)
    )
    assert collect_sorted_rows(table.read(replace_scope), "id") == [(1,), (2,), (4,)]
    assert collect_sorted_rows(table.read(Scope.snapshots(("007", "2025-02-30")))) == []
    table.replace(_rows(spark, [("007", WINTER, 9)]), replace_scope)
    assert collect_sorted_rows(table.read()) == [("007", WINTER, 9), ("007", SPRING, 3)]


def test_schema_evolution_adds_column_without_rewriting_other_snapshots(
    spark, tmp_path
):
    table = _table(spark, tmp_path)
    files_before = list_data_files(table.path)
    incoming_df = _rows(spark, [("new", SPRING, 5)]).withColumn("fee", F.lit("$5"))
    table.replace(incoming_df, Scope.of(incoming_df))
    assert files_before < list_data_files(table.path)
    assert collect_sorted_rows(table.read(), "fee") == [(None,)] * 4 + [("$5",)]


def test_table_is_readable_after_first_write_even_if_empty(spark, lake):
    table = lake.gold("dim_host")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(_rows(spark, []))
    assert table.read().dtypes == _rows(spark, []).dtypes
    assert table.read().isEmpty()


def test_merge_moves_key_out_of_old_partition(spark, tmp_path):
    table = _table(spark, tmp_path, ["city_slug"])
    table.merge(_rows(spark, [("007", SPRING, 4)]), "id", _upsert_by_id)
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS[:3], ("007", SPRING, 4)]


def test_merge_failure_during_computation_leaves_table_unchanged(spark, tmp_path):
    def failing_merge(stored: DataFrame, _: DataFrame) -> DataFrame:
        return stored.withColumn("id", F.raise_error(F.lit("lost")).cast("int"))

    table = _table(spark, tmp_path)
    with pytest.raises(PySparkException, match="lost"):
        table.merge(_rows(spark, STORED_ROWS), "id", failing_merge)
    assert collect_sorted_rows(table.read_for_update()) == STORED_ROWS


def test_merge_interrupted_during_write_is_recovered_on_restart(
    spark, tmp_path, monkeypatch
):
    def clear_partitions_and_fail(df: DataFrame, *args) -> None:
        replace_partitions(df.limit(0), *args)
        raise InterruptedError

    table = _table(spark, tmp_path, ["city_slug"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "staylake.sources.table.replace_partitions", clear_partitions_and_fail
        )
        table.merge(_rows(spark, [("007", SPRING, 5)]), "id", _upsert_by_id)
    assert collect_sorted_rows(table.read(), "id") == [(1,), (4,)]

    reopened_table = Table(spark, table.path, ["city_slug"])
    reopened_table.merge(_rows(spark, [("007", SPRING, 6)]), "id", _upsert_by_id)
    assert collect_sorted_rows(reopened_table.read_for_update(), "id") == [
        (n,) for n in range(1, 7)
    ]


@pytest.mark.parametrize("size", [0, 1, 500, 501, 3000])
def test_scope_of_any_size_selects_and_excludes_rows(spark, size):
    rows = [
        (f"{SPECIAL_CHARS_SLUG}{n // 2}", WINTER + timedelta(n % 7), n)
        for n in range(size + 10)
    ]
    snapshot_scope = Scope.snapshots(*(row[:2] for row in rows[:size]))
    assert collect_sorted_rows(snapshot_scope.select(_rows(spark, rows))) == sorted(
        rows[:size]
    )
    assert collect_sorted_rows(snapshot_scope.exclude(_rows(spark, rows))) == sorted(
        rows[size:]
    )


def test_invalid_date_in_scope_matches_no_rows(spark):
    snapshot_scope = Scope.snapshots(("007", "2025-02-30"), ("007", SPRING))
    assert collect_sorted_rows(
        snapshot_scope.select(_rows(spark, STORED_ROWS)), "id"
    ) == [(3,)]
    assert collect_sorted_rows(
        snapshot_scope.exclude(_rows(spark, STORED_ROWS)), "id"
    ) == [(1,), (2,), (4,)]


def test_scope_rejects_high_cardinality_columns(spark, monkeypatch):
    monkeypatch.setattr(scope, "MAX_MEMBERS", 3)
    with pytest.raises(ValueError, match="too many values"):
        Scope.of(_rows(spark, STORED_ROWS), ["id"])


def test_external_silver_and_gold_tables_are_read_with_source_schema(spark, tmp_path):
    winter_partition, spring_partition = (
        f"city=007/snapshot_date={day}" for day in (WINTER, SPRING)
    )
    files = {
        f"cleaned/{winter_partition}/reviews": ("id int", (1,)),
        f"cleaned/{spring_partition}/reviews": ("id int, stars int", (2, 5)),
        f"star_schema/table=dim_host/{winter_partition}": (
            "city string, snapshot_date string",
            ("Aria", ""),
        ),
    }
    for folder, (schema, row) in files.items():
        frame(spark, schema, [row]).write.parquet(str(tmp_path / folder))
    reviews_df = foreign_silver(spark, str(tmp_path), "reviews")
    assert collect_sorted_rows(reviews_df) == [
        ("007", WINTER, 1, None),
        ("007", SPRING, 2, 5),
    ]
    assert collect_sorted_rows(foreign_gold(spark, str(tmp_path), "dim_host")) == [
        ("007", str(WINTER), "Aria")
    ]
    assert foreign_silver(spark, str(tmp_path), "calendar") is None


def test_register_is_idempotent_and_does_not_overwrite_other_tables(spark, tmp_path):
    table = _table(spark, tmp_path)
    for _ in range(2):
        table.register("trial_ours")
        assert collect_sorted_rows(
            spark.table("trial_ours").filter("city_slug = '007'"), "id"
        ) == [(2,), (3,)]
    spark.range(1).write.saveAsTable("trial_theirs")
    with pytest.raises(ValueError, match="another table"):
        table.register("trial_theirs")


def test_lake_requires_location(spark):
    with pytest.raises(ValueError, match="target location"):
        Lake(spark, " ")


def test_temporary_folder_is_under_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch.temporary_folder(spark, "test") as folder:
        spark.range(1).write.parquet(folder)
        assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(folder).exists()


def test_checkpoint_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    checkpointed_df = scratch.checkpointed(_rows(spark, STORED_ROWS))
    assert list_data_files(checkpoint_dir) - files_before
    assert collect_sorted_rows(checkpointed_df) == STORED_ROWS


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
