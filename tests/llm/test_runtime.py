"""Tests for intermediate table storage and cleanup."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark import SparkFiles

from staylake.llm.runtime import workspace


def test_workspace_removes_shuffle_files_after_store_and_tables_on_exit(spark):
    def list_shuffle_files() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*")
        )

    initial_files = list_shuffle_files()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with workspace(spark, "trial") as ws:
        stored_df = ws.store(spark.range(100).distinct().repartition(3))
        deadline = time.monotonic() + 10
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.05)
        assert not list_shuffle_files() - initial_files
        assert len(stored_df.collect()) == 100 and list(checkpoint_dir.glob("trial-*"))
    assert not list(checkpoint_dir.glob("trial-*"))
