"""Tests for running a single operator from the command line."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from staylake.llm.__main__ import main
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents


def test_writes_full_result_and_does_not_overwrite_existing_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("staylake.llm.__main__.build_session", lambda name: spark)
    documents(spark, ["a b", "ab", "c"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = ["exact_duplicates", str(tmp_path), str(tmp_path / "result")]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    output_df = spark.read.parquet(args[-1])
    assert collect_sorted_rows(output_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
