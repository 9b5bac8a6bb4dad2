"""Tests for the corpus pipeline stages. All documents and toxic examples are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import frame
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    checksum,
    edited,
    reference_token_ids,
    random_text,
    make_documents_df,
)


def _write_corpus(spark, corpus_dir, texts: dict, labels: dict) -> str:
    docs_df = make_documents_df(spark, texts.items()).withColumn(
        "n_chars", F.length("text")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = frame(spark, "doc_id bigint, toxic int", labels.items())
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(params=["broadcast", "shuffled"])
def joins(request, settings, monkeypatch) -> None:
    """Run a test with broadcast joins enabled, then disabled to simulate a large corpus."""
    if request.param == "shuffled":
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr("staylake.operators.joins.MAX_BROADCAST_ROWS", -1)


def test_each_stage_removes_only_its_target_content(spark, tmp_path, joins):
    rng = Random(1)
    clean = {doc_id: random_text(rng, 120) for doc_id in range(60)} | {
        60: None,
        None: "no id",
    }
    toxic = {
        doc_id: f"{random_text(rng, 60)}. You idiot. Stupid."
        for doc_id in range(100, 120)
    }
    prefix = random_text(rng, 80)
    suffix = random_text(rng, 80)
    passage = clean[3].split()[20:80]
    duplicates = {
        200: clean[1].replace(" ", "", 1),
        201: "",
        300: edited(rng, clean[2], 1) + " too",
    }
    texts = clean | toxic | duplicates | {400: " ".join([prefix, *passage, suffix])}
    corpus_dir = _write_corpus(
        spark, tmp_path, texts, {n: int(n in toxic) for n in range(115)}
    )

    docs_df, remaining_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), set(
        texts
    )
    expected_dtypes = docs_df.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, [200, 201], [300], []]
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df, remaining_ids = spark.read.parquet(
            f"{corpus_dir}/{name}"
        ), remaining_ids - set(dropped_ids)
        assert docs_df.dtypes == expected_dtypes
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        } == remaining_ids, name
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert dict(collect_sorted_rows(packed_df, "doc_id", "ids_crc32")) == {
        doc_id: checksum(reference_token_ids("word_bpe_49k.json", text))
        for doc_id, text in (clean | {400: f"{prefix} {suffix}"}).items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write_corpus(spark, tmp_path, {}, {})).isEmpty()
