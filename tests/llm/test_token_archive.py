"""Tests for the range coder and the token archives built from its encoded blocks."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import numpy as np
import pytest

from staylake.llm import queries
from staylake.llm.range_coder import CorruptBlockError, decode_block, encode_block
from staylake.llm.token_archive import read_archive, write_archive
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    checksum,
    documents,
    reference_token_ids,
    random_text,
    make_documents_df,
)

TOKENIZER = "byte_bpe_50k.json"


def _bits_per_id(ids: np.ndarray) -> float:
    return 8 * len(encode_block(ids)) / len(ids)


def test_all_block_types_round_trip_in_any_order():
    rng = np.random.default_rng(1)
    blocks = [
        *(
            rng.zipf(1.3, length) % 200_000
            for length in (1, 2, 32, 33, 700, 4608, 5000, 90_000)
        ),
        np.zeros(16_000, int),
        np.arange(1 << 18),
        np.concatenate([np.arange(3000) % 7, rng.integers(0, 9, 3000)]),
    ]
    encoded = list(map(encode_block, blocks))
    assert all(map(np.array_equal, map(decode_block, encoded[::-1]), blocks[::-1]))


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)
    skewed_ids = rng.choice(4, 4096, p=[1 / 2, 1 / 4, 1 / 8, 1 / 8])
    assert 1.7 < _bits_per_id(skewed_ids) < 2.4
    # Order 1: every second ID is determined by the previous one, halving the 5-bit entropy.
    paired_ids = (rng.integers(0, 32, (2048, 1)) + [0, 100]).ravel()
    assert _bits_per_id(paired_ids) < 4.2
    # Order 2: predicting each ID requires the previous two.
    assert _bits_per_id(np.tile([0, 0, 1, 0, 2, 1, 1, 2, 2], 450)) < 0.2


def test_detects_truncation_or_corruption_at_any_byte():
    block = encode_block(np.arange(50) % 9)
    for pos in range(len(block)):
        for corrupt_block in (
            block[:pos],
            block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupt_block)


def test_archive_round_trips_token_ids_in_document_order(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(3)
    archive_dir = str(tmp_path / "archive")
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 90_000),
        *(random_text(rng, 30) for _ in range(100)),
    ]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        (-5, "other"),
        *enumerate(texts),
    ]
    docs_df = make_documents_df(spark, rng.sample(rows, len(rows)))
    write_archive(
        docs_df, archive_dir, queries.resolve_tokenizer_path(TOKENIZER), block_ids=9000
    )

    archived_rows = collect_sorted_rows(
        read_archive(spark, archive_dir), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, lengths, id_buffers = zip(*archived_rows)
    assert list(doc_ids) == [doc_id for doc_id, _ in rows]
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    id_lists = [np.frombuffer(buffer, "<u4").tolist() for buffer in id_buffers]
    assert_same_rows(
        zip(doc_ids, id_lists),
        [(doc_id, reference_token_ids(TOKENIZER, text)) for doc_id, text in rows],
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(
        documents(spark, []), str(tmp_path), queries.resolve_tokenizer_path(TOKENIZER)
    )
    assert read_archive(spark, str(tmp_path)).isEmpty()


def test_query_checksums_match_reference_tokenizer(spark, sample_folder):
    docs = collect_sorted_rows(
        queries.read_corpus_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    id_lists = [reference_token_ids(TOKENIZER, text) for _, text in docs]
    assert collect_sorted_rows(queries.archived_tokens(spark, sample_folder)) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in zip(
            docs, accumulate(map(len, id_lists), initial=0), id_lists
        )
    ]
