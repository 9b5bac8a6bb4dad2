"""Tests for sum-of-squares bin packing of token sequences."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np

from staylake.llm import packing, queries
from tests.builders import frame
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    checksum,
    documents,
    reference_token_ids,
    random_text,
    make_documents_df,
)

TOKENIZER = "word_bpe_49k.json"


def test_each_bin_assignment_minimizes_sum_of_squares():
    def sum_of_squares(bin_loads: Counter) -> int:
        return sum(
            count**2 for load, count in Counter(bin_loads.values()).items() if load < 20
        )

    lengths = Random(1).choices(range(1, 21), k=300)
    bin_loads = Counter()
    for length, assigned_bin, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 20)
    ):
        candidate_bins = [
            bin_id for bin_id in bin_loads if bin_loads[bin_id] + length <= 20
        ]
        if not candidate_bins or len(bin_loads) < sum(lengths) / 20:
            candidate_bins.append(len(bin_loads))
        min_cost = min(
            sum_of_squares(bin_loads + Counter({bin_id: length}))
            for bin_id in candidate_bins
        )
        assert assigned_bin in candidate_bins and offset == bin_loads[assigned_bin]
        bin_loads[assigned_bin] += length
        assert sum_of_squares(bin_loads) == min_cost


def test_bin_count_is_near_optimal_for_typical_lengths():
    lengths = np.random.default_rng(1).lognormal(6.3, 0.9, 5000).astype(int) % 2048 + 1
    bins, _ = packing.pack_sum_of_squares(sorted(lengths.tolist(), reverse=True), 2048)
    assert bins.max() + 1 <= 1.002 * math.ceil(lengths.sum() / 2048)


def test_sequences_contain_every_token_once_without_gaps(spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(1, 40)) for _ in range(100)),
    ]
    rows = [
        *enumerate(texts),
        (3, "x"),
        (None, "no id"),
        (200, "a " * 63),
        (201, "a " * 64),
    ]
    tokenizer_path = queries.resolve_tokenizer_path(TOKENIZER)
    chunks_df = packing.tokenize_and_chunk(
        make_documents_df(spark, rows), tokenizer_path, capacity=64
    )
    packed_df = packing.pack(chunks_df, capacity=64, pieces_per_shard=80)

    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = []
    for row in packed_df.collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        actual.append((row.doc_id, row.piece, row.start, ids.tolist()))
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in (
            (doc_id, reference_token_ids(TOKENIZER, text)) for doc_id, text in rows
        )
        for start in range(0, len(ids), 64)
    ]
    assert_same_rows(actual, expected)
    assert max(map(len, sequences.values())) == 4 * 64


def test_invalid_lengths_get_null_offsets(spark):
    rows = [(length, "old", "kept") for length in (None, 0, 5, 9)]
    packed_df = packing.pack(
        frame(spark, "length int, offset string, serial string", rows), 8
    )
    assert collect_sorted_rows(packed_df, "length", "offset", "serial") == [
        (length, 0 if length == 5 else None, "kept") for length, *_ in rows
    ]


def test_empty_input_returns_empty_packing_plan(spark):
    assert queries.build_packing_plan(documents(spark, [])).isEmpty()


def test_query_checksums_match_reference_tokenizer(spark, sample_folder):
    docs = collect_sorted_rows(
        queries.read_corpus_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, start, checksum(ids[start : start + 2048]))
        for doc_id, ids in (
            (doc_id, reference_token_ids(TOKENIZER, text)) for doc_id, text in docs
        )
        for start in range(0, len(ids), 2048)
    ]
    result = queries.packed_sequences(spark, sample_folder)
    assert collect_sorted_rows(result, "doc_id", "start", "ids_crc32") == expected
