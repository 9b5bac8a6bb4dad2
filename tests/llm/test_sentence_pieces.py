"""Tests for SentencePiece decoding and for n-best segmentation against a brute-force search."""

from __future__ import annotations

from itertools import groupby
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from staylake.llm import queries
from staylake.llm.sentence_pieces import Segmenter, decode, encode_n_best
from tests.builders import frame
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, make_documents_df


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def _brute_force_best_scores(
    processor: SentencePieceProcessor, text: str, n_best: int
) -> list[float]:
    """Return the n-best scores, trying every substring as a piece and keeping n per position."""
    normalized = processor.normalize(text)
    best_scores = [[0.0]]
    for end in range(1, len(normalized) + 1):
        candidate_scores = []
        for start in range(end):
            piece_id = processor.piece_to_id(normalized[start:end])
            if not processor.is_unknown(piece_id) or end - start == 1:
                candidate_scores += [
                    score + processor.get_score(piece_id)
                    for score in best_scores[start]
                ]
        best_scores.append(sorted(candidate_scores, reverse=True)[:n_best])
    return best_scores[-1]


@pytest.mark.parametrize("count", [1, 3, 12])
def test_n_best_returns_top_paths_in_score_order(model_path, library, count):
    rng = Random(1)
    fragments = [
        "the",
        "ther",
        "in",
        "a",
        "é",
        "🦑",
        "很",
        "\n",
        " ",
        " ",
        "   ",
        ".",
        "7",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(100)]
    segmentations = Segmenter(Path(model_path).read_bytes()).n_best(
        [t.encode() for t in texts], count
    )
    for text, (_, paths) in zip(
        texts, groupby(segmentations, lambda path: path[0]), strict=True
    ):
        _, ranks, scores, id_arrays = zip(*paths)
        assert list(scores) == _brute_force_best_scores(library, text, count)
        assert list(ranks) == list(range(len({ids.tobytes() for ids in id_arrays})))
        for score, ids in zip(scores, id_arrays):
            assert library.decode(ids.tolist()) == text
            assert sum(map(library.get_score, ids.tolist())) == score


def test_every_segmentation_decodes_to_original_text(spark, model_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(Random(2), 30_000)]),
        (None, "no id"),
        (3, "x"),
    ]
    encoded_df = encode_n_best(make_documents_df(spark, rows), model_path, n_best=2)
    decoded_df = decode(encoded_df, model_path).select(
        "doc_id", "rank", "text", "round_trips"
    )
    expected = [
        (doc_id, rank, text or "", True)
        for doc_id, text in rows
        for rank in range(1 + bool(text))
    ]
    assert_same_rows(decoded_df.collect(), expected)


def test_decode_handles_reference_token_ids_and_edge_cases(spark, model_path, library):
    text = "  two  spaces 🦑\n"
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        library.encode(text, add_bos=True, add_eos=True),
        [],
        None,
        [300, None],
        [invalid_byte_id],
    ]
    encoded_df = frame(
        spark, "n int, ids array<bigint>, text string", enumerate(id_lists)
    )
    expected = [text, "", None, None, "�"]
    assert collect_sorted_rows(decode(encoded_df, model_path), "n", "text") == list(
        enumerate(expected)
    )


def test_empty_input_returns_no_segmentations(spark, model_path):
    assert encode_n_best(documents(spark, []), model_path).isEmpty()


def test_query_round_trips_every_document(spark, sample_folder):
    docs_df = queries.read_corpus_table(spark, sample_folder, "documents")
    result = queries.best_segmentations(spark, sample_folder).select(
        "doc_id", "round_trips"
    )
    assert collect_sorted_rows(result.distinct()) == collect_sorted_rows(
        docs_df.selectExpr("doc_id", "true")
    )
