"""Tests for word hashing, caching and tokenization within a task."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylake.llm.memo import WordCache, WordResults
from staylake.llm.queries import resolve_tokenizer_path
from staylake.llm.texts import Words, hash_spans, iter_text_slices
from staylake.llm.tokens import WordTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, shingle_set

FRAGMENTS = [*" \n\r\t.,'~1asTé×́\u0085  　很😀Σİ\x1c", "  ", "the", "'ll"]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@cache
def _load_word_tokenizer(name: str) -> WordTokenizer:
    return WordTokenizer(Path(resolve_tokenizer_path(name)).read_text())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@HYPOTHESIS_SETTINGS
@given(texts=TEXT_LISTS)
def test_per_word_tokenization_matches_full_text_tokenization(name, texts):
    ids, offsets = _load_word_tokenizer(name).encode(
        [text.encode() for text in texts], 0
    )
    expected = [reference_token_ids(name, text) for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_incompatible_pre_tokenizer_falls_back_to_full_text():
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = WordTokenizer(json.dumps(config)).encode([b"One, two.\nThree"], 0)
    assert ids.tolist() == reference_token_ids("byte_bpe_50k.json", " One, two.\nThree")


@HYPOTHESIS_SETTINGS
@given(texts=TEXT_LISTS)
def test_shingle_hashes_map_one_to_one_to_shingles(texts):
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    words = Words([text.encode() for text in texts])
    hashes, offsets = words.shingle_sets(words.offsets[:-1], words.offsets[1:], 2)
    expected = [shingle_set(text, 2) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


def test_text_slices_keep_rows_intact_and_replace_invalid_utf8():
    # The invalid UTF-8 byte is synthetic test data.
    texts = pa.array([b"one", None, b"a long one", b"\x80x"]).view(pa.string())
    slices = iter_text_slices([pa.record_batch({"text": texts})], slice_bytes=5)
    assert [rows for _, rows in slices] == [
        [b"one", b""],
        [b"a long one"],
        ["\ufffdx".encode()],
    ]


def test_span_hash_depends_on_exactly_the_bytes_in_the_span():
    data = bytes(20) + b"abcdefgh12345678" * 2 + b"12345678abcdefgh"
    starts, ends = np.triu_indices(len(data) + 1)
    spans = [data[start:end] for start, end in zip(starts, ends)]
    hashes = hash_spans(data, starts, ends).tolist()
    assert len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes)))


def test_word_cache_computes_only_on_miss_and_stays_correct_after_eviction():
    cache_misses = []

    def encode_as_bytes(words: list[bytes]) -> WordResults:
        cache_misses.extend(words)
        return WordResults(
            np.frombuffer(b"".join(words), np.uint8), list(map(len, words))
        )

    word_cache = WordCache(encode_as_bytes, capacity=8)
    for text in [b"a bb a", b"bb a ccc", b"d e f g h i j k l m " + b"n" * 500, b"a"]:
        words = Words([text])
        ids, _ = word_cache.ids(
            word_cache.entries(words.data, words.starts, words.ends)
        )
        assert bytes(ids.tolist()) == text.replace(b" ", b"")
    assert (cache_misses.count(b"bb"), cache_misses.count(b"a")) == (1, 2)
