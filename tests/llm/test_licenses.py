"""Tests for license detection. All notices are synthetic, based on public license texts."""

from __future__ import annotations

import re
from random import Random

import pytest

from staylake.llm import queries
from staylake.llm.license_templates import PHRASES, TEMPLATES
from staylake.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_text,
    make_documents_df,
)


def _split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def _trigram_set(words: list[bytes]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:]))


def _brute_force_license_match(doc_id: int | None, text: str | None) -> tuple:
    """Build the expected row by checking all phrases at each word and all templates per block."""
    words = _split_words(text)
    phrases = [
        (label, _split_words(phrase)) for label in PHRASES for phrase in PHRASES[label]
    ]
    templates = [
        (label, _split_words(template))
        for label in TEMPLATES
        for template in TEMPLATES[label]
    ]
    phrase_matches = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    stride = max(len(template) for _, template in templates)
    blocks = [
        _trigram_set(words[pos : pos + 2 * stride + 2])
        for pos in range(0, len(words), stride)
    ]
    scores = [(1.0, label) for _, label in phrase_matches]
    for label, template_trigrams in (
        (label, _trigram_set(template)) for label, template in templates
    ):
        scores += [
            (len(block & template_trigrams) / len(template_trigrams), label)
            for block in blocks
        ]
    matches = [(score, label) for score, label in scores if score >= 0.8]
    first_last_positions = (
        (phrase_matches[0][0], phrase_matches[-1][0])
        if phrase_matches
        else (None, None)
    )
    labels = (
        ",".join(sorted({label for _, label in pairs}))
        for pairs in (phrase_matches, matches)
    )
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        *first_last_positions,
        *labels,
        max(matches, default=[0.0])[0],
    )


def test_prefilters_produce_no_false_negatives(spark):
    rng = Random(1)
    notices = [text for texts in TEMPLATES.values() for text in texts]

    def make_notice() -> str:
        notice_text = edited(rng, rng.choice(notices), rng.randint(0, 2))
        return f"{random_text(rng, rng.randint(0, 70))}\n{notice_text}"

    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{make_notice()} {make_notice()}" for _ in range(300)),
    ]
    rows = [
        *enumerate(texts),
        (None, make_notice()),
        (20, texts[20]),
        (-1, "la " * 50_000 + "cc by nc"),
    ]
    result = scan_licenses(make_documents_df(spark, rows))
    assert_same_rows(
        result.collect(), [_brute_force_license_match(*row) for row in rows]
    )


def test_distinguishes_similar_licenses(spark):
    texts = [
        "Licensed under CC BY-NC 4.0. Also UNDER\nthe_MIT license; cc by nc",
        "See the GNU General Public License, version 3.",
        "This is free and unencumbered software released into the public sphere",
        "cc by",
        "nc, under the mit licensé",
    ]
    assert collect_sorted_rows(scan_licenses(documents(spark, texts))) == [
        (0, 15, 3, 2, 12, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (1, 8, 0, None, None, "", "gpl-3", 1.0),
        (2, 11, 0, None, None, "", "unlicense", 8 / 9),
        (3, 2, 0, None, None, "", "", 0.0),
        (4, 5, 0, None, None, "", "", 0.0),
    ]


def test_handles_empty_input_and_rejects_templates_under_three_words(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), templates={"mit": ["MIT License"]})


def test_query_matches_brute_force(spark, sample_folder):
    docs = collect_sorted_rows(
        queries.read_corpus_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    result = queries.license_labels(spark, sample_folder)
    assert_same_rows(
        result.collect(), [_brute_force_license_match(*row) for row in docs]
    )
