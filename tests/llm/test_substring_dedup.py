"""Tests that duplicate paragraphs and passages are kept only in the first document with them."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from staylake.llm.substring_dedup import (
    RepeatRules,
    remove_repeats,
    remove_repeats_and_drop_empty,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_text,
    make_documents_df,
    shingle_set,
    label_connected_components,
)


def _brute_force_words_to_remove(texts: list[str]) -> list[set[int]]:
    """Find the word positions to remove by checking all 50-word windows and paragraph pairs."""
    removed_positions = [set() for _ in texts]
    first_doc_by_window = {}
    paragraphs = []
    for doc_id, text in enumerate(texts):
        words, start = text.lower().split(), 0
        for pos in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[pos : pos + 50]), doc_id)
                < doc_id
            ):
                removed_positions[doc_id].update(range(pos, pos + 50))
        for line in text.split("\n"):
            positions = range(start, start := start + len(line.split()))
            if len(positions) >= 50:
                paragraphs.append((doc_id, positions, shingle_set(line, 5)))
    edges = [
        (i, j)
        for (i, (*_, left)), (j, (*_, right)) in combinations(enumerate(paragraphs), 2)
        if left & right and 5 * len(left & right) >= 4 * len(left | right)
    ]
    for (doc_id, positions, _), component_id in zip(
        paragraphs, label_connected_components(len(paragraphs), edges)
    ):
        if paragraphs[component_id][0] < doc_id:
            removed_positions[doc_id].update(positions)
    return removed_positions


def test_removed_words_match_brute_force(spark):
    rng = Random(1)
    passages = [random_text(rng, length) for length in (49, 50, 51, 70, 120, 200)]

    def make_line() -> str:
        passage = rng.choice(passages)
        match rng.randrange(5):
            case 0:
                passages.append(edited(rng, passage, len(passage.split()) // 35))
                return passages[-1]
            case 1:
                return f"{random_text(rng, rng.randint(0, 60))} {passage} {random_text(rng, 3)}"
            case 2:
                return passage.upper().replace("E ", "E\n")
        return random_text(rng, rng.randint(1, 80))

    texts = ["\n".join(make_line() for _ in range(3)) for _ in range(120)]
    texts.append(f"{random_text(rng, 30_000)} {passages[4]}")
    result = collect_sorted_rows(
        remove_repeats(documents(spark, texts)), "doc_id", "text", "n_removed_words"
    )
    for text, removed_positions, (_, cleaned_text, removed_count) in zip(
        texts, _brute_force_words_to_remove(texts), result, strict=True
    ):
        assert cleaned_text.split() == [
            word
            for pos, word in enumerate(text.split())
            if pos not in removed_positions
        ]
        assert removed_count == len(removed_positions)
        assert removed_positions or cleaned_text == text


def test_removal_cleans_up_whitespace_and_leaves_edge_case_rows_unchanged(spark):
    passage = random_text(Random(2), 50) + " é"
    single_doc_passage = random_text(Random(3), 60)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS * 2, start=10),
        *[(1, f"{passage}\n{passage}")] * 2,
        (1, passage),
        (None, passage),
        (2, f"{single_doc_passage} and {single_doc_passage}"),
    ]
    prefix = f"ü {random_text(Random(4), 20)}"
    suffix = random_text(Random(5), 20)
    cleaned_text_by_row = {
        (3, f"{prefix} {passage} {suffix}"): f"{prefix} {suffix}",
        (3, f"one\n{passage} {suffix}"): f"one\n{suffix}",
        (3, f"{prefix} {passage}\n\ntwo"): f"{prefix}\n\ntwo",
        (4, f"above\n{passage} almost\nbelow"): "above\nbelow",
        (5, f" {passage}\nbetween\n{passage}\n"): "between",
    }
    docs_df = make_documents_df(
        spark, [*unchanged_rows, *cleaned_text_by_row, (6, passage)]
    )
    result = remove_repeats_and_drop_empty(docs_df)
    assert result.dtypes == docs_df.dtypes
    assert get_physical_plan(result).count(") ArrowEvalPython") == 1
    expected = [
        *unchanged_rows,
        *(
            (doc_id, cleaned_text)
            for (doc_id, _), cleaned_text in cleaned_text_by_row.items()
        ),
    ]
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_lsh_banding_is_tuned_to_target_recall():
    assert RepeatRules().banding() == (10, 3)
    assert RepeatRules(max_hashes=128).banding() == (18, 5)
    assert RepeatRules(threshold=1).banding() == (1, 32)
    with pytest.raises(ValueError, match="can't reach"):
        RepeatRules(max_hashes=2).banding()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
