"""Tests that the grouped prefix join finds the same connected components as brute force."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from staylake import crosscheck
from staylake.llm import linking, queries
from staylake.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_text,
    make_documents_df,
    shingle_set,
    label_connected_components,
)


def _make_near_duplicate_texts() -> list[str | None]:
    """Generate variants on both sides of the Jaccard threshold and short small-vocabulary texts."""
    rng, texts = Random(1), list(EDGE_CASE_TEXTS * 2)
    for length in (20, 60, 150, 20_000):
        variants = [random_text(rng, length)]
        for _ in range(40 if length < 1000 else 2):
            variants.append(edited(rng, rng.choice(variants), rng.randint(1, 3)))
        texts += variants
    texts += [
        " ".join(rng.sample("abcdefghijklmnoP", rng.randint(1, 9))) for _ in range(150)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 60)])
def test_components_match_brute_force(spark, width, percent):
    texts = _make_near_duplicate_texts()
    shingle_sets = [shingle_set(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left & right and 100 * len(left & right) >= percent * len(left | right)
    ]
    expected = zip(
        range(len(texts)),
        map(len, shingle_sets),
        label_connected_components(len(texts), edges),
    )
    result = jaccard_components(documents(spark, texts), width, percent / 100)
    assert collect_sorted_rows(result) == list(expected)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_match_by_text(spark):
    rows = [
        (1, "a b c d"),
        (2, "A b c d e"),
        (3, "k l m n"),
        (None, "k l m n o"),
        (4, "l m n o"),
        (5, "p q r"),
        (6, "p q r s"),
        (7, "a b c d"),
        (7, "a b c d"),
        (7, "t u v w x y z"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        jaccard_components(docs_df, 1, 0.8), "doc_id", "component_id"
    ) == [
        *[(None, 3), (1, 1), (2, 1), (3, 3), (4, 3)],
        *[(5, 5), (6, 6), (7, 1), (7, 1), (7, 7)],
    ]
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (2, 4)")
    assert collect_sorted_rows(
        drop_near_duplicates(docs_df, 1, 0.8)
    ) == collect_sorted_rows(expected_df)


def test_candidate_pair_count_is_linear_for_large_near_duplicate_and_template_groups(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = linking._verified

    def record_candidate_count(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", record_candidate_count)
    rng = Random(2)
    original = random_text(rng, 200)
    template = random_text(rng, 200)
    near_duplicates = [edited(rng, original, 2) for _ in range(1000)]
    templated_texts = [f"{template} {random_text(rng, 30)}" for _ in range(1000)]
    result = jaccard_components(documents(spark, near_duplicates + templated_texts))
    assert collect_sorted_rows(result, "component_id") == [
        (n,) for n in [0] * 1000 + [*range(1000, 2000)]
    ]
    assert sum(candidate_counts) < 20 * len(near_duplicates)


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_folder):
    result = queries.near_duplicates(spark, sample_folder)
    assert_matches_sql(result, crosscheck.statement("near_duplicates"), sample_folder)
