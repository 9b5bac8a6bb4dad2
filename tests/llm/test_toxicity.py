"""Tests for the string kernel and the toxicity model. The toxic sentences are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm import queries
from staylake.llm.string_kernel import SubsequenceKernel
from staylake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.builders import frame
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, make_documents_df

INSULTS = ["idiot", "stupid", "pathetic", "moron", "worthless"]
HARMLESS_WORDS = [
    "you",
    "are",
    "idiom",
    "studio",
    "path",
    "worth",
    *random_words(Random(0), 400),
]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def _random_sentence(rng: Random, *extra_words: str) -> str:
    return (
        " ".join(
            [
                *rng.choices(HARMLESS_WORDS, k=5),
                *extra_words,
                *rng.choices(HARMLESS_WORDS, k=5),
            ]
        )
        + "."
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = Random(1)
    toxic_texts = [_random_sentence(rng, insult) for insult in INSULTS * 30]
    texts = [
        *toxic_texts,
        *(_random_sentence(rng) for _ in range(600)),
        *EDGE_CASE_TEXTS,
    ]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    edge_case_labels = [(0, 0), (1, 1), (None, 1), (200, None), (5000, 1)]
    return fit_toxicity(
        documents(spark, texts), frame(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


def test_kernel_equals_cosine_similarity_of_gap_weighted_subsequence_counts():
    def build_feature_vector(word: str) -> dict:
        padded_word, counts = f"<{word}>", Counter()
        for length in (3, 4, 5):
            for positions in combinations(range(len(padded_word)), length):
                if (gaps := positions[-1] - positions[0] + 1 - length) <= 2:
                    counts[tuple(padded_word[pos] for pos in positions)] += 0.5**gaps
        return {
            key: count / math.hypot(*counts.values()) for key, count in counts.items()
        }

    words = ["idiot", "idiiot", "idxiot", "banana", "a", "", "idée"]
    vectors = list(map(build_feature_vector, words))
    expected = [
        [sum(a[key] * b.get(key, 0) for key in a) for b in vectors] for a in vectors
    ]
    assert np.allclose(SubsequenceKernel().matrix(words, words), expected, atol=1e-6)


def test_detects_insults_obfuscated_with_separators_and_inserted_characters(model):
    obfuscated_insults = [
        "IDIOT!",
        "i.d.i.o.t",
        "m o r o n",
        "stuupid",
        "pathxetic",
        "worth1less",
        "mo-ron",
    ]
    assert (
        model.scores([f"you are {word}".encode() for word in obfuscated_insults]) >= 0.5
    ).all()
    unseen_harmless_words = ["idioms", "studios", "pathway", "worthy", "morning"]
    assert (
        model.scores([f"you are {word}".encode() for word in unseen_harmless_words])
        < 0.5
    ).all()


def test_scores_full_text_and_keeps_edge_case_rows(spark, model):
    rng = Random(2)
    long_text = " ".join(_random_sentence(rng) for _ in range(10_000))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "you are"),
        (10, long_text),
        (10, long_text),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (11, long_text + " You stupid moron." * 10)]
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        make_documents_df(spark, clean_rows)
    )
    scores = dict(
        collect_sorted_rows(score_toxicity(docs_df, model), "doc_id", "score")
    )
    assert 0 <= scores[0] == scores[1] < 0.1 and 0.9 < scores[11] <= 1


def test_model_fit_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), frame(spark, LABELS_SCHEMA, []))
    assert model.scores([b"idiot"])[0] < 0.5
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, sample_folder, tmp_path):
    corpus_dir = sample_folder.replace("sf0.001", "sf0.01")
    labels_df = queries.read_corpus_table(spark, corpus_dir, "labels")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")

    held_out_df = queries.toxicity_scores(spark, str(tmp_path)).filter("held_out")
    confusion_matrix = Counter(
        collect_sorted_rows(held_out_df.join(labels_df, "doc_id"), "toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.7 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
