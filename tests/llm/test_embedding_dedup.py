"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from staylake.llm import embedding_dedup, queries
from staylake.llm.embedding_dedup import CellSettings, embedding_duplicates
from tests.builders import frame
from tests.compare import collect_sorted_rows
from tests.llm.corpus import label_connected_components

SCHEMA = "vec_id bigint, embedding array<double>, vector string, node string"


def _make_clustered_vectors(cluster_specs: list[tuple[int, float]]) -> np.ndarray:
    """Generate a random cluster for each (size, approximate pairwise cosine similarity) pair."""
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(size=64) + math.sqrt(1 / cosine - 1) * rng.normal(size=(size, 64))
        for size, cosine in cluster_specs
    ]
    return rng.permutation(np.vstack(clusters))


def _brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_dense_cluster_link_counts_are_exact_across_blocks_cells_and_cores(spark):
    vectors = _make_clustered_vectors(
        [(300, 0.995), (150, 0.975), (60, 0.95), *[(1, 1)] * 400]
    )
    adjacency = _brute_force_adjacency(vectors)
    components = label_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    embeddings_df = frame(spark, SCHEMA, enumerate(vectors.tolist()))
    assert collect_sorted_rows(
        embedding_duplicates(embeddings_df, settings=CellSettings(block_rows=40))
    ) == [
        (vec_id, adjacency[vec_id].sum(), component, vec_id == component)
        for vec_id, component in enumerate(components)
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    vectors = _make_clustered_vectors([(2, 0.95)] * 2000)
    result = embedding_duplicates(frame(spark, SCHEMA, enumerate(vectors.tolist())))
    actual_counts = np.array(collect_sorted_rows(result, "vec_id", "n_links"))[:, 1]
    expected_counts = _brute_force_adjacency(vectors).sum(axis=1)
    assert (actual_counts <= expected_counts).all()
    assert actual_counts.sum() >= 0.99 * expected_counts.sum() > 1000


def test_splits_oversized_cells_and_preserves_recall(spark, monkeypatch):
    max_cell_sizes = []
    original_cell_layout = embedding_dedup._cell_layout

    def record_max_cell_size(assigned_df, block_rows):
        cell_sizes_df = assigned_df.select(F.explode("cells")).groupBy("col").count()
        max_cell_sizes.append(cell_sizes_df.agg(F.max("count")).first()[0])
        return original_cell_layout(assigned_df, block_rows)

    monkeypatch.setattr(embedding_dedup, "_cell_layout", record_max_cell_size)
    monkeypatch.setattr("staylake.operators.joins.MAX_BROADCAST_ROWS", 0)
    vectors = _make_clustered_vectors([(100, 0.995), *[(2, 0.95)] * 2000])
    settings = CellSettings(max_cells=8, block_rows=256, crowded_rows=1000)
    embeddings_df = frame(spark, SCHEMA, enumerate(vectors.tolist()))
    result = embedding_duplicates(embeddings_df, settings=settings)
    actual_counts = np.array(collect_sorted_rows(result, "vec_id", "n_links"))[:, 1]
    expected_counts = _brute_force_adjacency(vectors).sum(axis=1)
    assert max_cell_sizes[0] <= settings.crowded_rows
    assert (actual_counts <= expected_counts).all() and (
        actual_counts[expected_counts > 1] == 99
    ).all()
    assert actual_counts[expected_counts == 1].mean() >= 0.99


def test_invalid_vectors_never_match_and_similarity_is_scale_invariant(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    similar_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
    ]
    dissimilar_rows = [(30, [-1.0, -1.0]), (31, [1.0, 1.0, 0.0]), (32, [1.0])]
    result = embedding_duplicates(
        frame(
            spark,
            SCHEMA,
            [*enumerate(invalid_vectors), *similar_rows, *dissimilar_rows],
        )
    )
    assert collect_sorted_rows(result.filter("n_links > 0")) == [
        (vec_id, 3, 20, vec_id == 20) for vec_id in (None, 20, 20, 21)
    ]
    assert collect_sorted_rows(result.filter("n_links = 0")) == [
        (vec_id, 0, vec_id, True) for vec_id in [*range(12), 30, 31, 32]
    ]


def test_empty_input_returns_no_duplicates(spark):
    assert embedding_duplicates(frame(spark, SCHEMA, [])).isEmpty()


def test_query_link_counts_match_brute_force(spark, sample_folder):
    embeddings_df = queries.read_corpus_table(spark, sample_folder, "embeddings")
    ids, vectors = zip(*collect_sorted_rows(embeddings_df, "vec_id", "embedding"))
    result = queries.embedding_duplicates(spark, sample_folder)
    expected = zip(ids, _brute_force_adjacency(np.array(vectors)).sum(axis=1))
    assert collect_sorted_rows(result, "vec_id", "n_links") == list(expected)
