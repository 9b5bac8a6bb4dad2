"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A prefilter prunes documents with too many unshared shingles to match any other. The remaining
distinct shingle sets go through the grouped prefix join in :mod:`~staylake.llm.linking`.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import list_column, mix64, offsets_to_parent_indices
from staylake.llm.linking import SimilarityThreshold, similar_components
from staylake.llm.runtime import Batches, broadcast_if_small, map_batches, workspace
from staylake.llm.texts import Words, iter_text_slices
from staylake.operators.joins import skew_join
from staylake.sources.scratch import checkpointed

# The prefilter's shingle sampling rate, as a multiple of the prefix fraction (1 - threshold).
_SCREEN_MARGIN = 1.5


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest linked id) per row.

    Texts are tokenized on ASCII whitespace, and A to Z are lowercased. A text's shingle set is its
    distinct n-grams of ``shingle_words`` words, or its whole word sequence if that is shorter. Two
    texts are linked if their Jaccard similarity is at least ``threshold``, and links are followed
    transitively.

    Null, empty and blank texts are never linked. Rows with a duplicate id are each evaluated on
    their own text. A row with a null id can connect other rows but never labels a component. Other
    columns are ignored, and empty input returns an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    min_similarity = SimilarityThreshold(threshold)
    with workspace(docs.sparkSession, "jaccard-join") as ws:
        isolated = ws.store(_find_isolated_docs(docs, shingle_words, threshold))
        candidate_ids = (
            docs.select("doc_id").distinct().join(isolated, "doc_id", "left_anti")
        )
        candidate_ids = broadcast_if_small(ws.store(candidate_ids))
        candidates = docs.join(
            candidate_ids,
            docs["doc_id"].eqNullSafe(candidate_ids["doc_id"]),
            "left_semi",
        )
        rows = ws.store(_shingle_sets(candidates, shingle_words))
        distinct_sets = rows.groupBy("digest", "size").agg(
            F.min("serial").alias("node"),
            F.min("doc_id").alias("first_id"),
            F.first("shingles").alias("shingles"),
        )
        distinct_sets = ws.store(distinct_sets)
        components = broadcast_if_small(
            similar_components(distinct_sets, min_similarity, ws)
        )

        nodes = distinct_sets.select("digest", "node", "first_id").join(
            components, "node", "left"
        )
        nodes = nodes.withColumn("component", F.coalesce("component", "node"))
        labels = nodes.groupBy("component").agg(F.min("first_id").alias("name"))
        digest_labels = skew_join(nodes, labels, ["component"]).select("digest", "name")
        result = skew_join(rows, digest_labels, ["digest"]).selectExpr(
            "doc_id", "size AS n_shingles", "if(size = 0, doc_id, name) AS component_id"
        )
        return checkpointed(result.union(isolated.select("doc_id", "size", "doc_id")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all input columns.

    Rows with a null id are kept. Rows that share an id are dropped only if all of them are linked
    to a smaller id.
    """
    components = jaccard_components(docs, shingle_words, threshold)
    is_duplicate = F.bool_and(F.col("doc_id") != F.col("component_id")).alias("is_copy")
    duplicates = components.groupBy("doc_id").agg(is_duplicate).filter("is_copy")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _find_isolated_docs(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``doc_id`` and ``size`` for documents whose prefix provably has no shared shingle.

    This holds for most documents. Counting shingles in part of the hash range is enough to prove
    it, since a shingle that is unique there is unique in the corpus. Documents with too few unique
    shingles in that sample continue to the join, so no link is missed.
    """
    hash_cutoff = np.uint64(min(_SCREEN_MARGIN * (1 - threshold), 1) * 2**32)

    def sample_shingles(batches: Batches) -> Batches:
        for rows, texts in iter_text_slices(batches):
            shingles, offsets = _shingle_texts(texts, shingle_words)
            sampled = np.flatnonzero(shingles.view(np.uint64) >> 32 < hash_cutoff)
            # A sentinel shingle hashed from the id carries the size. Duplicate ids share it too.
            sentinels = mix64(
                rows["doc_id"].fill_null(0).to_numpy().view(np.uint64)
            ).view(np.int64)
            row_idx = np.concatenate(
                [offsets_to_parent_indices(offsets)[sampled], np.arange(len(texts))]
            )
            yield pa.record_batch(
                {
                    "shingle": np.concatenate([shingles[sampled], sentinels]),
                    "doc_id": rows["doc_id"].take(row_idx),
                    "size": np.concatenate([np.zeros_like(sampled), np.diff(offsets)]),
                }
            )

    unshared = (
        map_batches(docs, sample_shingles, "shingle bigint, doc_id bigint, size bigint")
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.max("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
        )
        .filter("n = 1 AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"), (F.count("*") - 1).alias("own"))
    )
    size = F.col("size")
    return unshared.filter(
        (size > 0)
        & (size - F.col("own") < SimilarityThreshold(threshold).share_of(size))
    )


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's shingle set, the set's ``size`` and ``digest``, and a unique ``serial``."""

    def build_sets(batches: Batches) -> Batches:
        for rows, texts in iter_text_slices(batches):
            shingles, offsets = _shingle_texts(texts, shingle_words)
            doc_shingles = np.split(shingles, offsets[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "digest": [
                        blake2b(hashes, digest_size=16).digest()
                        for hashes in doc_shingles
                    ],
                    "size": np.diff(offsets),
                    "shingles": list_column(shingles, offsets),
                }
            )

    schema = "doc_id bigint, digest binary, size bigint, shingles array<bigint>"
    sets = map_batches(docs, build_sets, schema)
    return sets.withColumn("serial", F.monotonically_increasing_id())


def _shingle_texts(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return words.shingle_sets(words.offsets[:-1], words.offsets[1:], shingle_words)
