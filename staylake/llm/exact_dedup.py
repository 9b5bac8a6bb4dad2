"""Exact deduplication using a cuckoo filter index.

A document's *content* is its text with all ASCII whitespace removed; null is treated as empty.
Content digests are inserted into a :class:`~staylake.llm.cuckoo.DigestIndex`. A digest that never
hits the filter is unique. Rows with a filter hit are grouped by digest and compared on their full
content, which eliminates false positives.

Input DataFrames require ``doc_id`` and ``text``; other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.cuckoo import DigestIndex
from staylake.llm.runtime import Workspace, broadcast_if_small, workspace
from staylake.operators.joins import skew_join
from staylake.sources.scratch import checkpointed


def content_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and content ``digest``, for index inserts or deletes."""
    return docs.select("doc_id", _digest(_normalize_content(docs["text"])))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Among rows with equal content, the longest text in code points is kept, breaking ties by
    smallest id, nulls last. Null, empty and blank texts form one group. Identical rows each count
    toward the group size, and at most one is kept. Empty input returns an empty result.
    """
    with workspace(docs.sparkSession, "exact-dedup") as ws:
        keys, flagged, groups = _find_duplicate_groups(
            docs.select("doc_id", "text"), ws
        )
        unique = keys.join(flagged, "locator", "left_anti").selectExpr(
            "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
        )
        rows = unique.union(
            groups.select("row.doc_id", "keep_id", "group_size", "kept", "digest")
        )
        return checkpointed(
            rows.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, with all input columns."""
    with workspace(docs.sparkSession, "exact-dedup") as ws:
        _, flagged, groups = _find_duplicate_groups(docs, ws)
        unique = docs.join(
            flagged, _row_locator(docs) == flagged["locator"], "left_anti"
        )
        return unique.union(checkpointed(groups.filter("kept").select("row.*")))


def drop_indexed(
    docs: DataFrame, index: DigestIndex, indexed_docs: DataFrame
) -> DataFrame:
    """Drop the rows of an incoming batch whose content is already in ``index``.

    Filter hits are verified against ``indexed_docs``, the documents the index was built from.
    """
    hits = broadcast_if_small(checkpointed(index.probe(content_digests(docs))))
    indexed = _normalize_content(indexed_docs["text"])
    existing = indexed_docs.select(_digest(indexed), indexed).join(
        hits, "digest", "left_semi"
    )
    existing = existing.distinct()
    content = _normalize_content(docs["text"])
    return docs.join(existing, content == existing["content"], "left_anti")


def _find_duplicate_groups(
    docs: DataFrame, ws: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all row keys, the locators of filter hits, and those rows with their group."""
    keys = ws.store(
        docs.select(
            "doc_id", _row_locator(docs), _digest(_normalize_content(docs["text"]))
        )
    )
    _, hits = DigestIndex.empty(docs.sparkSession, keys.count()).insert(keys)
    flagged = (
        skew_join(keys, hits, ["digest"], "left_semi").select("locator").distinct()
    )
    flagged = broadcast_if_small(checkpointed(flagged))

    candidates = docs.join(
        flagged, _row_locator(docs) == flagged["locator"], "left_semi"
    )
    rank = F.struct(
        (-F.length(F.coalesce("text", F.lit("")))).alias("shortness"),
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.monotonically_increasing_id().alias("serial"),
    ).alias("rank")
    row = F.struct("*").alias("row")
    content = _normalize_content(F.col("text"))
    candidates = ws.store(candidates.select(row, rank, content, _digest(content)))
    group_stats = candidates.groupBy("digest", "content").agg(
        F.min("rank").alias("best"), F.count("*").alias("group_size")
    )
    groups = skew_join(candidates, group_stats, ["digest", "content"]).withColumns(
        {
            "keep_id": F.col("best.doc_id"),
            "kept": F.col("best.serial") == F.col("rank.serial"),
        }
    )
    return keys, flagged, groups


def _normalize_content(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]", "").alias(
        "content"
    )


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256)).alias("digest")


def _row_locator(docs: DataFrame) -> Column:
    """Return a cheap row join key that duplicate texts don't skew. Collisions are harmless."""
    return F.xxhash64(docs["doc_id"], docs["text"]).alias("locator")
