"""Tests for the cuckoo filter, its sharded index, and exact deduplication."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from staylake import crosscheck
from staylake.llm import queries
from staylake.llm.cuckoo import DigestIndex, Shard
from staylake.llm.exact_dedup import (
    content_digests,
    drop_exact_duplicates,
    drop_indexed,
    exact_duplicates,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import documents, make_documents_df

LONG_TEXT = "word " * 200_000
ROWS = [
    (1, "a b"),
    (2, "ab"),
    (3, "a\t\x0bb"),
    (4, "a\r\nb"),
    (None, "a  b"),
    (5, "a b"),
    (6, "AB"),
    (7, None),
    (8, ""),
    (9, "again"),
    (9, "again"),
    (10, LONG_TEXT),
    (11, LONG_TEXT + " "),
    (12, LONG_TEXT + "."),
]


def _sha256_digests(numbers: range) -> list[bytes]:
    return [sha256(str(number).encode()).digest() for number in numbers]


def test_shard_resizes_on_overflow_without_losing_digests():
    shard = Shard()
    digests = _sha256_digests(range(20_000))
    initial_size = shard.filter.table.size
    for start in range(0, len(digests), 1000):
        shard.insert(digests[start : start + 1000])
    assert initial_size < len(digests) < shard.filter.table.size < 2.2 * len(digests)
    assert shard.filter.contains(digests).all()
    assert shard.filter.contains(_sha256_digests(range(20_000, 60_000))).mean() < 0.001


def test_delete_removes_only_target_digest_on_fingerprint_collision():
    digest, colliding_digest, absent_digest = (
        bytes(31) + bytes([last_byte]) for last_byte in range(3)
    )
    shard = Shard()
    assert shard.insert([digest]) == set()
    assert shard.insert([colliding_digest, digest]) == {digest, colliding_digest}
    shard.delete([digest, digest, absent_digest])
    assert (
        shard.keys == {colliding_digest}
        and shard.filter.contains([colliding_digest]).all()
    )
    shard.delete([colliding_digest])
    assert not shard.filter.table.any()


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    result = exact_duplicates(make_documents_df(spark, ROWS))
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        *((doc_id, 3, 5, doc_id == 3) for doc_id in (None, 1, 2, 3, 4)),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (9, 9, 2, False),
        (9, 9, 2, True),
        (10, 11, 2, False),
        (11, 11, 2, True),
        (12, 12, 1, True),
    ]
    assert collect_sorted_rows(result.filter("doc_id = 1"), "text_sha256") == [
        (sha256(b"ab").hexdigest(),)
    ]


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        docs_df.filter("doc_id IN (3, 5, 6, 7, 9, 11, 12)").distinct()
    )


def test_hash_collisions_are_resolved_by_comparing_content(spark, monkeypatch):
    constant_digest = F.lit(bytes(32)).alias("digest")
    monkeypatch.setattr(
        "staylake.llm.exact_dedup._digest", lambda content: constant_digest
    )
    result = exact_duplicates(documents(spark, ["a", "b", "a"]))
    assert collect_sorted_rows(result, "doc_id", "keep_id") == [(0, 0), (1, 1), (2, 0)]


def test_saved_index_filters_incoming_duplicates_until_digest_is_deleted(
    spark, tmp_path
):
    corpus_df = documents(spark, ["one", "two"])
    incoming_df = documents(spark, ["o n e", "two", "six"])
    index, hits_df = DigestIndex.empty(spark, 2).insert(content_digests(corpus_df))
    assert hits_df.isEmpty()
    index.save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    assert collect_sorted_rows(drop_indexed(incoming_df, index, corpus_df), "text") == [
        ("six",)
    ]
    index = index.delete(content_digests(incoming_df.filter("doc_id > 0")))
    assert collect_sorted_rows(drop_indexed(incoming_df, index, corpus_df), "text") == [
        ("six",),
        ("two",),
    ]


def test_index_reshards_when_over_capacity_without_losing_digests(spark, monkeypatch):
    monkeypatch.setattr("staylake.llm.cuckoo.DIGESTS_PER_SHARD", 50)
    first_batch_df, second_batch_df = (
        content_digests(documents(spark, map(str, numbers)))
        for numbers in (range(1000), range(900, 3000))
    )
    initial_index, _ = DigestIndex.empty(spark, 1000).insert(first_batch_df)
    resharded_index, hits_df = initial_index.insert(second_batch_df)
    shard_sizes = [
        size for (size,) in collect_sorted_rows(resharded_index.shards, "live")
    ]
    assert resharded_index.shard_count > initial_index.shard_count
    assert sum(shard_sizes) == 3000 and max(shard_sizes) <= 50
    assert collect_sorted_rows(hits_df) == sorted(
        (digest,) for digest in _sha256_digests(range(900, 1000))
    )
    assert resharded_index.probe(first_batch_df.union(second_batch_df)).count() == 3000


def test_empty_input_returns_no_duplicates(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_folder):
    result = queries.exact_duplicates(spark, sample_folder)
    assert_matches_sql(result, crosscheck.statement("exact_duplicates"), sample_folder)
