"""Deduplication of long passages across documents, keeping only the first occurrence.

Paragraphs are matched with MinHash LSH. Candidates that collide in a band are verified by exact
Jaccard similarity and clustered into connected components, and each component is kept only in its
first document. A paragraph is compared only with the representatives of its LSH buckets, and a
prefix filter finds any link that this misses.

Paragraph matching misses passages embedded in a longer paragraph or spread over several short
ones. So every sliding window of words also gets a single MinHash, its *anchor*, which adjacent
windows usually share (Schleimer et al., "Winnowing", SIGMOD 2003). Identical windows have the same
anchor, and windows whose anchors collide are compared by a hash of all their words.

The first pass over the texts emits only band keys and anchors. A second pass computes shingles and
window hashes for the paragraphs and anchor runs (consecutive windows with one anchor) that collided.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.arrays import list_column, mix64, sizes_to_offsets, ranges, run_starts
from staylake.llm.linking import SimilarityThreshold, similar_components
from staylake.llm.runtime import Batches, Workspace, map_batches, workspace
from staylake.llm.texts import Words, iter_text_slices
from staylake.operators.joins import broadcast_if_few, skew_join
from staylake.sources.scratch import checkpointed

_CONTENT_KEY = ["is_paragraph", "anchor", "digest"]
_CANDIDATE_SCHEMA = (
    "doc_id bigint, version bigint, first_word bigint, end_word bigint, is_paragraph boolean,"
    " anchor bigint, digest bigint, hashes array<bigint>, bands array<bigint>"
)


@dataclass(frozen=True)
class RepeatRules:
    """Settings for detecting duplicate passages.

    Each line is a paragraph. Paragraphs and verbatim passages shorter than ``min_words`` words are
    ignored. Paragraphs match if their Jaccard similarity is at least ``threshold``. LSH finds a
    pair at the threshold with probability ``recall``, using at most ``max_hashes`` MinHashes.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 32

    def banding(self) -> tuple[int, int]:
        """Return the most selective (band count, hashes per band) that meets the target recall."""
        for band_size in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**band_size
            if 1 - miss_prob ** (self.max_hashes // band_size) >= self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
                ), band_size
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )


def remove_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Adds ``removed_spans`` (word ranges in the original text) and ``n_removed_words``, replacing any
    existing columns with those names. All rows and other columns are kept. Words are split on ASCII
    whitespace, and matching is case-insensitive for A to Z.

    Null, empty and short texts are unchanged, as are rows with a null id. Duplicates within a
    document are kept, and rows that share an id count as one document. A text may end up empty.
    Empty input gives an empty result.
    """
    lengths = F.transform("spans", lambda span: span["end_word"] - span["first_word"])
    total = F.aggregate(
        lengths, F.lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    row = F.col("row").withField("removed_spans", F.col("spans"))
    row = row.withField("n_removed_words", total).alias("row")
    return _remove_spans(_with_spans(docs, rules)).select(row).select("row.*")


def remove_repeats_and_drop_empty(
    docs: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Like :func:`remove_repeats`, but add no columns and drop rows whose text is fully removed."""
    # Filtering on the deduplicated text would make Spark run the UDF again, in a second Python worker.
    span = F.get("spans", 0)
    word_count = F.regexp_count("row.text", F.lit(r"[^\x20\x09-\x0D]+"))
    is_fully_removed = span["first_word"].eqNullSafe(0) & (
        span["end_word"] == word_count
    )
    return _remove_spans(_with_spans(docs, rules).filter(~is_fully_removed)).select(
        "row.*"
    )


def find_repeated_spans(
    docs: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Return the sorted, disjoint word ``spans`` to remove per ``doc_id`` and text ``version``."""
    rules.banding()
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    with workspace(docs.sparkSession, "substring-dedup") as scratch:
        collisions = scratch.store(
            _find_key_collisions(scratch.store(_keys(docs, rules)))
        )
        candidates = scratch.store(
            _find_candidates(skew_join(docs, collisions, ["doc_id"]), rules)
        )
        unique_passages = candidates.groupBy(*_CONTENT_KEY).agg(
            F.min("serial").alias("node"),
            F.min("doc_id").alias("owner"),
            F.first("hashes").alias("hashes"),
            F.first("bands").alias("bands"),
        )
        unique_passages = scratch.store(unique_passages)
        clusters = _canonical_paragraph_docs(
            unique_passages.filter("is_paragraph"), rules, scratch
        )
        seen_windows = scratch.store(
            _find_previously_seen_windows(unique_passages.filter("NOT is_paragraph"))
        )
        matches = unique_passages.join(clusters, "node", "left").join(
            seen_windows, "node", "left"
        )
        matches = matches.select(
            *_CONTENT_KEY,
            F.coalesce("cluster_owner", "owner").alias("owner"),
            "borrowed",
        )

        def build_window_span(offset):
            start = F.col("first_word") + offset
            return F.struct(
                start.alias("first_word"), (start + rules.min_words).alias("end_word")
            )

        full_span = F.array(F.struct("first_word", "end_word"))
        spans = F.when(F.col("doc_id") > F.col("owner"), full_span)
        spans = spans.otherwise(F.transform("borrowed", build_window_span))
        matched_candidates = skew_join(candidates, matches, _CONTENT_KEY)
        return checkpointed(
            _merge_spans(
                matched_candidates.select("doc_id", "version", F.inline(spans))
            )
        )


def _with_spans(docs: DataFrame, rules: RepeatRules) -> DataFrame:
    """Pack each input row into a ``row`` struct and left join its duplicate ``spans``."""
    packed = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("version")
    )
    return packed.join(find_repeated_spans(docs, rules), ["doc_id", "version"], "left")


def _remove_spans(df: DataFrame) -> DataFrame:
    affected_text = F.when(F.isnotnull("spans"), F.col("row.text"))
    text = F.coalesce(
        F.arrow_udf(_remove_spans_from_texts, "string")(affected_text, "spans"),
        "row.text",
    )
    row = F.col("row").withField("text", text).alias("row")
    return df.select(row, F.coalesce("spans", F.array()).alias("spans"))


def _keys(docs: DataFrame, rules: RepeatRules) -> DataFrame:
    """Compute the paragraph band keys and window anchors of each document."""

    def compute_keys(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches):
            words = Words(texts)
            starts, ends = _paragraph_bounds(words, rules)
            bands = _band_keys(
                *words.shingles(starts, ends, rules.shingle_words), rules
            )
            anchor_run_starts, _, anchors = _find_anchor_runs(words, rules)
            positions = np.concatenate(
                [np.repeat(starts, bands.shape[1]), anchor_run_starts]
            )
            order = np.argsort(positions, kind="stable")
            keys = np.concatenate([bands.ravel(), anchors])[order]
            offsets = np.searchsorted(positions[order], words.offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "keys": list_column(keys, offsets)}
            )

    return map_batches(docs, compute_keys, "doc_id bigint, keys array<bigint>")


def _find_key_collisions(doc_keys: DataFrame) -> DataFrame:
    """Return the ``keys`` that each document shares with at least one other document."""
    doc_keys = doc_keys.select("doc_id", F.explode("keys").alias("key"))
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    shared_keys = (
        doc_keys.groupBy("key").agg(is_shared).filter("is_shared").select("key")
    )
    collisions = skew_join(doc_keys, shared_keys, ["key"], "left_semi").repartition(
        "doc_id"
    )
    return collisions.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _find_candidates(docs: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return paragraphs and anchor runs whose keys collide, with their shingle or window hashes."""

    def extract_candidates(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches):
            words = Words(texts)
            colliding_keys = batch["keys"].flatten().to_numpy()

            starts, ends = _paragraph_bounds(words, rules)
            bands = _band_keys(
                *words.shingles(starts, ends, rules.shingle_words), rules
            )
            collides = np.isin(bands, colliding_keys).any(axis=1)
            shingles, offsets = words.shingle_sets(
                starts[collides], ends[collides], rules.shingle_words
            )
            fields = (
                True,
                shingles[offsets[:-1]],
                list_column(shingles, offsets),
                bands[collides],
            )
            yield _build_candidate_batch(
                batch, words, starts[collides], ends[collides], *fields
            )

            starts, counts, anchors = _find_anchor_runs(words, rules)
            collides = np.isin(anchors, colliding_keys)
            starts = starts[collides]
            counts = counts[collides]
            window_starts = ranges(starts, counts)
            window_hashes = words.run_hashes(
                window_starts, window_starts + rules.min_words
            )
            empty_bands = np.zeros((len(starts), 0), np.int64)
            fields = (
                False,
                anchors[collides],
                list_column(window_hashes, sizes_to_offsets(counts)),
                empty_bands,
            )
            ends = starts + counts - 1 + rules.min_words
            yield _build_candidate_batch(batch, words, starts, ends, *fields)

    docs = docs.withColumn("version", F.xxhash64("text"))
    candidates = map_batches(docs, extract_candidates, _CANDIDATE_SCHEMA)
    return candidates.withColumn("serial", F.monotonically_increasing_id())


def _build_candidate_batch(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    is_paragraph: bool,
    anchors: np.ndarray,
    hashes: pa.Array,
    bands: np.ndarray,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "version": batch["version"].take(row_indices),
            "first_word": starts - words.offsets[row_indices],
            "end_word": ends - words.offsets[row_indices],
            "is_paragraph": np.full(len(row_indices), is_paragraph),
            "anchor": anchors,
            "digest": words.run_hashes(starts, ends),
            "hashes": hashes,
            "bands": list_column(
                bands.ravel(), np.arange(len(row_indices) + 1) * bands.shape[1]
            ),
        }
    )


def _paragraph_bounds(
    words: Words, rules: RepeatRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of each line with at least ``min_words`` words."""
    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    bounds = np.searchsorted(words.starts, newlines)
    is_long = np.diff(bounds) >= rules.min_words
    return bounds[:-1][is_long], bounds[1:][is_long]


def _band_keys(
    shingles: np.ndarray, offsets: np.ndarray, rules: RepeatRules
) -> np.ndarray:
    """Hash the MinHashes of each LSH band into a key, returning one row per paragraph."""
    num_bands, band_size = rules.banding()
    multipliers = (
        mix64(np.arange(1, num_bands * band_size + 1, dtype=np.uint64)).reshape(
            num_bands, band_size
        )
        | 1
    )
    keys = np.zeros((num_bands, len(offsets) - 1), np.uint64)
    for key, band_multipliers in zip(keys, multipliers):
        for multiplier in band_multipliers:
            min_hashes = np.minimum.reduceat(
                shingles.view(np.uint64) * multiplier, offsets[:-1]
            )
            key[:] = mix64(key ^ min_hashes)
    return keys.T.view(np.int64)


def _find_anchor_runs(
    words: Words, rules: RepeatRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word, window count and anchor of each run of windows sharing an anchor."""
    width = max(rules.min_words // 3, 1)
    starts = np.arange(max(len(words) - width + 1, 0))
    min_hashes = words.run_hashes(starts, starts + width)
    covered = 1
    while step := min(covered, rules.min_words - width + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    window_starts = words.window_starts(rules.min_words)
    anchors = min_hashes[window_starts]
    runs = run_starts(anchors, window_starts - np.arange(len(window_starts)))
    return window_starts[runs], np.diff(runs, append=len(window_starts)), anchors[runs]


def _canonical_paragraph_docs(
    paragraphs: DataFrame, rules: RepeatRules, scratch: Workspace
) -> DataFrame:
    """Map each paragraph ``node`` with a near-duplicate to the smallest doc id in its component."""
    shingle_sets = paragraphs.selectExpr(
        "node", "hashes AS shingles", "size(hashes) AS size"
    )
    buckets = paragraphs.select("node", F.explode("bands").alias("bucket"))
    components = similar_components(
        shingle_sets, SimilarityThreshold(rules.threshold), scratch, buckets
    )
    num_nodes = components.count()
    node_docs = paragraphs.select("node", "owner").join(
        broadcast_if_few(components, num_nodes), "node"
    )
    canonical_docs = node_docs.groupBy("component").agg(
        F.min("owner").alias("cluster_owner")
    )
    clusters = skew_join(
        components, broadcast_if_few(canonical_docs, num_nodes), ["component"]
    )
    return broadcast_if_few(clusters.select("node", "cluster_owner"), num_nodes)


def _find_previously_seen_windows(anchor_runs: DataFrame) -> DataFrame:
    """Return the offsets of each run's windows that occur in an earlier document than the run."""
    windows = anchor_runs.selectExpr(
        "node", "owner", "anchor", "posexplode(hashes) AS (at, hash)"
    )
    first_seen = windows.groupBy("anchor", "hash").agg(
        F.min("owner").alias("first_owner"), F.max("owner").alias("last_owner")
    )
    first_seen = first_seen.filter("first_owner < last_owner").drop("last_owner")
    is_duplicate = F.col("owner") > F.col("first_owner")
    duplicates = skew_join(
        windows, first_seen, ["anchor", "hash"], "left_semi", is_duplicate
    )
    return (
        duplicates.repartition("node")
        .groupBy("node")
        .agg(F.collect_list("at").alias("borrowed"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one row per text."""
    key_cols = ["doc_id", "version"]
    window = Window.partitionBy(*key_cols).orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.coalesce(prev_max_end < F.col("first_word"), F.lit(True)), F.col("first_word")
    )
    return (
        spans.withColumn("opens", group_start)
        .withColumn("opens", F.max("opens").over(window))
        .groupBy(*key_cols, F.col("opens").alias("first_word"))
        .agg(F.max("end_word").alias("end_word"))
        .groupBy(*key_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias(
                "spans"
            )
        )
    )


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist())
    return pa.array(
        (text_spans and _cut(text, text_spans) for text, text_spans in pairs),
        pa.string(),
    )


def _cut(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove the spans. Interior spans keep the whitespace on one side, preferring a newline."""
    words = Words([text])
    starts = words.starts - words.text_starts[0]
    ends = words.ends - words.text_starts[0]
    parts, position = [], 0
    for first, end in (span.values() for span in spans):
        prev_end = ends[first - 1] if first else 0
        next_start = starts[end] if end < len(words) else len(text)
        parts.append(text[position:prev_end])
        if first and end < len(words):
            leading = text[prev_end : starts[first]]
            parts.append(
                leading if b"\n" in leading else text[ends[end - 1] : next_start]
            )
        position = next_start
    return b"".join([*parts, text[position:]])
