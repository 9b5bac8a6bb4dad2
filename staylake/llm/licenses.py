"""License detection using an exact set-similarity join between text blocks and templates.

A *token* is a three-word shingle. A block matches a template if it contains a given fraction of
the template's tokens, so rewrapped, truncated or slightly reworded notices are still detected.
Blocks overlap by the length of the longest template, so every notice fits within a single block.

Tokens are ordered by corpus frequency. Before verification, candidate pairs are pruned with the
prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (WWW 2008). These filters produce no false negatives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import list_column, offsets_to_parent_indices
from staylake.llm.license_templates import PHRASES, TEMPLATES
from staylake.llm.linking import SimilarityThreshold
from staylake.llm.memo import HashIndex
from staylake.llm.runtime import Batches, map_batches, workspace
from staylake.llm.texts import ByteSet, Words, iter_text_slices
from staylake.operators.joins import broadcast_if_few
from staylake.sources.scratch import checkpointed

TextsByLabel = Mapping[str, Sequence[str]]

TOKEN_WORDS = 3

_WORD_CHAR_BYTES = ByteSet(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
)


def scan_licenses(
    docs: DataFrame,
    threshold: float = 0.8,
    templates: TextsByLabel = TEMPLATES,
    phrases: TextsByLabel = PHRASES,
) -> DataFrame:
    """Detect the licenses named or quoted in each row's ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Returns
    ``doc_id`` and ``n_words``; the count (``n_base``), first and last start positions
    (``first_word``, ``last_word``) and labels (``base_labels``) of exact ``phrases`` matches;
    ``labels``, which also includes templates whose containment in a block is at least
    ``threshold``; and ``score``, the highest such containment (1 for a phrase match, 0 if
    nothing matches).

    Null or empty text has no words and no labels. Rows with null or duplicate ids are scanned
    normally. Other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    template_tokens, block_stride = _template_tokens(templates)
    vocabulary = np.unique(template_tokens["token"].to_numpy())
    with workspace(spark, "licenses") as work:
        scanned = work.store(_scan(docs, phrases, vocabulary))
        blocks = _block_tokens(scanned, block_stride)
        frequencies = work.store(
            blocks.groupBy("token").agg(F.count("*").alias("frequency"))
        )
        frequencies = broadcast_if_few(frequencies, len(vocabulary))

        def collect_sorted_tokens(tokens: DataFrame, *group_cols: str) -> DataFrame:
            token_set = F.collect_set(F.struct(F.zeroifnull("frequency"), "token"))
            grouped = tokens.join(frequencies, "token", "left").groupBy(*group_cols)
            return grouped.agg(F.sort_array(token_set)["token"].alias("tokens"))

        template_sets = collect_sorted_tokens(
            spark.createDataFrame(template_tokens), "template", "label"
        )
        prefixes = _template_prefixes(template_sets, SimilarityThreshold(threshold))
        prefixes = broadcast_if_few(prefixes, template_tokens.num_rows)
        matches = _match_by_containment(
            collect_sorted_tokens(blocks, "serial", "block"), prefixes
        ).groupBy("serial")
        matches = matches.agg(
            F.collect_set("label").alias("found"), F.max("share").alias("share")
        )

        phrase_labels = F.col("phrases.label")
        report = scanned.join(matches, "serial", "left").select(
            "doc_id",
            "n_words",
            F.size("phrases").cast("bigint").alias("n_base"),
            F.array_min("phrases.word").alias("first_word"),
            F.array_max("phrases.word").alias("last_word"),
            _format_labels(phrase_labels).alias("base_labels"),
            _format_labels(
                F.concat(phrase_labels, F.coalesce("found", F.array()))
            ).alias("labels"),
            F.when(F.size("phrases") > 0, 1.0)
            .otherwise(F.zeroifnull("share"))
            .alias("score"),
        )
        return checkpointed(report)


def _tokenize_labelled_texts(texts: TextsByLabel) -> tuple[pa.Array, Words]:
    labels = pa.array([label for label in texts for _ in texts[label]], pa.string())
    return labels, Words(
        [text.encode() for label in texts for text in texts[label]], _WORD_CHAR_BYTES
    )


def _template_tokens(templates: TextsByLabel) -> tuple[pa.Table, int]:
    """Return a table with one row per (template, token) and the longest template's word count."""
    labels, words = _tokenize_labelled_texts(templates)
    lengths = np.diff(words.offsets)
    if (lengths < TOKEN_WORDS).any():
        raise ValueError(f"a template needs at least {TOKEN_WORDS} words")
    tokens, offsets = words.shingle_sets(
        words.offsets[:-1], words.offsets[1:], TOKEN_WORDS
    )
    template_ids = offsets_to_parent_indices(offsets)
    table = pa.table(
        {"template": template_ids, "label": labels.take(template_ids), "token": tokens}
    )
    return table, int(lengths.max(initial=TOKEN_WORDS))


def _scan(docs: DataFrame, phrases: TextsByLabel, vocabulary: np.ndarray) -> DataFrame:
    """Locate phrase matches and template tokens in a single pass over the documents."""
    labels, phrase_words = _tokenize_labelled_texts(phrases)
    phrase_hashes = phrase_words.run_hashes(
        phrase_words.offsets[:-1], phrase_words.offsets[1:]
    )
    ngram_sizes = {TOKEN_WORDS, *np.diff(phrase_words.offsets).tolist()} - {0}
    target_hashes = np.union1d(vocabulary, phrase_hashes).view(np.uint64)
    index = HashIndex(16 * len(target_hashes) + 1)
    index.add(target_hashes, np.ones(len(target_hashes), np.int32))

    def scan_batches(batches: Batches) -> Batches:
        for rows, texts in iter_text_slices(batches):
            words = Words(texts, _WORD_CHAR_BYTES)
            starts, hashes = _find_ngram_matches(words, ngram_sizes, index)
            match_idx, phrase_idx = np.nonzero(hashes[:, None] == phrase_hashes)
            is_token = np.isin(hashes, vocabulary)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_words": np.diff(words.offsets),
                    "phrases": _group_by_text(
                        words, starts[match_idx], "label", labels.take(phrase_idx)
                    ),
                    "tokens": _group_by_text(
                        words, starts[is_token], "token", hashes[is_token]
                    ),
                }
            )

    schema = (
        "doc_id bigint, n_words bigint, phrases array<struct<word: bigint, label: string>>,"
        " tokens array<struct<word: bigint, token: bigint>>"
    )
    scanned = map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"), scan_batches, schema
    )
    return scanned.withColumn("serial", F.monotonically_increasing_id())


def _find_ngram_matches(
    words: Words, ngram_sizes: set[int], index: HashIndex
) -> np.ndarray:
    """Return the start positions and hashes of n-grams found in ``index``, sorted by position."""
    matches = []
    for ngram_size in ngram_sizes:
        starts = words.window_starts(ngram_size)
        hashes = words.run_hashes(starts, starts + ngram_size)
        hits = np.flatnonzero(index.find(hashes.view(np.uint64)))
        matches.append(np.stack([starts[hits], hashes[hits]]))
    matches = np.hstack(matches)
    return matches[:, np.argsort(matches[0])]


def _group_by_text(
    words: Words, starts: np.ndarray, field_name: str, values
) -> pa.Array:
    offsets = np.searchsorted(starts, words.offsets)
    positions = starts - words.offsets[offsets_to_parent_indices(offsets)]
    return list_column(
        pa.StructArray.from_arrays([positions, values], ["word", field_name]), offsets
    )


def _block_tokens(scanned: DataFrame, stride: int) -> DataFrame:
    """Explode each token into one row per block containing it. A block spans two strides."""
    last_block = F.floor(F.col("word") / stride)
    blocks = F.explode(
        F.sequence(F.greatest(last_block - 1, F.lit(0)), last_block)
    ).alias("block")
    return scanned.select("serial", F.inline("tokens")).select(
        "serial", blocks, "token"
    )


def _template_prefixes(
    template_sets: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return each template's prefix: its rarest tokens, of which any match has at least one."""
    size = F.size("tokens")
    min_overlap = threshold.share_of(size).cast("int")
    prefix = F.explode(F.slice("tokens", 1, size - min_overlap + 1)).alias("token")
    tokens = F.col("tokens").alias("wanted")
    return template_sets.select(
        "template", "label", tokens, min_overlap.alias("needed"), prefix
    )


def _match_by_containment(block_sets: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``label`` and containment (``share``) of each template a block matches."""
    size = F.size("tokens")
    min_overlap = F.col("needed")
    passes_length_filter = size >= min_overlap
    passes_positional_filter = size - F.col("position") >= min_overlap
    candidates = (
        block_sets.select("*", F.posexplode("tokens").alias("position", "token"))
        .join(prefixes, "token")
        .filter(passes_length_filter & passes_positional_filter)
        .dropDuplicates(["serial", "block", "template"])
    )
    overlap = F.size(F.array_intersect("tokens", "wanted"))
    containment = (overlap / F.size("wanted")).alias("share")
    return candidates.filter(overlap >= min_overlap).select(
        "serial", "label", containment
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
