"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", JACM 2006) counts
open sequences by remaining capacity (gap) and assigns each chunk to minimize the sum of squared
counts. This keeps a range of gap sizes available, so later chunks tend to fit exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import binary_column, sizes_to_offsets, ranges
from staylake.llm.runtime import Batches, map_batches, workspace
from staylake.llm.texts import iter_text_slices
from staylake.llm.tokens import broadcast_tokenizer_definition, get_word_tokenizer
from staylake.sources.scratch import checkpointed

# Shards are packed independently, and each wastes about one sequence.
PIECES_PER_SHARD = 20_000

_UNAVAILABLE = 1 << 40


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian 32-bit). Null or empty text yields only the EOS
    token. Rows with null or duplicate ids are processed normally, and other columns are ignored.
    """
    definition = broadcast_tokenizer_definition(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Batches) -> Batches:
        for rows, texts in iter_text_slices(batches):
            ids, offsets = get_word_tokenizer(definition.value).encode(texts, eos_id)
            token_counts = np.diff(offsets)
            n_chunks = -(-token_counts // capacity)
            row_idx = np.repeat(np.arange(len(texts)), n_chunks)
            chunk_idx = ranges(0, n_chunks)
            lengths = np.minimum(token_counts[row_idx] - chunk_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": binary_column(ids.astype("<u4"), sizes_to_offsets(lengths)),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"), chunk_batches, schema
    )


def pack(
    chunks: DataFrame, capacity: int = 2048, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on ``length``.

    Sequences are filled contiguously from offset 0. Only lengths are sent to the packing tasks. All
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows are packed separately. Rows whose length is null or outside 1 to ``capacity`` get
    nulls. Empty input produces an empty result.
    """
    with workspace(chunks.sparkSession, "packing") as work:
        indexed = chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
        )
        indexed = work.store(indexed)
        n_shards = max(1, math.ceil(indexed.count() / pieces_per_shard))

        def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("length", "descending"), ("serial", "ascending")])
            bins, offsets = pack_sum_of_squares(shard["length"].to_pylist(), capacity)
            seq_ids = bins * n_shards + key[0].as_py()
            return pa.table(
                {"serial": shard["serial"], "sequence_id": seq_ids, "offset": offsets}
            )

        assignments = (
            indexed.select(
                "serial",
                "row.length",
                F.pmod(F.hash("serial"), n_shards).alias("shard"),
            )
            .filter(F.col("length").between(1, capacity))
            .groupBy("shard")
            .applyInArrow(
                pack_shard, "serial bigint, sequence_id bigint, offset bigint"
            )
        )
        packed = indexed.join(assignments, "serial", "left")
        return checkpointed(packed.select("row.*", "sequence_id", "offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate(chunks["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["length"].alias("lengths"),
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin index and offset.

    Ties go to the fullest bin. Once the bin count reaches the lower bound for the total length, a
    new bin is opened only if an item fits nowhere else, since reserving gaps no longer helps.
    """
    min_bins = math.ceil(sum(lengths) / capacity)
    n_bins = 0
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares when a gap size gains or loses a bin. Full bins are excluded.
    add_cost = np.ones(capacity, np.int64)
    add_cost[0] = 0
    remove_cost = np.full(capacity, _UNAVAILABLE)

    def update_costs(gap: int) -> None:
        count = len(bins_by_gap[gap])
        add_cost[gap] = 2 * count + 1
        remove_cost[gap] = 1 - 2 * count if count else _UNAVAILABLE

    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for index, length in enumerate(lengths):
        gap = capacity
        if length < capacity:
            costs = remove_cost[length:] + add_cost[: capacity - length]
            best = int(costs.argmin())
            prefer_existing_bin = (
                n_bins >= min_bins or costs[best] <= add_cost[capacity - length]
            )
            if prefer_existing_bin and bins_by_gap[best + length]:
                gap = best + length
        if gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = bins_by_gap[gap].pop()
            update_costs(gap)
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            update_costs(gap - length)
        bins[index], offsets[index] = bin_id, capacity - gap
    return bins, offsets
