"""Store a corpus as compressed token ids, ordered by ``doc_id``.

An archive is a directory with two tables. Each row of ``segments`` holds consecutive documents:
their ids, their lengths, and their tokens as :mod:`~staylake.llm.range_coder` blocks. ``parts``
holds the starting token offset of each partition. It is written last and marks the archive
complete. Parquet is only a container, used so that Spark's commit protocol handles failed tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.arrays import (
    binary_column,
    list_column,
    sizes_to_offsets,
    batch_slices,
)
from staylake.llm.range_coder import decode_block, encode_block
from staylake.llm.runtime import Batches, broadcast_if_small, map_batches
from staylake.llm.texts import iter_text_slices
from staylake.llm.tokens import broadcast_tokenizer_definition, get_word_tokenizer

_SEGMENT_SCHEMA = (
    "before bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " blocks array<binary>"
)
_IDS_PER_BATCH = 1 << 19


class _TokenizedDocuments(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def write_archive(
    docs: DataFrame,
    archive_dir: str,
    tokenizer_path: str,
    eos_id: int = 0,
    block_ids: int = 2_000_000,
    cache_capacity: int = 1 << 21,
) -> None:
    """Tokenize each row's ``text``, append ``eos_id``, and write a new archive.

    A block holds about ``block_ids`` token ids, and a segment has one block unless a document is
    longer. Each worker caches the token ids of ``cache_capacity`` words, at about 50 bytes each.

    Null or empty text is encoded as just the EOS token. Null ``doc_id`` values sort first. Rows
    with the same ``doc_id`` are all written, ordered by a hash of their text. Other columns are
    ignored, and empty input produces an empty archive.
    """
    spark = docs.sparkSession
    broadcast_definition = broadcast_tokenizer_definition(spark, tokenizer_path)

    def encode_partition(batches: Batches) -> Batches:
        tokenizer = get_word_tokenizer(broadcast_definition.value, cache_capacity)
        tokenized = (
            _TokenizedDocuments(batch["doc_id"], *tokenizer.encode(texts, eos_id))
            for batch, texts in iter_text_slices(batches)
        )
        return _encode_segments(tokenized, block_ids)

    # The salt only serves to spread heavily duplicated rows across partitions.
    docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "text",
        "xxhash64(text) AS tie",
        "spark_partition_id() AS salt",
    )
    sorted_docs = docs.repartitionByRange("doc_id", "tie", "salt").sortWithinPartitions(
        "doc_id", "tie"
    )
    segments = map_batches(
        sorted_docs.select("doc_id", "text"), encode_partition, _SEGMENT_SCHEMA
    )
    writer = segments.withColumn("part", F.spark_partition_id()).write
    writer.options(compression="none", maxRecordsPerFile=32).parquet(
        f"{archive_dir}/segments"
    )

    token_counts = (
        _read_segments(spark, archive_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
    )
    token_counts = token_counts.toArrow().sort_by("part")
    parts = pa.table(
        {
            "part": token_counts["part"],
            "start": sizes_to_offsets(token_counts["total"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(parts).coalesce(1).write.parquet(f"{archive_dir}/parts")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    Token ids are packed as little-endian 32-bit integers. A corrupt block fails the job.
    """
    parts = broadcast_if_small(spark.read.parquet(f"{archive_dir}/parts"))
    segments = _read_segments(spark, archive_dir).join(parts, "part")
    segments = segments.selectExpr(
        "start + before AS start", "doc_ids", "lengths", "blocks"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(segments, _decode_segments, schema)


def _read_segments(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(f"part int, {_SEGMENT_SCHEMA}").parquet(
        f"{archive_dir}/segments"
    )


def _encode_segments(
    tokenized: Iterable[_TokenizedDocuments], block_ids: int
) -> Batches:
    token_offset = 0
    for doc_ids, token_ids, offsets in _rebatch_documents(tokenized, block_ids):
        blocks = list(
            map(
                encode_block,
                np.array_split(token_ids, max(len(token_ids) // block_ids, 1)),
            )
        )
        arrays = {
            "doc_ids": doc_ids,
            "lengths": np.diff(offsets),
            "blocks": pa.array(blocks),
        }
        columns = {
            name: list_column(values, sizes_to_offsets([len(values)]))
            for name, values in arrays.items()
        }
        yield pa.record_batch(
            {"before": [token_offset], "n_tokens": [len(token_ids)], **columns}
        )
        token_offset += len(token_ids)


def _rebatch_documents(
    batches: Iterable[_TokenizedDocuments], min_tokens: int
) -> Iterator[_TokenizedDocuments]:
    """Merge consecutive document batches until they hold at least ``min_tokens`` tokens."""
    doc_ids = []
    token_buffer = bytearray()
    lengths = []
    for batch in batches:
        doc_ids += batch.doc_ids.to_pylist()
        token_buffer += batch.ids.data
        lengths += np.diff(batch.offsets).tolist()
        if len(token_buffer) >= min_tokens * batch.ids.itemsize:
            yield _concat_documents(doc_ids, token_buffer, lengths)
            doc_ids = []
            token_buffer = bytearray()
            lengths = []
    if doc_ids:
        yield _concat_documents(doc_ids, token_buffer, lengths)


def _concat_documents(
    doc_ids: list[int | None], token_ids: bytearray, lengths: list[int]
) -> _TokenizedDocuments:
    token_ids = np.frombuffer(token_ids, np.int32)
    return _TokenizedDocuments(
        pa.array(doc_ids, pa.int64()), token_ids, sizes_to_offsets(lengths)
    )


def _decode_segments(batches: Batches) -> Batches:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            token_ids = np.concatenate(
                [decode_block(block) for block in blocks.as_py()]
            )
            lengths = lengths.values.to_numpy()
            offsets = sizes_to_offsets(lengths)
            for doc_slice in batch_slices(lengths, _IDS_PER_BATCH):
                slice_token_ids = token_ids[
                    offsets[doc_slice.start] : offsets[doc_slice.stop]
                ]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[doc_slice],
                        "start": start.as_py() + offsets[doc_slice],
                        "n_tokens": lengths[doc_slice],
                        "ids": binary_column(
                            slice_token_ids, sizes_to_offsets(lengths[doc_slice])
                        ),
                    }
                )
