"""Vectorized word tokenization and 64-bit hashing of words and word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    batch_slices,
    ranges,
)

WHITESPACE = b" \t\n\v\f\r"

# Small enough that the arrays built for one slice of text fit in the CPU cache.
_SLICE_BYTES = 1 << 19
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


class ByteSet:
    """A set of byte values."""

    def __init__(self, members: Iterable[int]):
        members = set(members)
        self._table = bytes(value in members for value in range(256))

    def marks(self, data: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes of ``data`` that are in the set."""
        return np.frombuffer(data.translate(self._table), bool)


NOT_WHITESPACE = ByteSet(set(range(256)) - set(WHITESPACE))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield small row slices of each batch, along with their ``text`` values as UTF-8 bytes.

    Nulls are treated as empty. Invalid UTF-8, which Spark doesn't reject, is replaced with U+FFFD.
    """
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
        for row_slice in batch_slices(pc.binary_length(texts).to_numpy(), slice_bytes):
            yield batch[row_slice], _to_valid_utf8(texts[row_slice])


def _to_valid_utf8(texts: pa.Array) -> list[bytes]:
    try:
        texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return [text.decode(errors="replace").encode() for text in texts.to_pylist()]
    return texts.to_pylist()


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte chunks."""
    chunk_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(chunk_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunks = (lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, extra_chunks)
        chunk_offsets = ranges(1, extra_chunks) << 3
        chunks = chunk_view[starts[span_indices] + chunk_offsets]
        chunks &= _PREFIX_BYTE_MASKS.take(
            lengths[span_indices] - chunk_offsets, mode="clip"
        )
        np.add.at(
            hashes,
            span_indices,
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
    return hashes


class Words:
    """A batch of texts split into words (maximal runs of ``word_bytes``), with A to Z lowercased.

    Words are indexed across all texts: text ``i`` has the words from ``offsets[i]`` up to
    ``offsets[i + 1]``. ``starts``, ``ends`` and ``text_starts`` are byte offsets into ``data``,
    where a newline precedes each text.
    """

    def __init__(self, texts: Sequence[bytes], word_bytes: ByteSet = NOT_WHITESPACE):
        self.data = b"\n".join([b"", *texts, b""]).lower()
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        is_word_byte = word_bytes.marks(self.data)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent, signed 64-bit hash of each word range ``[start, end)``."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        ).view(np.int64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the ``width``-word shingles in each word range, and their offsets.

        A range shorter than ``width`` has one shingle, and an empty range has none.
        """
        lengths = ends - starts
        counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        shingle_starts = ranges(starts, counts)
        shingle_ends = np.minimum(shingle_starts + width, np.repeat(ends, counts))
        return self.run_hashes(shingle_starts, shingle_ends), sizes_to_offsets(counts)

    def shingle_sets(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`shingles`, but sort and deduplicate the hashes within each range."""
        hashes, offsets = self.shingles(starts, ends, width)
        bounds = offsets.tolist()
        for start, stop in zip(bounds, bounds[1:]):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return hashes[unique_indices], np.searchsorted(unique_indices, offsets)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums and inverse base powers for a polynomial rolling hash over the word hashes."""
        terms = hash_spans(self.data, self.starts, self.ends)
        terms *= np.cumprod(np.full(len(self), GOLDEN_GAMMA))
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(terms, out=prefix_sums[1:])
        return prefix_sums, np.cumprod(np.full(len(self), _GOLDEN_INVERSE))
