"""Cached tokenization with a byte-level BPE tokenizer from the ``tokenizers`` library.

The library takes about a second per megabyte. To speed this up, texts are split into words at
boundaries where such a tokenizer always splits, and only words missing from the worker's cache are
passed to the library.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from staylake.llm.arrays import sizes_to_offsets, ranges
from staylake.llm.memo import (
    WORD_CACHE_CAPACITY,
    WordCache,
    WordResults,
    get_worker_instance,
)
from staylake.llm.texts import ByteSet

_LETTERS = ByteSet(string.ascii_letters.encode())
# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_LEAD_BYTES = ByteSet(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Covers every kind of split point, to check that a tokenizer is compatible with pre-splitting.
_PROBE_TEXT = "It's  one, of the.\nOthers \n\nin the U.S., e.g. é́ 12 345...\n x  y "
_WORD_SEPARATOR = b" ~"
_PLAIN_WORD = re.compile(rb" [A-Za-z\xC3-\xE0\xE4-\xF4][^~]*")
_WORDS_PER_TEXT = 64


class WordTokenizer:
    """A much faster, cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Special token strings in the input are treated as ordinary text. If pre-splitting changes the
    tokenizer's output for the probe text, texts are encoded whole instead.
    """

    def __init__(self, definition: str, cache_capacity: int = WORD_CACHE_CAPACITY):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_words, cache_capacity)
        self._divider_ids, _ = self._encode_singly([_WORD_SEPARATOR])
        self._may_cut = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._may_cut = (
            self.encode([_PROBE_TEXT.encode()], 0)[0][:-1].tolist() == expected_ids
        )

    def encode(
        self, texts: Sequence[bytes], eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``eos_id`` after each text, and the offsets of the texts."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_split = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            _mark_split_points(data, text_offsets, is_split)
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        token_ids, word_offsets = self._memo.ids(
            self._memo.entries(data, split_points[:-1], split_points[1:])
        )
        offsets = word_offsets[np.searchsorted(split_points, text_offsets)]
        return np.insert(token_ids, offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: list[bytes]) -> WordResults:
        is_plain = np.array([_PLAIN_WORD.fullmatch(word) is not None for word in words])
        order = np.argsort(~is_plain, kind="stable")
        words, num_plain = [words[index] for index in order.tolist()], int(
            is_plain.sum()
        )
        parts = self._encode_jointly(words[:num_plain]), self._encode_singly(
            words[num_plain:]
        )
        token_ids, counts = (np.concatenate(arrays) for arrays in zip(*parts))
        inverse = np.argsort(order)
        return WordResults(
            token_ids[ranges(sizes_to_offsets(counts)[inverse], counts[inverse])],
            counts[inverse],
        )

    def _encode_jointly(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in separator-delimited batches, which cuts encoding time by a third."""
        if self._may_cut and len(self._divider_ids) == 1:
            batch_starts = range(0, len(words), _WORDS_PER_TEXT)
            texts = [
                _WORD_SEPARATOR.join([*words[i : i + _WORDS_PER_TEXT], b""])
                for i in batch_starts
            ]
            token_ids, _ = self._encode_singly(texts)
            separator_indices = np.flatnonzero(token_ids == self._divider_ids[0])
            if len(separator_indices) == len(words):
                return (
                    np.delete(token_ids, separator_indices),
                    np.diff(separator_indices, prepend=-1) - 1,
                )
        return self._encode_singly(words)

    def _encode_singly(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), np.fromiter(
            map(len, id_lists), int
        )


def broadcast_tokenizer_definition(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition (a few megabytes) to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


def get_word_tokenizer(
    definition: str, cache_capacity: int = WORD_CACHE_CAPACITY
) -> WordTokenizer:
    """Return this worker's tokenizer, whose word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_worker_instance(WordTokenizer, definition, cache_capacity)


def _mark_split_points(
    data: bytes, text_offsets: np.ndarray, is_split: np.ndarray
) -> None:
    """Mark splits before a word's leading space, period or comma, and after a single newline."""
    byte_values = np.frombuffer(data, np.uint8)
    is_visible = _VISIBLE_LEAD_BYTES.marks(data)
    is_letter = _LETTERS.marks(data)
    is_split[:-2] = (byte_values[:-1] == ord(" ")) & is_visible[1:]
    is_split[1:-1] |= is_letter[:-1] & (
        (byte_values[1:] == ord(".")) | (byte_values[1:] == ord(","))
    )
    is_split[2:-1] |= (
        is_visible[:-2] & (byte_values[1:-1] == ord("\n")) & is_visible[2:]
    )
    # Clear split points that depended on a byte from an adjacent text.
    is_split[np.maximum(text_offsets - 1, 0)] = False
    is_split[np.minimum(text_offsets + 1, len(data))] = False
