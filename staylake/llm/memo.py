"""Bounded caching of per-word results, since most words in a corpus occur repeatedly."""

from __future__ import annotations

import ctypes
import gc
import platform
from collections.abc import Callable, Hashable
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from staylake.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets
from staylake.llm.texts import hash_spans

Built = TypeVar("Built")

# A full cache of this many words uses about 50 MB.
WORD_CACHE_CAPACITY = 1 << 20

_worker_cache: dict[tuple, Any] = {}


def get_worker_instance(factory: Callable[..., Built], *args: Hashable) -> Built:
    """Return ``factory(*args)``, cached across tasks. Each worker caches one instance at a time."""
    if (factory, args) not in _worker_cache:
        _worker_cache.clear()
        _release_unused_memory()
        _worker_cache[factory, args] = factory(*args)
    return _worker_cache[factory, args]


def _release_unused_memory() -> None:
    """Release memory that allocators retain from earlier tasks; it counts against the executor."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


class HashIndex:
    """A vectorized linear-probing hash table mapping uint64 keys to positive integers."""

    def __init__(self, capacity: int):
        bits = (2 * capacity - 1).bit_length()
        self._shift = 64 - bits
        self._last_slot = (1 << bits) - 1
        self._keys = np.zeros(1 << bits, np.uint64)
        self._numbers = np.zeros(1 << bits, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        slots = self._home(keys)
        values = self._numbers.take(slots)
        collisions = np.flatnonzero((self._keys.take(slots) != keys) & (values > 0))
        slots = slots[collisions]
        while len(collisions):
            slots = (slots + 1) & self._last_slot
            values[collisions] = slot_values = self._numbers.take(slots)
            keep_probing = (self._keys.take(slots) != keys[collisions]) & (
                slot_values > 0
            )
            collisions = collisions[keep_probing]
            slots = slots[keep_probing]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already present."""
        slots = self._home(keys)
        while len(keys):
            is_free = self._numbers[slots] == 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._numbers[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
            slots = (slots[~inserted] + 1) & self._last_slot

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> self._shift).view(np.int64)


class WordResults(NamedTuple):
    """Results for a batch of words: ids with per-word counts, per-word scores, or both."""

    ids: np.ndarray | None = None
    counts: np.ndarray | None = None
    scores: np.ndarray | None = None


class WordCache:
    """A cache that calls ``compute`` once per distinct word and resets after ``capacity`` words.

    Words are keyed by a 64-bit hash. The indices returned by :meth:`entries` are only valid until
    its next call.
    """

    _IDS_PER_WORD = 8

    def __init__(
        self,
        compute: Callable[[list[bytes]], WordResults],
        capacity: int = WORD_CACHE_CAPACITY,
    ):
        self._compute = compute
        self._usual_capacity = capacity
        self._clear(capacity)

    def entries(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the cache entry index for each span of ``data``, computing any misses."""
        is_full = self._offsets[self._size + 1] > self._capacity * self._IDS_PER_WORD
        if is_full or self._size + len(starts) > self._capacity:
            self._clear(max(self._usual_capacity, len(starts)))
        hashes = hash_spans(data, starts, ends)
        entries = self._index.find(hashes).astype(np.intp)
        misses = np.flatnonzero(entries == 0)
        if len(misses):
            keys, first_idx, inverse_idx = np.unique(hashes[misses], True, True)
            spans = zip(
                starts[misses[first_idx]].tolist(), ends[misses[first_idx]].tolist()
            )
            results = self._compute([data[start:end] for start, end in spans])
            entries[misses] = self._remember(keys, results)[inverse_idx]
        return entries

    def ids(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of the entries and their offsets."""
        starts = self._offsets.take(entries)
        counts = self._offsets[1:].take(entries) - starts
        offsets = sizes_to_offsets(counts)
        indices = np.repeat(starts - offsets[:-1], counts)
        indices += np.arange(offsets[-1])
        return self._ids.take(indices), offsets

    def scores(self, entries: np.ndarray) -> np.ndarray:
        """Return the score of each entry."""
        return self._scores.take(entries)

    def _clear(self, capacity: int) -> None:
        self._capacity, self._size = capacity, 0
        self._index = HashIndex(capacity)
        self._offsets = np.zeros(capacity + 2, np.int32)
        self._scores = np.zeros(capacity + 1)
        self._ids = np.zeros(0, np.int32)

    def _remember(self, keys: np.ndarray, results: WordResults) -> np.ndarray:
        entries = np.arange(len(keys)) + self._size + 1
        if results.scores is not None:
            self._scores[entries] = results.scores
        if results.ids is not None:
            used_size = int(self._offsets[self._size + 1])
            required_size = used_size + len(results.ids)
            if required_size > len(self._ids):
                resized = np.zeros(
                    required_size + self._capacity * self._IDS_PER_WORD, np.int32
                )
                resized[:used_size] = self._ids[:used_size]
                self._ids = resized
            self._ids[used_size:required_size] = results.ids
            self._offsets[entries + 1] = used_size + np.cumsum(results.counts)
        self._index.add(keys, entries)
        self._size += len(keys)
        return entries
