"""A sharded index of SHA-256 digests. Each shard stores a cuckoo filter and its full keys.

The filter follows Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (CoNEXT 2014). It uses
two to four bytes per digest, with no false negatives and a false positive rate of about 1 in 8,000.

On overflow, a filter is rebuilt at twice the size from its shard's keys. An index that exceeds its
capacity is resharded, so that each shard still fits in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.arrays import mix64
from staylake.llm.runtime import Batches, map_batches
from staylake.sources.filesystem import FileSystem
from staylake.sources.literals import empty_frame
from staylake.sources.scratch import checkpointed

DIGEST_BYTES = 32
DIGESTS_PER_SHARD = 250_000

_SLOTS_PER_BUCKET = 4
_FIRST_BUCKETS = 64
_MAX_KICKS = 250
_INSERT_BATCH_SIZE = 1024
_BATCHES_PER_CHUNK = 32
_SHARD_SCHEMA = "shard bigint, live bigint, slots binary, keys binary"


class CuckooFilter:
    """A cuckoo filter of 16-bit fingerprints, each with two candidate buckets. Works on batches."""

    def __init__(self, slots: bytes):
        self.table = np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def empty(cls, num_buckets: int = _FIRST_BUCKETS) -> CuckooFilter:
        """Create an empty filter. ``num_buckets`` must be a power of two."""
        return cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))

    def contains(self, digests: Collection[bytes]) -> np.ndarray:
        """Return a mask that is True if a digest may be present, False if definitely absent."""
        buckets, fps = self._locate(digests)
        candidates = np.hstack(
            [self.table[buckets], self.table[self._other(buckets, fps)]]
        )
        return (candidates == fps[:, None]).any(axis=1)

    def insert(self, digests: Collection[bytes]) -> bool:
        """Insert digests. Return False on overflow, which loses entries and requires a rebuild."""
        buckets, fps = self._locate(digests)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fps):
                return True
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self.table[targets] == 0
            victim_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victim_slots)
            self.table[targets, slots], fps[first_idx] = (
                fps[first_idx],
                self.table[targets, slots],
            )
            buckets = self._other(buckets, fps)[fps > 0]
            fps = fps[fps > 0]
        return not len(fps)

    def delete(self, digests: Collection[bytes]) -> None:
        """Delete digests, which must be distinct and previously inserted."""
        buckets, fps = self._locate(digests)
        for bucket, alt_bucket, fingerprint in zip(
            buckets, self._other(buckets, fps), fps
        ):
            slots = self.table[
                bucket if fingerprint in self.table[bucket] else alt_bucket
            ]
            slots[np.flatnonzero(slots == fingerprint)[0]] = 0

    def _locate(self, digests: Collection[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(digests), "<u8").reshape(-1, DIGEST_BYTES // 8)
        return words[:, 0] % len(self.table), (words[:, 1] % 0xFFFF + 1).astype("<u2")

    def _other(self, buckets: np.ndarray, fps: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fps.astype(np.uint64)) % len(self.table))


class Shard:
    """A filter and its stored keys. The keys are checked only on hits, deletions and overflow."""

    def __init__(self, slots: bytes | None = None, keys: bytes = b""):
        self.filter = CuckooFilter(slots) if slots else CuckooFilter.empty()
        self.keys = set(_split_keys(keys))

    def insert(self, digests: list[bytes]) -> set[bytes]:
        """Insert digests and return those that hit the filter or repeat within the batch."""
        hits, new_keys = set(), set()
        for digest, is_hit in zip(digests, self.filter.contains(digests).tolist()):
            if is_hit or digest in new_keys:
                hits.add(digest)
            if not is_hit or digest not in self.keys:
                new_keys.add(digest)
        self.keys |= new_keys
        inserted = self.filter.insert(sorted(new_keys))
        while not inserted:
            self.filter = CuckooFilter.empty(2 * len(self.filter.table))
            inserted = self.filter.insert(sorted(self.keys))
        return hits

    def delete(self, digests: list[bytes]) -> None:
        """Delete digests, skipping unknown ones, which could remove a colliding fingerprint."""
        existing_keys = self.keys.intersection(digests)
        self.filter.delete(sorted(existing_keys))
        self.keys -= existing_keys

    def columns(self) -> dict[str, list]:
        """Serialize the shard as the columns of a single row."""
        slots = self.filter.table.tobytes()
        keys = b"".join(sorted(self.keys))
        return {"live": [len(self.keys)], "slots": [slots], "keys": [keys]}


@dataclass(frozen=True)
class DigestIndex:
    """An immutable set of digests, stored as one row per shard. Updates return a new index.

    Methods take a DataFrame with a binary ``digest`` column. Nulls are ignored, and duplicate
    digests are allowed.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_digests: int) -> DigestIndex:
        """Create an empty index that can hold ``expected_digests`` without resharding."""
        min_shards = math.ceil(expected_digests / DIGESTS_PER_SHARD)
        shard_count = max(
            min_shards, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return cls(empty_frame(spark, _SHARD_SCHEMA), shard_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by :meth:`save`."""
        shard_count = int(FileSystem(spark).read_text(f"{path}/_shard_count"))
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path), shard_count)

    def save(self, path: str) -> None:
        """Write the index to ``path``, which must not already exist."""
        self.shards.write.option("maxRecordsPerFile", 16).parquet(path)
        fs = FileSystem(self.shards.sparkSession)
        fs.write_text(f"{path}/_shard_count", str(self.shard_count))

    def insert(self, digests: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Insert digests and return the updated index and the filter hits.

        Hits include every digest already indexed or repeated in the input, plus false positives.
        """
        return self._with_room_for(digests.count())._filled(digests)

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Return a new index with the digests removed."""
        shards = self._by_shard(self.shards, digests, _delete_from_shard, _SHARD_SCHEMA)
        return DigestIndex(checkpointed(shards), self.shard_count)

    def probe(self, digests: DataFrame) -> DataFrame:
        """Return the distinct digests that may be indexed. Reads only the filters, not the keys."""
        return self._by_shard(
            self.shards.drop("keys"), digests, _probe_shard, "digest binary"
        )

    def _with_room_for(self, arrivals: int) -> DigestIndex:
        total = arrivals + (self.shards.agg(F.sum("live")).first()[0] or 0)
        if total <= self.shard_count * DIGESTS_PER_SHARD:
            return self
        stored = map_batches(self.shards.select("keys"), _explode_keys, "digest binary")
        resharded, _ = DigestIndex.empty(self.shards.sparkSession, 2 * total)._filled(
            stored
        )
        return resharded

    def _filled(self, digests: DataFrame) -> tuple[DigestIndex, DataFrame]:
        schema = f"{_SHARD_SCHEMA}, hits array<binary>"
        shards = checkpointed(
            self._by_shard(self.shards, digests, _insert_into_shard, schema)
        )
        hits = shards.select(F.explode("hits").alias("digest"))
        return DigestIndex(shards.drop("hits"), self.shard_count), hits

    def _by_shard(
        self, shards: DataFrame, digests: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        incoming = map_batches(
            digests.select("digest").dropna(), _cap_duplicate_digests, "digest binary"
        )
        incoming = incoming.withColumn(
            "shard", F.pmod(F.xxhash64("digest"), self.shard_count)
        )
        cogrouped = shards.groupBy("shard").cogroup(incoming.groupBy("shard"))
        return cogrouped.applyInArrow(func, schema)


def _cap_duplicate_digests(batches: Batches) -> Batches:
    """Cap each digest at two copies per chunk before the shuffle, enough to detect a duplicate."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        digests, counts = (
            pa.Table.from_batches(chunk)["digest"].value_counts().flatten()
        )
        duplicates = digests.filter(counts.to_numpy() > 1)
        yield pa.record_batch({"digest": pa.concat_arrays([digests, duplicates])})


def _split_keys(keys: bytes) -> list[bytes]:
    return [
        keys[offset : offset + DIGEST_BYTES]
        for offset in range(0, len(keys), DIGEST_BYTES)
    ]


def _explode_keys(batches: Batches) -> Batches:
    for batch in batches:
        for keys in batch["keys"]:
            yield pa.record_batch(
                {"digest": pa.array(_split_keys(keys.as_py()), pa.binary())}
            )


def _load_shard(table: pa.Table) -> Shard:
    rows = table.drop_columns(["shard", "live"]).to_pylist()
    return Shard(**rows[0]) if rows else Shard()


def _insert_into_shard(key: tuple, stored: pa.Table, arrivals: pa.Table) -> pa.Table:
    shard, hits = _load_shard(stored), set()
    for batch in arrivals.to_batches(_INSERT_BATCH_SIZE):
        hits |= shard.insert(batch["digest"].to_pylist())
    hit_list = pa.array([sorted(hits)], pa.list_(pa.binary()))
    return pa.table({"shard": [key[0].as_py()], **shard.columns(), "hits": hit_list})


def _delete_from_shard(key: tuple, stored: pa.Table, arrivals: pa.Table) -> pa.Table:
    shard = _load_shard(stored)
    shard.delete(arrivals["digest"].to_pylist())
    return pa.table({"shard": [key[0].as_py()], **shard.columns()})


def _probe_shard(stored: pa.Table, arrivals: pa.Table) -> pa.Table:
    digests = arrivals["digest"].unique().to_pylist()
    hits = compress(digests, _load_shard(stored).filter.contains(digests))
    return pa.table({"digest": pa.array(hits, pa.binary())})
