"""Near-duplicate detection for embeddings within spherical k-means cells.

Based on Abbas et al., "SemDeDup" (2023). Each vector is assigned to several nearest cells, so that
pairs across a cell boundary are still compared. Cells are partitioned into blocks, and each task
multiplies two blocks (a *tile*). It returns link counts and a spanning forest, never the pairs.

The cost of a cell is quadratic in its size, so oversized cells are split by a second-level k-means.
Those centroids are fitted and applied on the executors, and are never collected to the driver.

A centroid's *core* is the set of vectors within half the threshold angle of it. These are all
pairwise linked, so they are counted without comparison, in linear time even for huge groups.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import list_column
from staylake.llm.runtime import Batches, broadcast_if_small, map_batches, workspace
from staylake.operators.components import (
    connected_components,
    local_connected_components,
)
from staylake.operators.joins import skew_join
from staylake.sources.scratch import cached, checkpointed

_NO_CORE = -1
_MAX_PRODUCTS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class CellSettings:
    """Settings for partitioning vectors into cells.

    The number of cells is about twice the square root of the number of vectors, capped at
    ``max_cells``. Centroids are fitted in ``iterations`` steps on a sample of ``sample_per_cell``
    vectors per cell. Each vector is then assigned to its ``probes`` nearest cells, and each task
    compares two blocks of about ``block_rows`` vectors.

    A cell with more than ``crowded_rows`` non-core vectors is split into up to ``max_subcells``.
    These are fitted on a sample of ``crowded_rows``, and each member is assigned to ``probes``
    of them.
    """

    probes: int = 4
    max_cells: int = 32_768
    sample_per_cell: int = 64
    iterations: int = 4
    block_rows: int = 1024
    crowded_rows: int = 16_384
    max_subcells: int = 1024


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: CellSettings = CellSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (smallest linked id) and ``kept`` per row.

    Two rows are linked if their ``embedding`` vectors share a cell and their cosine similarity is
    at least ``threshold`` in double precision. Identical vectors and duplicate rows are always
    linked. Vectors that are null, empty or zero, contain a null or non-finite value, or differ in
    dimension are never linked. A row with a null id can connect other rows but is never kept.
    Other columns are ignored, and empty input returns an empty result.
    """
    rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("vector", lambda x: x != 0)
    with workspace(rows.sparkSession, "embedding-dedup") as ws:
        vectors = (
            rows.filter(is_valid)
            .groupBy("vector")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        )
        vectors = ws.store(vectors.withColumn("node", F.monotonically_increasing_id()))
        centroids = _drop_close_centroids(
            fit_centroids(vectors, settings), threshold**2
        )
        placed = ws.store(_assign_cells(vectors, centroids, threshold, settings.probes))
        oversized = ws.store(_find_oversized_cells(placed, settings))
        if not oversized.isEmpty():
            oversized, width = broadcast_if_small(oversized), centroids.shape[1]
            subcentroids = ws.store(
                _fit_subcells(placed, oversized, width, threshold, settings)
            )
            placed = ws.store(
                _assign_subcells(placed, oversized, subcentroids, width, settings)
            )
        tiles = _replicate_to_tiles(
            placed,
            broadcast_if_small(ws.store(_cell_layout(placed, settings.block_rows))),
        )
        edges = ws.store(
            _compare_within_tiles(tiles, threshold).union(_core_links(placed))
        )

        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(edges, "node", "root")
        nodes = vectors.join(degrees, "node", "left").join(components, "node", "left")
        nodes = nodes.withColumn("component", F.coalesce("component", "node"))
        labels = nodes.groupBy("component").agg(F.min("first_id").alias("name"))
        result = skew_join(
            rows, skew_join(nodes, labels, ["component"]), ["vector"], "left"
        ).select(
            "vec_id",
            (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            F.coalesce("name", "vec_id").alias("component_id"),
        )
        return checkpointed(
            result.withColumn("kept", F.expr("(vec_id = component_id) IS TRUE"))
        )


def fit_centroids(vectors: DataFrame, settings: CellSettings) -> np.ndarray:
    """Fit unit-norm centroids to ``vector``. Each iteration collects only the per-cell sums."""
    count, width = vectors.agg(F.count("*"), F.mode(F.size("vector"), True)).first()
    if not count:
        return np.ones((1, 1), np.float32)
    k = min(math.ceil(2 * math.sqrt(count)), settings.max_cells)
    bucket = F.pmod(F.xxhash64("vector"), F.lit(count))
    with cached(
        vectors.select("vector").filter(bucket < k * settings.sample_per_cell)
    ) as sample:
        seeds = sample.orderBy(F.hash("vector")).limit(k).toArrow()["vector"]
        centroids = _normalize_vectors(seeds.combine_chunks(), width).astype(np.float32)
        for _ in range(settings.iterations):
            sums = _cell_sums(sample, centroids).toArrow()
            centroids[sums["cell"].to_numpy()] = _normalize_vectors(
                sums["total"].combine_chunks(), width
            )
    return centroids


def _cell_sums(sample: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_by_cell(batches: Batches) -> Batches:
        for _, unit_vectors, cosines in _iter_centroid_similarities(
            batches, centroids_bc.value
        ):
            cells, inverse = np.unique(cosines.argmax(axis=1), return_inverse=True)
            sums = np.zeros((len(cells), unit_vectors.shape[1]))
            np.add.at(sums, inverse, unit_vectors)
            yield pa.record_batch({"cell": cells, "part": _matrix_to_list_column(sums)})

    partial_sums = map_batches(sample, sum_by_cell, "cell bigint, part array<double>")
    by_dim = partial_sums.select("cell", F.posexplode("part")).groupBy("cell", "pos")
    total = F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias(
        "total"
    )
    return (
        by_dim.agg(F.sum("col").cast("float").alias("value")).groupBy("cell").agg(total)
    )


def _drop_close_centroids(centroids: np.ndarray, max_similarity: float) -> np.ndarray:
    """Drop centroids too similar to an earlier one, as they would split a near-duplicate group."""
    keep_mask = np.ones(len(centroids), bool)
    for index, centroid in enumerate(centroids):
        if keep_mask[index]:
            keep_mask[index + 1 :] &= centroids[index + 1 :] @ centroid < max_similarity
    return centroids[keep_mask]


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, threshold: float, probes: int
) -> DataFrame:
    """Assign each vector to its nearest ``cells`` and to its ``core``, if any."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-6

    def assign_batches(batches: Batches) -> Batches:
        for rows, unit_vectors, cosines in _iter_centroid_similarities(
            batches, centroids_bc.value
        ):
            nearest = _nearest_centroids(cosines, probes)
            dims_match = (
                rows["vector"].value_lengths().to_numpy() == unit_vectors.shape[1]
            )
            is_core = dims_match & (cosines.max(axis=1) >= half_angle_cosine)
            cores = pa.array(np.where(is_core, cosines.argmax(axis=1), _NO_CORE))
            yield rows.append_column(
                "cells", _matrix_to_list_column(nearest)
            ).append_column("core", cores)

    vectors = vectors.select("node", "copies", "vector")
    return map_batches(
        vectors,
        assign_batches,
        f"{vectors.schema.toDDL()}, cells array<long>, core long",
    )


def _find_oversized_cells(placed: DataFrame, settings: CellSettings) -> DataFrame:
    """Return the cells to split.

    Each has its non-core vector count (``loose``), its number of ``subcells``, and the number of
    task-sized salt buckets to spread its members over (``shares``).
    """
    sizes = placed.select(F.explode("cells").alias("cell"), "core").groupBy("cell")
    sizes = sizes.agg(
        F.count_if(F.col("core") == _NO_CORE).alias("loose"),
        F.ceil(F.count("*") / settings.crowded_rows).alias("shares"),
    )
    num_blocks = F.ceil(F.col("loose") * settings.probes / settings.block_rows)
    num_subcells = F.least(num_blocks, F.lit(settings.max_subcells))
    return sizes.filter(F.col("loose") > settings.crowded_rows).withColumn(
        "subcells", num_subcells
    )


def _fit_subcells(
    placed: DataFrame,
    oversized: DataFrame,
    width: int,
    threshold: float,
    settings: CellSettings,
) -> DataFrame:
    """Fit a ``centroid`` for each ``subcell`` of each oversized ``cell``."""

    def fit_kmeans(key: tuple, sample: pa.Table) -> pa.Table:
        cell, num_subcells = (part.as_py() for part in key)
        vectors = sample.sort_by("lot")["vector"].combine_chunks()
        unit_vectors = _normalize_vectors(vectors, width).astype(np.float32)
        centroids = unit_vectors[:num_subcells].copy()
        for _ in range(settings.iterations):
            sums = np.zeros_like(centroids)
            np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            np.divide(sums, norms, out=centroids, where=norms > 0)
        centroids = _drop_close_centroids(centroids, threshold**2)
        cells = np.full(len(centroids), cell)
        subcells = np.arange(len(centroids))
        return pa.table(
            {
                "cell": cells,
                "subcell": subcells,
                "centroid": _matrix_to_list_column(centroids),
            }
        )

    members = placed.filter(F.col("core") == _NO_CORE).select(
        F.explode("cells").alias("cell"), "vector", F.xxhash64("vector").alias("lot")
    )
    is_sampled = F.pmod("lot", "loose") < settings.crowded_rows
    samples = skew_join(members, oversized, ["cell"], condition=is_sampled).groupBy(
        "cell", "subcells"
    )
    return samples.applyInArrow(
        fit_kmeans, "cell bigint, subcell bigint, centroid array<float>"
    )


def _assign_subcells(
    placed: DataFrame,
    oversized: DataFrame,
    centroids: DataFrame,
    width: int,
    settings: CellSettings,
) -> DataFrame:
    """Renumber each vector's ``cells``, replacing oversized ones with their nearest subcells."""

    def assign_group(key: tuple, members: pa.Table, fitted: pa.Table) -> pa.Table:
        if not members.num_rows:
            return pa.table(
                {"node": members["node"], "cells": pa.array([], pa.list_(pa.int64()))}
            )
        # A cell with an empty sample has no centroids and is not split.
        subcentroids = np.zeros((max(fitted.num_rows, 1), width))
        subcentroids[fitted["subcell"].to_numpy()] = _normalize_vectors(
            fitted["centroid"].combine_chunks(), width
        )
        chunks = _iter_centroid_similarities(members.to_batches(), subcentroids)
        nearest = np.vstack(
            [_nearest_centroids(cosines, settings.probes) for *_, cosines in chunks]
        )
        cells = key[0].as_py() * settings.max_subcells + nearest
        return pa.table(
            {"node": members["node"], "cells": _matrix_to_list_column(cells)}
        )

    members = placed.select("node", "vector", F.explode("cells").alias("cell"))
    unsplit = skew_join(members, oversized, ["cell"], "left_anti")
    unsplit = unsplit.select("node", F.array(F.col("cell") * settings.max_subcells))
    to_reassign = skew_join(members, oversized, ["cell"])
    to_reassign = to_reassign.withColumn("share", F.pmod(F.xxhash64("node"), "shares"))
    replicated = skew_join(centroids, oversized, ["cell"]).selectExpr(
        "cell", "explode(sequence(0, shares - 1)) AS share", "subcell", "centroid"
    )
    cogrouped = to_reassign.groupBy("cell", "share").cogroup(
        replicated.groupBy("cell", "share")
    )
    reassigned = cogrouped.applyInArrow(
        assign_group, "node bigint, cells array<bigint>"
    )
    cells = F.flatten(F.collect_list("cells")).alias("cells")
    return placed.drop("cells").join(
        reassigned.union(unsplit).groupBy("node").agg(cells), "node"
    )


def _cell_layout(placed: DataFrame, block_rows: int) -> DataFrame:
    """Return each cell's largest core and the block counts for that core and the other vectors."""
    counts = (
        placed.select(F.explode("cells").alias("cell"), "core")
        .groupBy("cell", "core")
        .count()
    )
    largest_core = F.max(F.when(F.col("core") != _NO_CORE, F.struct("count", "core")))
    core_size = F.zeroifnull(largest_core["count"])
    return counts.groupBy("cell").agg(
        largest_core["core"].alias("main_core"),
        F.ceil(core_size / block_rows).alias("core_blocks"),
        F.ceil((F.sum("count") - core_size) / block_rows).alias("loose_blocks"),
    )


def _replicate_to_tiles(placed: DataFrame, layout: DataFrame) -> DataFrame:
    """Replicate each vector to every tile of its block, skipping pairs of main-core blocks."""
    is_core = F.col("core") == F.col("main_core")
    loose_blocks = F.col("loose_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_core, loose_blocks + F.pmod(node_hash, "core_blocks")).otherwise(
        F.pmod(node_hash, loose_blocks)
    )
    num_tiles = F.when(is_core, loose_blocks).otherwise(
        loose_blocks + F.col("core_blocks")
    )
    return (
        skew_join(
            placed.withColumn("cell", F.explode("cells")),
            layout.filter(loose_blocks > 0),
            ["cell"],
        )
        .withColumns({"block": block, "width": F.size("vector")})
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner", "main_core", "core_blocks", "loose_blocks")
    )


def _compare_within_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``links`` count and component ``root``."""

    def compare_blocks(key: tuple, tile: pa.Table) -> pa.Table:
        cell, width, low, high = (part.as_py() for part in key)
        nodes, copies, cores = (
            tile[name].to_numpy() for name in ("node", "copies", "core")
        )
        cells = tile["cells"].combine_chunks()
        cells = _to_padded_matrix(cells, cells.value_lengths().to_numpy().max(), cell)
        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks(), width)
        low_idx, high_idx = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        left, right = np.nonzero(
            unit_vectors[low_idx] @ unit_vectors[high_idx].T >= threshold
        )
        left, right = low_idx[left], high_idx[right]

        # Count each pair once: in its shared core, or else in its lowest-numbered shared cell.
        should_count = (cores[left] == _NO_CORE) | (cores[left] != cores[right])
        should_count &= (left < right) | (low != high)
        right_cells = cells[right]
        for probe in (column[left] for column in cells.T):
            should_count &= (probe >= cell) | (right_cells != probe[:, None]).all(
                axis=1
            )
        left, right = left[should_count], right[should_count]

        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        roots = nodes[local_connected_components(len(nodes), left, right)]
        return pa.table({"node": nodes, "links": links, "root": roots}).filter(
            links > 0
        )

    by_tile = tiles.groupBy("cell", "width", "low", "high")
    return by_tile.applyInArrow(
        compare_blocks, "node bigint, links bigint, root bigint"
    )


def _core_links(placed: DataFrame) -> DataFrame:
    members = placed.filter(F.col("core") != _NO_CORE)
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return skew_join(members, cores, ["core"]).selectExpr(
        "node", "total - copies", "root"
    )


def _iter_centroid_similarities(batches: Batches, centroids: np.ndarray):
    """Yield chunks of rows with their unit vectors and cosine similarities to all centroids."""
    chunk_size = max(_MAX_PRODUCTS_PER_BATCH // len(centroids), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            rows = batch.slice(start, chunk_size)
            unit_vectors = _normalize_vectors(rows["vector"], centroids.shape[1])
            yield rows, unit_vectors, unit_vectors @ centroids.T


def _nearest_centroids(cosines: np.ndarray, probes: int) -> np.ndarray:
    probes = min(probes, cosines.shape[1])
    return np.argpartition(-cosines, probes - 1, axis=1)[:, :probes].copy()


def _to_padded_matrix(lists: pa.ListArray, width: int, fill_value: int) -> np.ndarray:
    """Convert lists to matrix rows, truncated or padded to ``width``."""
    lengths = lists.value_lengths().to_numpy()[:, None]
    col_idx = np.arange(width)
    rows = (
        lists.flatten()
        .to_numpy()
        .take(lengths.cumsum(axis=0) - lengths + col_idx, mode="clip")
    )
    return np.where(col_idx < lengths, rows, fill_value)


def _normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Truncate or pad vectors to ``width`` and L2-normalize them in double precision."""
    rows = _to_padded_matrix(vectors, width, 0).astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 0.5)


def _matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    return list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
