"""Exact geospatial k-nearest-neighbour search whose cost per query is independent of density.

A fixed grid compares all pairs in a dense area. This grid adapts in three ways:

1. Query points are deduplicated by coordinates, and at most k targets are kept per location.
2. Each query point probes cells just large enough to be guaranteed to contain its neighbours.
3. A dense cell returns its targets in batches, lowest ids first. The remainder is subdivided into
   child cells, which a query point probes only while they could still improve its top k.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.geo import (
    AXES,
    chord_to_arc_length,
    chord_distance,
    length,
    position,
)
from staylake.operators.dedup import top_per_key
from staylake.operators.frames import repartition_across_cores, with_columns_no_pushdown
from staylake.operators.joins import skew_join
from staylake.sources.scratch import checkpointed

COORDINATE_COLUMNS = ["latitude", "longitude"]

# A cell of level n is a cube with edges of 2**n metres.
_FINEST_INITIAL_LEVEL = 1
_FINEST_LEVEL = -20
_LEVELS_PER_SPLIT = 2
# Allows for floating-point error when the distance to a cell is used as a lower bound.
_TOLERANCE_M = 1e-6


@dataclass(frozen=True)
class NearestSearch:
    """Finds each query point's ``count`` nearest targets, ranked by whole metres, then target id.

    Attributes:
        group: Columns on which query points and targets must match.
        radius_m: Maximum distance to a neighbour, in metres.
        batch: Targets read from a cell per iteration. Affects performance, never the result.
    """

    group: Sequence[str]
    count: int
    radius_m: int
    batch: int = 256

    def run(self, queries: DataFrame, targets: DataFrame) -> DataFrame:
        """Return a row per distinct query point and neighbour, with ``target`` and ``distance_m``.

        Both DataFrames need the group columns, ``latitude`` and ``longitude``. ``targets`` also
        needs a ``target`` struct whose ``id`` field is unique within the group.
        """
        distinct_queries = repartition_across_cores(
            queries.select(*self._site).distinct(), *self._site
        )
        points = distinct_queries.withColumn("at", position(*COORDINATE_COLUMNS))
        grid_index = (
            top_per_key(targets, self._site, ["target.id"], self.count)
            .select(
                *self.group, "target", position(*COORDINATE_COLUMNS).alias("target_at")
            )
            .transform(self._in_cells_of_all_levels, "target_at")
        )
        probes = _cells_within_radius(self._with_reach(points, grid_index))
        top_k = checkpointed(self._best(self._offers(probes, grid_index)))
        while not (pending_cells := self._promising_rests(top_k)).isEmpty():
            grid_index = checkpointed(self._split(grid_index, pending_cells))
            candidates = self._offers(
                self._descend(pending_cells, grid_index), grid_index
            )
            top_k = checkpointed(
                self._best(candidates.unionByName(top_k.filter(F.isnull("rest_of"))))
            )
        return top_k.filter(F.isnull("rest_of")).select(
            *self._site, "target", "distance_m"
        )

    @property
    def _site(self) -> list[str]:
        """Location key columns. A coordinate is first so most sort comparisons need one column."""
        return [*COORDINATE_COLUMNS, *self.group]

    @property
    def _cell(self) -> list[str]:
        return [*self.group, "cell"]

    def _in_cells_of_all_levels(self, df: DataFrame, position_col: str) -> DataFrame:
        coarsest_level = math.ceil(math.log2(2 * (self.radius_m + 1)))
        levels = F.explode(
            F.sequence(F.lit(_FINEST_INITIAL_LEVEL), F.lit(coarsest_level))
        )
        exploded = df.withColumn("level", levels)
        return exploded.withColumn("cell", _cell_of(position_col, F.col("level"))).drop(
            "level"
        )

    def _with_reach(self, points: DataFrame, grid_index: DataFrame) -> DataFrame:
        """Add ``reach``, a search radius guaranteed to contain each query point's neighbours.

        Any cell containing the point and enough targets gives an upper bound: the distance to the
        farthest corner of those targets' bounding box.
        """
        bounding_boxes = (
            grid_index.groupBy(*self._cell)
            .agg(
                F.count("*").alias("targets"),
                *(F.min(f"target_at.{axis}").alias(f"min_{axis}") for axis in AXES),
                *(F.max(f"target_at.{axis}").alias(f"max_{axis}") for axis in AXES),
            )
            .filter(F.col("targets") >= self.count)
        )
        max_chord = length(
            F.expr(f"greatest(at.{axis} - min_{axis}, max_{axis} - at.{axis})")
            for axis in AXES
        )
        radius = F.least(
            F.ceil(chord_to_arc_length(F.min(max_chord))), F.lit(self.radius_m)
        ).cast("int")
        return (
            skew_join(
                self._in_cells_of_all_levels(points, "at"),
                bounding_boxes,
                self._cell,
                "left",
            )
            .groupBy(*self._site, "at")
            .agg(radius.alias("reach"))
        )

    def _offers(self, probes: DataFrame, grid_index: DataFrame) -> DataFrame:
        """Return one batch of candidate targets from each probed cell.

        If a cell has more targets, the next one becomes an overflow marker: ``rest_of`` holds the
        cell, and the distance is a lower bound for all its remaining targets.
        """
        batch = top_per_key(
            grid_index, ["cell.x", *self._cell], ["target.id"], self.batch + 1, "turn"
        )
        is_overflow = F.col("turn") > self.batch
        chord = F.when(is_overflow, _chord_to_cell()).otherwise(
            chord_distance("at", "target_at")
        )
        candidates = skew_join(
            probes, batch, self._cell, condition=chord <= _padded_radius()
        )
        distance_m = F.floor(chord_to_arc_length(F.col("chord")) + 0.5).cast("int")
        return (
            with_columns_no_pushdown(candidates, {"chord": chord})
            .withColumns(
                {
                    "distance_m": distance_m,
                    "rest_of": F.when(is_overflow, F.col("cell")),
                }
            )
            .filter(F.col("distance_m") <= F.col("reach"))
            .select(*self._site, "reach", "target", "distance_m", "rest_of")
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        """Keep each query point's k nearest candidates so far and all its overflow markers."""
        order_by = ["distance_m", "target.id"]
        return top_per_key(candidates, [*self._site, "rest_of"], order_by, self.count)

    def _promising_rests(self, top_k: DataFrame) -> DataFrame:
        """Return the cells whose remaining targets could still enter a query point's top k."""
        sort_key = F.struct("distance_m", "target.id")
        kth_neighbours = (
            top_k.filter(F.isnull("rest_of"))
            .groupBy(*self._site)
            .agg(F.when(F.count("*") == self.count, F.max(sort_key)).alias("last"))
        )
        return (
            top_k.filter(F.isnotnull("rest_of"))
            .join(kth_neighbours, self._site, "left")
            .filter(F.isnull("last") | (sort_key < F.col("last")))
            .select(
                *self._site,
                F.least("reach", "last.distance_m").alias("reach"),
                F.col("rest_of").alias("cell"),
                F.col("target.id").alias("next_id"),
            )
        )

    def _split(self, grid_index: DataFrame, pending_cells: DataFrame) -> DataFrame:
        """Subdivide ``pending_cells`` and assign their unvisited targets to the child cells."""
        cells = pending_cells.select(*self._cell, "next_id").distinct()
        is_unvisited = F.col("target.id") >= F.col("next_id")
        child_level = F.greatest(
            F.col("cell.level") - _LEVELS_PER_SPLIT, F.lit(_FINEST_LEVEL)
        )
        return skew_join(
            grid_index, cells, self._cell, "left_semi", is_unvisited
        ).select(
            *self.group,
            "target",
            "target_at",
            F.col("cell").alias("parent"),
            _cell_of("target_at", child_level).alias("cell"),
        )

    def _descend(self, pending_cells: DataFrame, grid_index: DataFrame) -> DataFrame:
        """Build probes for the child cells that lie within each query point's search radius."""
        parent_key = [*self.group, "parent"]
        children = grid_index.select(*parent_key, "cell").distinct()
        points = pending_cells.withColumnRenamed("cell", "parent").withColumn(
            "at", position(*COORDINATE_COLUMNS)
        )
        return skew_join(
            points, children, parent_key, condition=_chord_to_cell() <= _padded_radius()
        )


def _cells_within_radius(points: DataFrame) -> DataFrame:
    """Explode each query point into the cells (at most eight) that cover its search radius."""
    radius = _padded_radius()
    df = points.withColumn("level", F.ceil(F.log2(radius * 2)).cast("int"))
    cell_size = _cell_size(F.col("level"))
    for axis in AXES:
        coord = F.col(f"at.{axis}")
        indices = F.sequence(
            F.floor((coord - radius) / cell_size), F.floor((coord + radius) / cell_size)
        )
        df = df.withColumn(axis, F.explode(indices))
    return df.withColumn("cell", F.struct("level", *AXES)).drop("level", *AXES)


def _cell_of(position_col: str, level: Column) -> Column:
    indices = [
        F.floor(F.col(f"{position_col}.{axis}") / _cell_size(level)).alias(axis)
        for axis in AXES
    ]
    return F.struct(level.alias("level"), *indices)


def _chord_to_cell() -> Column:
    cell_size = _cell_size(F.col("cell.level"))

    def axis_distance(axis: str) -> Column:
        offset = F.col(f"at.{axis}") - F.col(f"cell.{axis}") * cell_size
        return F.greatest(-offset, offset - cell_size, F.lit(0.0))

    return length(map(axis_distance, AXES)) - _TOLERANCE_M


def _cell_size(level: Column) -> Column:
    return F.pow(2.0, level)


def _padded_radius() -> Column:
    """Return the search radius, padded to exceed any distance that rounds to it."""
    return F.col("reach") + 0.75
