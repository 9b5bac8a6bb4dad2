"""Connected components for graphs of any size and diameter.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows, and each step halves
long chains. Both steps use an aggregation and a join, so there is no limit on node degree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from staylake.operators.joins import skew_join
from staylake.operators.tasks import register_pickle_by_value
from staylake.sources.scratch import checkpointed

register_pickle_by_value(__name__)

# Number of Arrow batches that a task contracts at a time (a few million edges).
_BATCHES_PER_CONTRACTION = 256
_EDGES_PER_TASK = 250_000


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, at_most: int | None = None
) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its ``component``.

    Nodes can be of any orderable type. Integer nodes are also contracted within each partition in
    Python; other types use only built-in functions. ``at_most`` is an upper bound on the edge
    count, used to coalesce edges into full partitions so that fewer global iterations are needed.
    """
    edges = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    is_integral = isinstance(edges.schema["high"].dataType, IntegralType)
    simplify_edges = (
        partial(_contract_partitions, at_most=at_most)
        if is_integral
        else _deduplicate_edges
    )
    edges = simplify_edges(edges)
    while not _is_star_forest(edges):
        edges = simplify_edges(_small_star(_large_star(edges)))
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of ``range(num_nodes)``, computed in memory."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    return root


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    is_unconverged = (F.bool_or("is_high") & (F.count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("tangled").isEmpty()


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpointed(edges.distinct())


def _contract_partitions(edges: DataFrame, at_most: int | None) -> DataFrame:
    """Contract each partition's edges into stars, which avoids most global iterations."""
    edges = edges.selectExpr("bigint(high) AS high", "bigint(low) AS low").distinct()
    if at_most is not None:
        edges = edges.coalesce(at_most // _EDGES_PER_TASK + 1)
    return checkpointed(edges.mapInArrow(_contract_batches, "high bigint, low bigint"))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        root = local_connected_components(len(nodes), *np.split(node_indices, 2))
        is_leaf = nodes != nodes[root]
        yield pa.record_batch([nodes[is_leaf], nodes[root][is_leaf]], ["high", "low"])
