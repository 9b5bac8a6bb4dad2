"""Exact connected components under a Jaccard threshold, using a grouped prefix-filter join.

Based on Bouros et al., "Spatio-textual Similarity Joins" (VLDB 2012). With shingles sorted by
ascending frequency, two similar sets must share a prefix shingle. Sets with the same size and
prefix are grouped, and group pairs are pruned by length and positional filters before their
members are expanded and verified.

A single shingle may occur in a third of all sets, so its pairs are never fully enumerated. Each set
is first verified against a few leaders, which merges most near-duplicates into one component. Pairs
within a component can't change the result, so only the sets left outside it are then compared with
the others.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.runtime import Workspace, broadcast_if_small
from staylake.operators.components import connected_components
from staylake.operators.joins import broadcast_if_few, skew_join

_GROUP_KEY = ["size", "shared", "prefix"]


class SimilarityThreshold:
    """A minimum similarity. Uses integer arithmetic so pairs exactly at the threshold pass."""

    def __init__(self, value: float):
        if not 0 < value <= 1:
            raise ValueError(f"a threshold must be above 0 and at most 1, not {value}")
        self._above, self._below = (
            Fraction(value).limit_denominator(10**6).as_integer_ratio()
        )

    def share_of(self, size: Column) -> Column:
        """Return ``ceil(threshold * size)``."""
        scaled = size.cast("bigint") * self._above + self._below - 1
        return F.call_function("div", scaled, F.lit(self._below))

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with this overlap meet the Jaccard similarity threshold."""
        total_size = size.cast("bigint") + other_size
        return (
            overlap.cast("bigint") * (self._above + self._below)
            >= total_size * self._above
        )


def similar_components(
    sets: DataFrame,
    threshold: SimilarityThreshold,
    work: Workspace,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Return each ``node`` that is similar to another, with its ``component`` (minimum node id).

    ``sets`` has the columns ``node``, ``shingles`` and ``size``. Leaders are selected per prefix
    shingle or, if ``buckets`` is given, per ``bucket`` listed for the ``node``.
    """
    prefixes = work.store(_prefixes(sets, threshold))
    node_count = prefixes.count()
    groups = prefixes.groupBy(*_GROUP_KEY).agg(F.min("node").alias("group"))
    grouped = work.store(skew_join(prefixes, groups, _GROUP_KEY))
    members = grouped.select("node", "group")
    postings = (
        grouped.filter(F.col("node") == F.col("group"))
        .select(
            "group",
            "size",
            "shared",
            F.posexplode("prefix").alias("position", "shingle"),
        )
        .selectExpr("shingle", "group", "size", "shared - position AS reach")
    )

    if buckets is None:
        leader_pairs = skew_join(
            _leading_groups(postings, threshold), members, ["group"]
        )
    else:
        leader_pairs = _bucket_leaders(
            buckets, broadcast_if_few(prefixes.select("node", "rarest"), node_count)
        )
    leader_pairs = leader_pairs.filter(F.col("node") != F.col("partner")).select(
        "node", "partner"
    )
    components = _components(_verified(leader_pairs, sets, threshold, work), work)

    assignments = members.join(broadcast_if_few(components, node_count), "node", "left")
    assignments = assignments.withColumn("component", F.coalesce("component", "node"))
    subgroups = broadcast_if_few(
        work.store(assignments.select("group", "component").distinct()), node_count
    )
    group_pairs = work.store(
        _pairs_across_components(subgroups, postings, threshold, work)
    )
    if group_pairs.isEmpty():
        return components
    node_pairs = _expand_group_pairs(
        group_pairs, broadcast_if_few(assignments, node_count)
    )
    return _components(
        _verified(node_pairs, sets, threshold, work).union(components), work
    )


def _prefixes(sets: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Compute each set's ``shared`` shingle count and the shared shingles in its ``prefix``.

    Shingles unique to a set sort first and can't match, so only their count matters. This lets
    near-duplicates that differ only in unique words share a group. ``rarest`` is the frequency of
    the set's least frequent shingle.
    """
    shingles = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = shingles.groupBy("shingle").count().filter("count > 1")
    sorted_sets = (
        skew_join(shingles, frequencies, ["shingle"])
        .repartition("node")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ordered")
        )
        .withColumn("shared", F.size("ordered"))
    )
    prefix_len = F.col("shared") - threshold.share_of(F.col("size")) + 1
    prefix = F.slice("ordered.shingle", 1, prefix_len.cast("int")).alias("prefix")
    min_frequency = F.expr("if(shared < size, 1, ordered[0].count) AS rarest")
    return sorted_sets.filter(prefix_len > 0).select(
        "node", "size", "shared", prefix, min_frequency
    )


def _leading_groups(postings: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Pair each group with its leaders: the groups where its prefix shingles appear earliest."""
    position = (F.col("size") - F.col("reach")).alias("position")
    leaders = postings.groupBy("shingle").agg(
        F.min(F.struct(position, "group", "size", "reach")).alias("other")
    )
    pairs = skew_join(
        postings, leaders, ["shingle"], condition=_passes_candidate_filters(threshold)
    )
    return pairs.select("group", F.col("other.group").alias("partner")).distinct()


def _bucket_leaders(buckets: DataFrame, min_frequencies: DataFrame) -> DataFrame:
    """Pair each node with its buckets' leaders. Highest ``rarest`` marks the likely original."""
    entries = buckets.join(min_frequencies, "node")
    leader = F.max(F.struct("rarest", "node"))["node"].alias("partner")
    pairs = skew_join(entries, entries.groupBy("bucket").agg(leader), ["bucket"])
    return pairs.select("node", "partner").distinct()


def _pairs_across_components(
    subgroups: DataFrame,
    postings: DataFrame,
    threshold: SimilarityThreshold,
    work: Workspace,
) -> DataFrame:
    """Return cross-component pairs of ``subgroups`` that share a shingle and pass the filters."""
    subgroup_postings = skew_join(postings, subgroups, ["group"])
    component_stats = subgroup_postings.groupBy("shingle", "component").agg(
        F.count("*").alias("groups"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.count("*").alias("components"),
        F.max(F.struct("groups", "component"))["component"].alias("largest"),
        F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "other"
        ),
    )
    should_probe = (F.col("component") != F.col("largest")) & _passes_candidate_filters(
        threshold
    )
    probes = skew_join(
        subgroup_postings,
        shingle_stats.filter("components > 1"),
        ["shingle"],
        condition=should_probe,
    )
    probes = broadcast_if_small(work.store(probes.drop("other")))

    other = F.struct("group", "component", "size", "reach").alias("other")
    other_component = F.col("other.component")
    is_candidate = (
        (other_component == F.col("largest")) | (other_component < F.col("component"))
    ) & _passes_candidate_filters(threshold)
    pairs = skew_join(
        subgroup_postings.select("shingle", other),
        probes,
        ["shingle"],
        condition=is_candidate,
    )
    return pairs.selectExpr(
        "group",
        "component",
        "other.group AS other_group",
        "other.component AS other_component",
    ).distinct()


def _expand_group_pairs(group_pairs: DataFrame, assignments: DataFrame) -> DataFrame:
    partners = assignments.selectExpr(
        "node AS partner", "group AS other_group", "component AS other_component"
    )
    nodes = skew_join(group_pairs, assignments, ["group", "component"])
    return skew_join(nodes, partners, ["other_group", "other_component"]).select(
        "node", "partner"
    )


def _passes_candidate_filters(threshold: SimilarityThreshold) -> Column:
    """Combine the length and positional filters. ``reach`` counts a shingle and those after it."""
    return threshold.is_met(
        F.least("reach", "other.reach"), F.col("size"), F.col("other.size")
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, threshold: SimilarityThreshold, work: Workspace
) -> DataFrame:
    """Return the pairs that meet the threshold. With few pairs, only their sets are shuffled."""
    pairs = broadcast_if_small(work.store(pairs))
    nodes = skew_join(sets.select("node", "shingles"), pairs, ["node"])
    partners = sets.selectExpr("node AS partner", "shingles AS theirs")
    # One leader may be in most pairs, and Spark can't split a hot key on this side of a semi join.
    partners = partners.join(pairs.select("partner").distinct(), "partner", "left_semi")
    overlap = F.size(F.array_intersect("shingles", "theirs"))
    is_similar = threshold.is_met(overlap, F.size("shingles"), F.size("theirs"))
    similar_pairs = skew_join(nodes, partners, ["partner"], condition=is_similar)
    return work.store(similar_pairs.select("node", "partner"))


def _components(links: DataFrame, work: Workspace) -> DataFrame:
    return work.store(
        connected_components(links, "node", "partner", at_most=links.count())
    )
