"""Host reports: rankings, market concentration, superhost comparisons and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.parsing import to_id
from staylake.operators.components import connected_components
from staylake.operators.dedup import top_per_key
from staylake.operators.joins import skew_join
from staylake.operators.snapshots import count_per_snapshot
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.scratch import checkpointed

TOP_HOSTS = 10


def get_host_listings(listings: DataFrame) -> DataFrame:
    """Return the host-listing pairs in each snapshot, excluding null host ids."""
    host_listings = listings.select(
        *SNAPSHOT_KEY, to_id("host_id").alias("host_id"), "id"
    )
    return host_listings.filter(F.col("host_id").isNotNull())


def largest(
    host_mart: DataFrame, listings: DataFrame, count: int = TOP_HOSTS
) -> DataFrame:
    """Return each snapshot's top hosts by listing count, with their share of its listings.

    The denominator includes listings without a host.
    """
    order = [F.desc("total_listings"), F.desc_nulls_last("total_reviews"), "host_id"]
    share = (F.col("total_listings") / F.col("supply")).alias("listing_share")
    return (
        top_per_key(host_mart, SNAPSHOT_KEY, order, count, "host_rank")
        .join(count_per_snapshot(listings, "supply"), SNAPSHOT_KEY)
        .select(
            *SNAPSHOT_KEY,
            "host_rank",
            "host_id",
            "host_name",
            "is_superhost",
            "total_listings",
            "total_reviews",
            share,
        )
    )


def compute_host_concentration(host_listings: DataFrame) -> DataFrame:
    """Compute the multi-listing share, Herfindahl index and Gini coefficient per snapshot.

    Takes the output of :func:`get_host_listings`. All three metrics derive from the histogram of
    portfolio sizes, which has fewer than sqrt(2T) entries for T listings. Sorting by size reduces
    the pairwise differences between hosts to a single sum.
    """
    portfolios = host_listings.groupBy(*SNAPSHOT_KEY, "host_id").agg(
        F.count("*").alias("size")
    )
    size_histogram = portfolios.groupBy(*SNAPSHOT_KEY, "size").agg(
        F.count("*").alias("owners")
    )
    size, host_count = F.col("size"), F.col("owners")
    snapshot_window = Window.partitionBy(*SNAPSHOT_KEY)
    cumulative_hosts = F.sum(host_count).over(snapshot_window.orderBy(size))
    smaller_hosts = cumulative_hosts - host_count
    larger_hosts = F.sum(host_count).over(snapshot_window) - cumulative_hosts
    listing_count = (size * host_count).cast("double")
    total_hosts = F.sum(host_count)
    total_listings = F.sum(size * host_count)
    return (
        size_histogram.withColumn("lead", smaller_hosts - larger_hosts)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            total_hosts.alias("hosts"),
            total_listings.alias("listings"),
            (
                F.sum(F.when(size > 1, listing_count).otherwise(0)) / total_listings
            ).alias("multi_listing_share"),
            (F.sum(listing_count * size) / total_listings / total_listings).alias(
                "hhi"
            ),
            (F.sum(listing_count * F.col("lead")) / total_hosts / total_listings).alias(
                "gini"
            ),
        )
    )


def compare_superhosts(enriched_listings: DataFrame) -> DataFrame:
    """Compare listing metrics by host status (superhost, regular or unknown) per price tier."""
    is_superhost = F.col("is_superhost")
    host_group = (
        F.when(is_superhost, "superhost")
        .when(~is_superhost, "regular")
        .otherwise("unknown")
    )
    tier_total = F.sum(F.count("*")).over(
        Window.partitionBy(*SNAPSHOT_KEY, "price_tier")
    )
    return enriched_listings.groupBy(
        *SNAPSHOT_KEY, "price_tier", host_group.alias("host_group")
    ).agg(
        F.count("*").alias("listings"),
        (F.count("*") / tier_total).alias("tier_share"),
        F.avg("review_scores_rating").alias("avg_rating"),
        F.avg("number_of_reviews").alias("avg_reviews"),
        F.avg("availability_365").alias("avg_availability"),
        F.avg("host_response_rate_pct").alias("avg_response_rate"),
    )


def find_host_networks(host_listings: DataFrame) -> DataFrame:
    """Group hosts from :func:`get_host_listings` into connected components by shared listings.

    Linking each listing's hosts to its minimum host id yields the same components as linking
    all pairs.
    """
    pairs = checkpointed(host_listings.select("id", "host_id").distinct())
    min_host_ids = pairs.groupBy("id").agg(F.min("host_id").alias("anchor"))
    edges = skew_join(pairs, min_host_ids, ["id"])
    components = connected_components(edges, "host_id", "anchor").toDF(
        "host_id", "network_id"
    )
    hosts = (
        edges.groupBy("host_id")
        .agg(
            F.count("*").alias("host_listings"),
            F.count_if(F.col("host_id") == F.col("anchor")).alias("anchored"),
        )
        .join(components, "host_id", "left")
        .withColumn("network_id", F.coalesce("network_id", "host_id"))
        .transform(checkpointed)
    )
    network_totals = hosts.groupBy("network_id").agg(
        F.count("*").alias("network_hosts"), F.sum("anchored").alias("network_listings")
    )
    return skew_join(hosts, network_totals, ["network_id"]).select(
        "host_id", "network_id", "network_hosts", "network_listings", "host_listings"
    )
