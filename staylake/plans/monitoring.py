"""Write null rates, threshold breaches and review sketches to monitoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staylake.analytics.reviews import build_snapshot_sketches
from staylake.plans.silver import read_quality_metrics
from staylake.quality import metrics
from staylake.schema import TABLES
from staylake.sources.lake import Lake
from staylake.sources.scope import Scope, filter_to_scope
from staylake.sources.scratch import checkpointed

NULL_RATES = "null_rates"
BREACHES = "threshold_breaches"
REVIEW_SKETCHES = "review_sketches"


def monitor_silver(
    lake: Lake, rules: DataFrame | None, snapshots: Scope | None = None
) -> None:
    """Write silver null rates and any breaches of ``rules`` for ``snapshots`` (default: all).

    The silver tables are read once for both monitoring tables.
    """
    tables = {table: lake.silver(table) for table in TABLES}
    clean_dfs = {
        name: table.read(snapshots) for name, table in tables.items() if table.exists()
    }
    null_counts = checkpointed(metrics.compute_null_counts(clean_dfs))
    lake.monitoring(NULL_RATES).replace(
        metrics.compute_null_rates(null_counts), snapshots
    )
    if rules is not None:
        raw_counts = filter_to_scope(read_quality_metrics(lake), snapshots)
        lake.monitoring(BREACHES).replace(
            metrics.find_threshold_breaches(raw_counts, null_counts, rules), snapshots
        )


def update_review_sketches(
    lake: Lake, reviews: DataFrame, snapshots: Scope | None = None
) -> DataFrame:
    """Rebuild clean review sketches for ``snapshots`` (default: all) and return all sketches.

    Distinct counts across snapshots can then be computed without rescanning older reviews.
    """
    sketch_table = lake.monitoring(REVIEW_SKETCHES)
    sketch_table.replace(
        build_snapshot_sketches(filter_to_scope(reviews, snapshots)), snapshots
    )
    return sketch_table.read()
