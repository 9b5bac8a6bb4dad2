"""Queries that run a job from a landing folder into a new scratch lake and report its output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import parse_iso_date, format_iso_date
from staylake.gold.queries import dim_property
from staylake.history.properties import diff_histories
from staylake.ingestion.registry import Registry
from staylake.operators.frames import union_all
from staylake.operators.snapshots import count_per_snapshot, dated, totals_per_snapshot
from staylake.plans import arrivals, history, ingest, monitoring, silver, warehouse
from staylake.plans.concurrency import run_concurrently
from staylake.plans.gold import build_gold, read_gold_tables
from staylake.plans.refresh import refresh_all
from staylake.quality import metrics
from staylake.schema import SNAPSHOT_KEY
from staylake.silver.cleaning import clean_tables
from staylake.silver.queries import clean_reviews
from staylake.sources.lake import Lake
from staylake.sources.landing import Landing
from staylake.sources.scratch import checkpointed
from staylake.warehouse.marts import compute_fact_completeness
from staylake.warehouse.queries import stg_fact_listings

# The number of runs over which the landed snapshots are replayed.
REPLAY_RUNS = 3

_GOLD_COUNTS = {
    "dim_date": "date_rows",
    "dim_host": "host_rows",
    "dim_location": "location_rows",
    "dim_property": "property_rows",
    "fact_listings": "fact_rows",
}


def registry_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write the registry table with each snapshot's current status and stage timestamps."""
    return dated(Registry(_build_lake_with_registry(Landing(spark, folder))).publish())


def ingest_new_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Download the published snapshots that aren't loaded yet, and report the outcome of each."""
    landing = Landing(spark, folder)
    return ingest.ingest(
        _build_lake_with_registry(landing),
        landing.table("cities"),
        landing.table("source_files"),
        pages=landing.table("index_pages"),
    )


def upload_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the snapshots registered as downloaded into the bronze layer, and report on each."""
    landing = Landing(spark, folder)
    lake = _build_lake_with_registry(landing)
    cities = landing.table("cities")
    pending = ingest.find_pending_uploads(lake, cities).frame(spark)
    ingest.download_snapshots(lake, pending, cities, landing.table("source_files"))
    return dated(ingest.upload(lake, cities))


def land_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all listing pieces into one text table, regardless of header, with each row's source."""
    lake = Lake.scratch(spark)
    ingest.land_pieces(lake, Landing(spark, folder).table("source_files"), "listings")
    return lake.landed("listings").read().drop("extra_columns")


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw rows that cleaning drops, and return each with its rejection reason."""
    lake = Lake.scratch(spark)
    silver.quarantine_rejected(lake, Landing(spark, folder).raw_tables())
    return lake.quarantine().read().drop("raw_values")


def reprocess_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver from on-time records, then reload the partitions with late-arriving records."""
    lake = Lake.scratch(spark)
    raw_tables = Landing(spark, folder).raw_tables()
    join_key = metrics.SNAPSHOT_TABLE_KEY
    lateness_tasks = [partial(arrivals.with_lateness, df) for df in raw_tables.values()]
    flagged_tables = dict(zip(raw_tables, run_concurrently(spark, lateness_tasks)))

    def filter_by_lateness(is_late: bool) -> dict[str, DataFrame]:
        condition = F.col("is_late") == is_late
        return {
            table: df.filter(condition).drop("is_late")
            for table, df in flagged_tables.items()
        }

    def read_clean_counts(alias: str) -> DataFrame:
        return silver.read_quality_metrics(lake).select(
            *join_key, F.col("clean_row_count").alias(alias)
        )

    silver.load_silver(lake, filter_by_lateness(is_late=False))
    counts_before = checkpointed(read_clean_counts("rows_before"))
    reloaded = dated(silver.reload_changed(lake, raw_tables).frame(spark))
    return (
        counts_before.join(read_clean_counts("rows_after"), join_key)
        .join(
            metrics.compute_row_counts(filter_by_lateness(is_late=True), "late_rows"),
            join_key,
            "left",
        )
        .join(reloaded.withColumn("rewritten", F.lit(True)), join_key, "left")
        .fillna({"late_rows": 0, "rewritten": False})
        .select(*join_key, "late_rows", "rewritten", "rows_before", "rows_after")
    )


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema from silver, and report row counts and price totals per snapshot."""
    lake = _build_lake_with_gold(Landing(spark, folder))
    gold_tables = read_gold_tables(lake)
    row_counts = [
        count_per_snapshot(gold_tables[table], alias)
        for table, alias in _GOLD_COUNTS.items()
    ]
    price_stats = (
        gold_tables["fact_listings"]
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.count("price").alias("priced_facts"), F.sum("price").alias("price_sum"))
    )
    night_counts = count_per_snapshot(
        lake.silver("calendar").read(), "nights"
    ).withColumn("snapshot_date", format_iso_date("snapshot_date"))
    price_source = (
        F.when(F.col("nights") > 0, "calendar")
        .otherwise("listing")
        .alias("price_source")
    )
    return (
        totals_per_snapshot([*row_counts, night_counts])
        .join(price_stats, SNAPSHOT_KEY)
        .select(
            *SNAPSHOT_KEY,
            price_source,
            *_GOLD_COUNTS.values(),
            "priced_facts",
            "price_sum",
        )
    )


def warehouse_models_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the nine warehouse models from the gold tables, and return each model's row count."""
    return union_all(
        spark.table(model.name).select(
            F.lit(model.name).alias("model"),
            F.lit(model.schema_name).alias("schema_name"),
            F.lit(model.materialized).alias("materialized"),
            F.count("*").alias("row_count"),
        )
        for model in warehouse.run_models(_build_lake_with_gold(Landing(spark, folder)))
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build every layer from the raw tables, and report each layer's totals per snapshot."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    refresh_all(lake, landing.table("cities"), landing.raw_tables())
    load_counts = silver.read_quality_metrics(lake).select(
        *SNAPSHOT_KEY,
        F.col("raw_row_count").alias("raw_rows"),
        F.col("clean_row_count").alias("silver_rows"),
    )
    neighbourhoods = lake.mart(warehouse.NEIGHBOURHOOD_MART).read()
    model_counts = [
        count_per_snapshot(lake.gold("fact_listings").read(), "fact_rows"),
        count_per_snapshot(neighbourhoods, "neighbourhood_rows"),
        count_per_snapshot(lake.mart(warehouse.HOST_MART).read(), "host_rows"),
        neighbourhoods.select(*SNAPSHOT_KEY, "total_reviews", "superhost_listings"),
        count_per_snapshot(
            lake.versions(history.PROPERTY_HISTORY).read(), "versions_opened"
        ),
    ]
    return totals_per_snapshot([load_counts, *map(dated, model_counts)])


def property_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest quarter into the prior history, and report each version's merge action."""
    lake = Lake.scratch(spark)
    properties = checkpointed(dim_property(spark, folder))
    snapshot_date = parse_iso_date("snapshot_date")
    quarter_start = F.lit(
        properties.agg(F.trunc(F.max(snapshot_date), "quarter")).first()[0]
    ).cast("date")
    history.merge_history(lake, properties.filter(snapshot_date < quarter_start))
    history.merge_history(lake, properties.filter(snapshot_date >= quarter_start))
    merge_action = (
        F.when(F.col("valid_from") >= quarter_start, "inserted")
        .when(F.col("valid_to") >= quarter_start, "closed")
        .otherwise("kept")
    )
    return (
        lake.versions(history.PROPERTY_HISTORY)
        .read()
        .withColumn("merge_action", merge_action)
    )


def property_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the history with out-of-order snapshots, and return the resulting diff."""
    lake = Lake.scratch(spark)
    properties = checkpointed(dim_property(spark, folder))
    late_snapshots = arrivals.find_late_snapshots(
        Landing(spark, folder).table("raw_listings")
    )
    history_table = lake.versions(history.PROPERTY_HISTORY)
    history.rebuild_history(lake, late_snapshots.exclude(properties))
    history_before = checkpointed(history_table.read())
    history.repair_history(lake, properties, late_snapshots)
    return diff_histories(history_before, history_table.read())


def current_listings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the snapshots in arrival order, and return each listing's latest state."""
    lake = Lake.scratch(spark)
    properties = checkpointed(dim_property(spark, folder))
    for batch in arrivals.batch_snapshots_by_arrival(
        Landing(spark, folder).table("raw_listings"), REPLAY_RUNS
    ):
        history.upsert_current_listings(lake, batch.select(properties))
    return lake.history(history.CURRENT_LISTINGS).read().drop("seen_in")


def review_ledger_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the snapshots in arrival order, and return one row per review."""
    lake = Lake.scratch(spark)
    reviews = clean_reviews(spark, folder)
    for batch in arrivals.batch_snapshots_by_arrival(
        Landing(spark, folder).table("raw_reviews"), REPLAY_RUNS
    ):
        history.merge_review_ledger(lake, checkpointed(batch.select(reviews)))
    return lake.history(history.REVIEW_LEDGER).read()


def dq_metrics_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table's row counts, completeness and averages per snapshot."""
    summary = compute_fact_completeness(stg_fact_listings(spark, folder))
    return _store_monitoring_table(warehouse.FACT_COMPLETENESS, summary).drop(
        "measured_at"
    )


def null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the null rate of every silver column per snapshot."""
    null_counts = metrics.compute_null_counts(
        clean_tables(Landing(spark, folder).raw_tables())
    )
    return _store_monitoring_table(
        monitoring.NULL_RATES, metrics.compute_null_rates(null_counts)
    )


def dq_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the alert threshold breaches for drop rates, row counts and null rates."""
    landing = Landing(spark, folder)
    raw_tables = landing.raw_tables()
    breaches = metrics.find_threshold_breaches(
        metrics.compute_row_counts(raw_tables, "raw_row_count"),
        metrics.compute_null_counts(clean_tables(raw_tables)),
        landing.table("dq_thresholds"),
    )
    return _store_monitoring_table(monitoring.BREACHES, breaches)


def _store_monitoring_table(name: str, df: DataFrame) -> DataFrame:
    table = Lake.scratch(df.sparkSession).monitoring(name)
    table.overwrite(df)
    return table.read()


def _build_lake_with_registry(landing: Landing) -> Lake:
    lake = Lake.scratch(landing.spark)
    Registry(lake).record(landing.table("registry_events"))
    return lake


def _build_lake_with_gold(landing: Landing) -> Lake:
    lake = Lake.scratch(landing.spark)
    silver.store_silver(
        lake, {table: landing.raw(table) for table in ("listings", "calendar")}
    )
    build_gold(lake, landing.table("cities"))
    return lake
