"""Streaming jobs. Each takes a streaming DataFrame and returns a writer to start or drain.

Lateness is unbounded: a record may arrive months after its snapshot and still replace a stored
one. A watermark therefore cannot evict state, so state that grows with the input is kept in lake
tables, and each micro-batch processes only the snapshots or key buckets that it affects.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staylake.functions.dates import utc_now
from staylake.gold import star
from staylake.gold.pricing import deduplicated_prices, with_gold_price
from staylake.ingestion.marks import compact_events
from staylake.ingestion.registry import Registry
from staylake.operators.histograms import ROW_COUNT_COLUMN, Histogram
from staylake.plans.history import PROPERTY_HISTORY, replace_versions
from staylake.plans.silver import INGESTED_AT, store_metrics
from staylake.plans.warehouse import NEIGHBOURHOOD_MART
from staylake.schema import SNAPSHOT_KEY
from staylake.silver.cleaning import (
    deduplicate_for_write,
    compute_id_histogram,
    raw_histogram,
    parse_valid_rows,
    deduplicate,
)
from staylake.sources.lake import Lake
from staylake.sources.scope import Scope
from staylake.sources.scratch import checkpointed
from staylake.sources.table import MergeFn
from staylake.streaming import review_tallies
from staylake.streaming.files import for_each_batch
from staylake.streaming.state import BatchLog, RunningCounts
from staylake.warehouse.enriched import enrich_listings_with_hosts
from staylake.warehouse.marts import build_neighbourhood_mart

CALENDAR_PRICES = "calendar_prices"
WEEKLY_REVIEWS = "weekly_reviews"

# Number of hash buckets for cross-snapshot state. Must not change after a stream's first run.
STATE_BUCKETS = 32


def silver_stream(lake: Lake, raw: DataFrame, table: str) -> DataStreamWriter:
    """Incrementally update one silver table and its quality metrics."""
    stream_name = f"silver_{table}"
    running_counts = RunningCounts(
        lake.stream_table(stream_name, "receipts", []), SNAPSHOT_KEY, "raw_row_count"
    )

    def merge_keep_first(
        histogram: Histogram, existing: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        combined = existing.unionByName(incoming, allowMissingColumns=True)
        return deduplicate_for_write(
            combined, table, compute_id_histogram(existing, table) + histogram
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Every action on a micro-batch scans all its rows and columns, so count it only once.
        histogram = raw_histogram(batch_df, table)
        batch_counts = histogram.tallies(lake.spark)
        silver = lake.silver(table)
        scope = Scope.of(batch_counts)
        incoming = parse_valid_rows(batch_df, table).withColumn(INGESTED_AT, utc_now())
        # Only snapshots merged with existing rows need staging, so write new ones separately.
        existing_scope = silver.stored_among(scope)
        new_scope = scope - existing_scope
        for snapshots in (
            [existing_scope, new_scope] if existing_scope and new_scope else [scope]
        ):
            merge_fn = partial(merge_keep_first, histogram.within(snapshots))
            silver.update(
                snapshots.select(incoming), snapshots, merge_fn, arranged=True
            )
        raw_counts = scope.select(
            running_counts.add(batch_counts, batch_id, weight=ROW_COUNT_COLUMN)
        )
        store_metrics(
            lake, raw_counts.withColumn("table_name", F.lit(table)), {table: scope}
        )

    return for_each_batch(raw, lake, stream_name, process_batch)


def price_stream(lake: Lake, raw_calendar: DataFrame) -> DataStreamWriter:
    """Incrementally update median calendar prices, recomputing only the listings in each batch."""
    listing_key = [*SNAPSHOT_KEY, "listing_id"]
    batch_log = BatchLog(
        lake.stream_table(CALENDAR_PRICES, "received", SNAPSHOT_KEY), "calendar"
    )
    calendar = parse_valid_rows(raw_calendar, "calendar")
    calendar = calendar.select(*listing_key, "date", "row_id", "available", "price")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings = checkpointed(batch_df.select(*listing_key).distinct())
        scope = Scope.of(listings)
        logged_rows = batch_log.add(batch_df, batch_id, scope).join(
            listings, listing_key, "left_semi"
        )
        prices = deduplicated_prices(logged_rows).filter(F.col("priced_days") > 0)
        lake.gold(CALENDAR_PRICES).update(prices, scope, _upsert_by(listings))

    return for_each_batch(calendar, lake, CALENDAR_PRICES, process_batch)


def neighbourhood_stream(
    lake: Lake, raw_listings: DataFrame, cities: DataFrame
) -> DataStreamWriter:
    """Incrementally update the neighbourhood mart."""
    batch_log = BatchLog(
        lake.stream_table(NEIGHBOURHOOD_MART, "received", SNAPSHOT_KEY), "listings"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scope = Scope.of(batch_df)
        listings = deduplicate(batch_log.add(batch_df, batch_id, scope), "listings")
        mart = build_neighbourhood_mart(
            enrich_listings_with_hosts(listings, cities=cities)
        )
        lake.mart(NEIGHBOURHOOD_MART).replace(mart, scope)

    return for_each_batch(
        _prepare_listings(raw_listings), lake, NEIGHBOURHOOD_MART, process_batch
    )


def history_stream(
    lake: Lake, raw_listings: DataFrame, prices: DataFrame, buckets: int = STATE_BUCKETS
) -> DataStreamWriter:
    """Incrementally update the property history, using ``prices`` from a static calendar."""
    batch_log = BatchLog(
        lake.stream_table(PROPERTY_HISTORY, "received", ["bucket"]), "listings"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        priced = with_gold_price(batch_df, Scope.of(batch_df).select(prices)).drop(
            "listed_price"
        )
        priced = checkpointed(_with_bucket(priced, ["id"], buckets))
        logged_rows = batch_log.add(priced, batch_id, Scope.of(priced, ["bucket"]))
        listing_snapshots = deduplicate(
            logged_rows.join(priced, "id", "left_semi"), "listings"
        )
        replace_versions(
            lake,
            star.build_property_dimension(star.build_listing_grain(listing_snapshots)),
        )

    return for_each_batch(
        _prepare_listings(raw_listings), lake, PROPERTY_HISTORY, process_batch
    )


def registry_stream(lake: Lake, marks: DataFrame) -> DataStreamWriter:
    """Incrementally update the registry from events that may be duplicated or out of order.

    Spark's state store holds two events per snapshot and stage, regardless of how many arrive.
    """
    registry = Registry(lake)

    def process_batch(updated_events: DataFrame, _: int) -> None:
        registry.record(updated_events)
        registry.publish()

    return for_each_batch(compact_events(marks), lake, "registry", process_batch)


def weekly_review_stream(
    lake: Lake, raw_reviews: DataFrame, buckets: int = STATE_BUCKETS
) -> DataStreamWriter:
    """Incrementally update review counts per city and week of the review date."""
    state_table = lake.stream_table(WEEKLY_REVIEWS, "tallies", ["bucket"])
    running_counts = RunningCounts(
        state_table, ["bucket", *review_tallies.REVIEW_KEY], "deliveries"
    )
    deliveries = _with_bucket(
        review_tallies.deliveries(raw_reviews), review_tallies.WEEK_KEY, buckets
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weeks = checkpointed(batch_df.select(*review_tallies.WEEK_KEY).distinct())
        reviews = running_counts.add(batch_df, batch_id).join(
            weeks, weeks.columns, "left_semi"
        )
        counts = review_tallies.compute_weekly_counts(reviews)
        city_scope = Scope.of(weeks, ["city_slug"])
        lake.history(WEEKLY_REVIEWS).update(counts, city_scope, _upsert_by(weeks))

    return for_each_batch(deliveries, lake, WEEKLY_REVIEWS, process_batch)


def _with_bucket(rows: DataFrame, key: list[str], buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))


def _upsert_by(keys: DataFrame) -> MergeFn:
    """Return a merge function that replaces all rows matching ``keys`` with the incoming rows."""
    return lambda existing, incoming: existing.join(
        keys, keys.columns, "left_anti"
    ).unionByName(incoming)


def _prepare_listings(raw_listings: DataFrame) -> DataFrame:
    """Parse valid listings and drop the large ``description`` column, which no model reads."""
    return parse_valid_rows(raw_listings, "listings").drop("description")
