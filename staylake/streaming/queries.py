"""Queries that stream a landing folder into a new scratch lake and return the final table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylake.gold.landed import read_prices
from staylake.operators.snapshots import dated
from staylake.plans.concurrency import run_concurrently
from staylake.plans.history import PROPERTY_HISTORY
from staylake.plans.silver import read_quality_metrics
from staylake.plans.warehouse import NEIGHBOURHOOD_MART
from staylake.schema import TABLES
from staylake.sources.lake import Lake
from staylake.sources.landing import Landing
from staylake.sources.scratch import checkpointed
from staylake.streaming import jobs
from staylake.streaming.replay import StreamBuilder, replay


def stream_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the three raw tables into silver, and return the quality metrics."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)

    def stream_table(table: str) -> None:
        _replay_raw(landing, table, partial(jobs.silver_stream, lake, table=table))

    run_concurrently(spark, [partial(stream_table, table) for table in TABLES])
    return read_quality_metrics(lake)


def stream_price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw calendar, and return each listing's median price per snapshot."""
    lake = Lake.scratch(spark)
    _replay_raw(Landing(spark, folder), "calendar", partial(jobs.price_stream, lake))
    return lake.gold(jobs.CALENDAR_PRICES).read()


def stream_neighbourhood_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw listings, and return the neighbourhood mart."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    stream = partial(jobs.neighbourhood_stream, lake, cities=landing.table("cities"))
    _replay_raw(landing, "listings", stream)
    return lake.mart(NEIGHBOURHOOD_MART).read()


def stream_property_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw listings, including out-of-order snapshots, and return the property history."""
    lake = Lake.scratch(spark)
    stream = partial(
        jobs.history_stream, lake, prices=checkpointed(read_prices(spark, folder))
    )
    _replay_raw(Landing(spark, folder), "listings", stream)
    return lake.versions(PROPERTY_HISTORY).read()


def stream_registry_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the registry events in the order they were sent, and return the registry state."""
    lake = Lake.scratch(spark)
    events = Landing(spark, folder).table("registry_events")
    replay(events, "registry_events", ["event_id"], partial(jobs.registry_stream, lake))
    return dated(lake.registry("state").read())


def stream_weekly_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw reviews, and return counts per city and week of the review date."""
    lake = Lake.scratch(spark)
    _replay_raw(
        Landing(spark, folder), "reviews", partial(jobs.weekly_review_stream, lake)
    )
    return lake.history(jobs.WEEKLY_REVIEWS).read()


def _replay_raw(landing: Landing, table: str, stream: StreamBuilder) -> None:
    raw_table_name = f"raw_{table}"
    replay(
        landing.table(raw_table_name), raw_table_name, ["landed_at", "row_id"], stream
    )
