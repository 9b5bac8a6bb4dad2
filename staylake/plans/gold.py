"""Build and write the gold star schema from the silver layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from staylake.gold import star
from staylake.gold.pricing import calendar_prices
from staylake.plans.concurrency import run_concurrently
from staylake.sources.lake import Lake
from staylake.sources.scope import Scope
from staylake.sources.scratch import cached


def build_gold(lake: Lake, cities: DataFrame, snapshots: Scope | None = None) -> Scope:
    """Write the five gold tables for the given snapshots, or for all of silver by default.

    Returns the snapshots that have clean listings. No rows are written for the others.
    """
    listings = lake.silver("listings").read(snapshots)
    prices = None
    if lake.silver("calendar").exists():
        prices = calendar_prices(lake.silver("calendar").read(snapshots))

    with cached(
        star.build_listing_grain(listings, prices, cities, arranged=True)
    ) as grain:
        write_steps = [
            partial(
                lake.gold(table).replace,
                df,
                snapshots,
                arranged=table in star.GRAIN_TABLES,
            )
            for table, df in star.build_star_tables(listings, grain, cities).items()
        ]
        built_scope, *_ = run_concurrently(
            lake.spark, [partial(Scope.of, listings), *write_steps]
        )
    return built_scope


def read_gold_tables(lake: Lake) -> dict[str, DataFrame]:
    """Read all snapshots of the five gold tables, keyed by table name."""
    return {table: lake.gold(table).read() for table in star.GOLD_TABLES}
