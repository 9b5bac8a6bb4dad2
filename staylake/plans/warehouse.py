"""Build the warehouse models and run data tests on the stored star schema."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.plans.concurrency import run_concurrently
from staylake.plans.gold import read_gold_tables
from staylake.sources.lake import Lake
from staylake.sources.scope import Scope, filter_to_scope
from staylake.sources.scratch import cached
from staylake.warehouse import data_tests, marts
from staylake.warehouse.enriched import (
    enriched_from_star,
    with_hosts_and_locations,
    with_properties,
)
from staylake.warehouse.staging import build_staging_models

NEIGHBOURHOOD_MART = "mart_neighbourhood_summary"
HOST_MART = "mart_host_performance"
FACT_COMPLETENESS = "dq_metrics_summary"
TEST_RESULTS = "data_test_results"


@dataclass(frozen=True)
class Model:
    """A warehouse model, queryable in the session as ``name``."""

    name: str
    schema_name: str
    materialized: str
    rows: DataFrame


def register_views(lake: Lake) -> dict[str, Model]:
    """Register the gold tables as ``gold_<table>``, along with the staging and enriched views."""
    gold_tables = read_gold_tables(lake)
    for table, df in gold_tables.items():
        df.createOrReplaceTempView(f"gold_{table}")
    staging = build_staging_models(gold_tables)
    enriched = enriched_from_star(
        staging["stg_fact_listings"],
        staging["stg_dim_property"],
        staging["stg_dim_host"],
        staging["stg_dim_location"],
    )
    views = [
        *(Model(name, "staging", "view", df) for name, df in staging.items()),
        Model("int_listing_enriched", "intermediate", "view", enriched),
    ]
    return {view.name: _register_model(view) for view in views}


def run_models(lake: Lake, snapshots: Scope | None = None) -> list[Model]:
    """Register the six views, and materialize the two marts and the monitoring table.

    These tables have no cross-snapshot dependencies, so only the given ``snapshots`` are read and
    overwritten. If omitted, the tables are fully rebuilt. The marts share their largest join,
    between facts and properties.
    """
    views = register_views(lake)

    def read_view(name: str) -> DataFrame:
        return filter_to_scope(views[name].rows, snapshots)

    def materialize(name: str, schema_name: str, df: DataFrame) -> Model:
        table = (
            lake.monitoring(name) if schema_name == "monitoring" else lake.mart(name)
        )
        table.replace(df, snapshots)
        return _register_model(Model(name, schema_name, "table", table.read()))

    facts = read_view("stg_fact_listings")
    hosts = read_view("stg_dim_host")
    joined = with_properties(facts, read_view("stg_dim_property"))
    with cached(joined.select(*marts.LISTING_COLUMNS)) as listings:
        enriched = with_hosts_and_locations(
            listings, hosts, read_view("stg_dim_location")
        )
        table_specs = [
            (NEIGHBOURHOOD_MART, "gold", marts.build_neighbourhood_mart(enriched)),
            (HOST_MART, "gold", marts.build_host_mart(listings, hosts)),
            (FACT_COMPLETENESS, "monitoring", marts.compute_fact_completeness(facts)),
        ]
        table_models = run_concurrently(
            lake.spark, [partial(materialize, *spec) for spec in table_specs]
        )
    return [*views.values(), *table_models]


def run_data_tests(lake: Lake) -> bool:
    """Run all data tests on the star schema, write the results, and return whether all passed."""
    results_table = lake.monitoring(TEST_RESULTS)
    results_table.overwrite(
        data_tests.results(build_staging_models(read_gold_tables(lake)))
    )
    return results_table.read().filter(~F.col("passed")).isEmpty()


def _register_model(model: Model) -> Model:
    model.rows.createOrReplaceTempView(model.name)
    return model
