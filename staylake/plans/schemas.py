"""Register a lake's tables and models in the Spark catalog for SQL access."""

from __future__ import annotations

from pyspark.sql import SparkSession

from staylake.gold.star import GOLD_TABLES
from staylake.plans import history, monitoring, silver, warehouse
from staylake.schema import TABLES
from staylake.sources.foreign import foreign_gold, foreign_silver
from staylake.sources.lake import Lake
from staylake.sources.table import Table
from staylake.warehouse.enriched import enriched_sql
from staylake.warehouse.staging import STAGING_MODELS

_MARTS = [warehouse.NEIGHBOURHOOD_MART, warehouse.HOST_MART]
_LEDGERS = [history.CURRENT_LISTINGS, history.REVIEW_LEDGER]
_QUALITY_TABLES = [
    warehouse.FACT_COMPLETENESS,
    warehouse.TEST_RESULTS,
    silver.METRICS,
    silver.FILE_COLUMNS,
    silver.SCHEMA_DRIFT,
    monitoring.NULL_RATES,
    monitoring.BREACHES,
]


def register_lake(lake: Lake) -> list[str]:
    """Register the existing tables and their views in the Spark catalog, and return the names.

    Tables and views go into the schemas ``silver``, ``gold``, ``staging``, ``intermediate``,
    ``history``, ``monitoring`` and ``registry``. The current session can also use unqualified
    names. The tables are external, so dropping one deletes no data.
    """
    spark = lake.spark
    tables = {name: table for name, table in _tables(lake).items() if table.exists()}
    views = (
        _get_view_definitions()
        if all(f"gold.{name}" in tables for name in GOLD_TABLES)
        else {}
    )
    for name in tables | views:
        schema, unqualified_name = name.split(".")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        if name in tables:
            tables[name].register(name)
        else:
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {views[name]}")
        spark.table(name).createOrReplaceTempView(unqualified_name)
    return list(tables | views)


def register_foreign_tables(spark: SparkSession, root: str) -> None:
    """Register another pipeline's silver and gold tables as ``foreign_<table>`` temp views."""
    for reader, tables in ((foreign_silver, TABLES), (foreign_gold, GOLD_TABLES)):
        for table in tables:
            if (df := reader(spark, root, table)) is not None:
                df.createOrReplaceTempView(f"foreign_{table}")


def _tables(lake: Lake) -> dict[str, Table]:
    return {
        **{f"silver.{name}": lake.silver(name) for name in TABLES},
        **{f"gold.{name}": lake.gold(name) for name in GOLD_TABLES},
        **{f"gold.{name}": lake.mart(name) for name in _MARTS},
        f"history.{history.PROPERTY_HISTORY}": lake.versions(history.PROPERTY_HISTORY),
        **{f"history.{name}": lake.history(name) for name in _LEDGERS},
        **{f"monitoring.{name}": lake.monitoring(name) for name in _QUALITY_TABLES},
        **{f"registry.{name}": lake.registry(name) for name in ("marks", "state")},
    }


def _get_view_definitions() -> dict[str, str]:
    staging_views = {
        f"staging.{name}": model.sql("gold") for name, model in STAGING_MODELS.items()
    }
    return staging_views | {
        "intermediate.int_listing_enriched": enriched_sql("staging")
    }
