"""Staging models: filtered projections of the gold tables, exposed to analysts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StagingModel:
    """A view of a gold table that drops the ``hidden`` columns and rows with a null ``member``.

    ``member`` is the key column that identifies a row within its snapshot.
    """

    source: str
    member: str
    hidden: Sequence[str] = ()

    def build(self, gold_df: DataFrame) -> DataFrame:
        return gold_df.drop(*self.hidden).filter(F.isnotnull(self.member))

    def sql(self, gold_schema: str) -> str:
        """Return the SQL for this model over the catalog's gold table."""
        except_clause = f" EXCEPT ({', '.join(self.hidden)})" if self.hidden else ""
        return f"SELECT *{except_clause} FROM {gold_schema}.{self.source} WHERE {self.member} IS NOT NULL"


STAGING_MODELS = {
    "stg_dim_date": StagingModel(
        "dim_date", "date", hidden=["day_of_month", "week_of_year"]
    ),
    "stg_dim_host": StagingModel(
        "dim_host",
        "host_id",
        hidden=[
            "host_response_rate",
            "host_acceptance_rate",
            "host_is_superhost",
            "host_has_profile_pic",
            "host_identity_verified",
        ],
    ),
    "stg_dim_location": StagingModel("dim_location", "neighbourhood"),
    "stg_dim_property": StagingModel(
        "dim_property", "listing_id", hidden=["price", "amenities"]
    ),
    "stg_fact_listings": StagingModel("fact_listings", "listing_id", hidden=["price"]),
}


def build_staging_models(gold_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the five staging models from the five gold tables, both keyed by name."""
    return {
        name: model.build(gold_tables[model.source])
        for name, model in STAGING_MODELS.items()
    }
