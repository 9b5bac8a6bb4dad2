"""Declarative data tests for the staging models. All tests on a model share a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.gold.pricing import PRICE_TIERS
from staylake.operators.frames import union_all
from staylake.operators.joins import skew_join
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.literals import text_frame
from staylake.warehouse.staging import STAGING_MODELS

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"

_TEST_KEY = ["model", "column_name", "test"]
_FAILING_VALUE_KEY = [*_TEST_KEY, "within", "failing_value"]


@dataclass(frozen=True)
class DataTest:
    """A data quality check on one column. Nulls fail only ``not_null``.

    Attributes:
        accepted: The values allowed by ``accepted_values``.
        per_snapshot: Check ``unique`` within each snapshot, for keys that recur by design.
    """

    model: str
    column: str
    kind: str
    accepted: Sequence[str] = ()
    per_snapshot: bool = False

    def __post_init__(self) -> None:
        if self.kind not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES):
            raise ValueError(f"unknown kind of data test: {self.kind!r}")

    def suspects(self) -> Column:
        """Return a predicate matching failing rows or, for ``unique``, all non-null candidates."""
        value = F.col(self.column)
        if self.kind == ACCEPTED_VALUES:
            return value.isNotNull() & ~value.isin(*self.accepted)
        return value.isNull() if self.kind == NOT_NULL else value.isNotNull()


SUITE = (
    DataTest("stg_fact_listings", "fact_key", NOT_NULL),
    DataTest("stg_fact_listings", "fact_key", UNIQUE),
    DataTest("stg_fact_listings", "listing_id", NOT_NULL),
    DataTest("stg_fact_listings", "neighbourhood", NOT_NULL),
    DataTest("stg_dim_property", "property_key", NOT_NULL),
    DataTest("stg_dim_property", "property_key", UNIQUE),
    DataTest("stg_dim_property", "listing_id", NOT_NULL),
    DataTest("stg_dim_property", "price_tier", ACCEPTED_VALUES, accepted=PRICE_TIERS),
    DataTest("stg_dim_host", "host_key", NOT_NULL),
    DataTest("stg_dim_host", "host_key", UNIQUE, per_snapshot=True),
    DataTest("stg_dim_host", "host_id", NOT_NULL),
    DataTest("stg_dim_location", "location_key", NOT_NULL),
    DataTest("stg_dim_location", "location_key", UNIQUE, per_snapshot=True),
    DataTest("stg_dim_location", "neighbourhood", NOT_NULL),
)


def results(
    models: Mapping[str, DataFrame], suite: Sequence[DataTest] = SUITE
) -> DataFrame:
    """Return one row per test with its ``failures`` count and a ``passed`` flag.

    ``not_null`` counts rows. The other test types count distinct failing values.
    """
    candidates = _find_failure_candidates(models, suite)
    weight = F.when(F.col("test") == NOT_NULL, F.col("rows")).otherwise(1)
    failures = (
        _find_failing_values(candidates)
        .groupBy(*_TEST_KEY)
        .agg(F.sum(weight).alias("failures"))
    )
    test_keys = [(test.model, test.column, test.kind) for test in suite]
    return (
        text_frame(candidates.sparkSession, _TEST_KEY, test_keys)
        .join(failures, _TEST_KEY, "left")
        .fillna({"failures": 0})
        .withColumn("passed", F.col("failures") == 0)
    )


def find_failing_rows(
    models: Mapping[str, DataFrame], suite: Sequence[DataTest] = SUITE
) -> DataFrame:
    """Return each test's failing rows, identified by snapshot and ``member``."""
    candidates = _find_failure_candidates(models, suite)
    is_unique_test = F.col("test") == UNIQUE
    duplicates = _find_failing_values(candidates.filter(is_unique_test))
    return (
        skew_join(candidates, duplicates, _FAILING_VALUE_KEY, "left")
        .filter(~is_unique_test | F.col("rows").isNotNull())
        .select(*_TEST_KEY, *SNAPSHOT_KEY, "member", "failing_value")
    )


def _find_failing_values(candidates: DataFrame) -> DataFrame:
    value_counts = candidates.groupBy(*_FAILING_VALUE_KEY).agg(
        F.count("*").alias("rows")
    )
    return value_counts.filter((F.col("test") != UNIQUE) | (F.col("rows") > 1))


def _find_failure_candidates(
    models: Mapping[str, DataFrame], suite: Sequence[DataTest]
) -> DataFrame:
    def find_model_candidates(model: str) -> DataFrame:
        checks = F.array(
            *(_build_failure_struct(test) for test in suite if test.model == model)
        )
        row_key = F.col(STAGING_MODELS[model].member).cast("string").alias("member")
        return (
            models[model]
            .select(*SNAPSHOT_KEY, row_key, F.inline(checks))
            .filter("suspect")
        )

    return union_all(
        map(find_model_candidates, dict.fromkeys(test.model for test in suite))
    )


def _build_failure_struct(test: DataTest) -> Column:
    uniqueness_scope = (
        F.concat_ws("/", *SNAPSHOT_KEY) if test.per_snapshot else F.lit("")
    )
    return F.struct(
        F.lit(test.model).alias("model"),
        F.lit(test.column).alias("column_name"),
        F.lit(test.kind).alias("test"),
        uniqueness_scope.alias("within"),
        F.col(test.column).cast("string").alias("failing_value"),
        test.suspects().alias("suspect"),
    )
