"""Refresh a lake in full, or incrementally for the snapshots pending in the registry."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from staylake.ingestion.marks import COMPLETE, PROCESSED, UPLOADED
from staylake.ingestion.registry import Registry
from staylake.plans.concurrency import run_concurrently
from staylake.plans.gold import build_gold
from staylake.plans.history import rebuild_history, update_histories
from staylake.plans.monitoring import monitor_silver
from staylake.plans.silver import (
    FileRejection,
    RejectedFilesError,
    load_silver,
    load_silver_from_bronze,
)
from staylake.plans.warehouse import run_data_tests, run_models
from staylake.schema import SNAPSHOT_KEY
from staylake.sources.lake import Lake
from staylake.sources.scope import Scope, filter_to_scope


@dataclass(frozen=True)
class RefreshResult:
    """The snapshots that a run ``cleaned`` and ``completed``, and the files it rejected."""

    cleaned: Scope
    completed: Scope
    refusals: Sequence[FileRejection]


def refresh_all(
    lake: Lake,
    cities: DataFrame,
    raw_tables: Mapping[str, DataFrame] | None = None,
    *,
    alert_rules: DataFrame | None = None,
) -> bool:
    """Rebuild every layer from ``raw_tables``, or from the lake's bronze files if omitted.

    A failed stage stops its downstream stages. Data test failures are non-blocking; returns
    whether all tests passed. Null rates and breaches of ``alert_rules`` are also written.
    """
    _load_silver_snapshots(lake, raw_tables, None)
    monitoring_task = partial(monitor_silver, lake, alert_rules)
    run_concurrently(lake.spark, [partial(build_gold, lake, cities), monitoring_task])
    history_task = partial(rebuild_history, lake, lake.gold("dim_property").read())
    tests_passed, *_ = run_concurrently(
        lake.spark,
        [partial(run_data_tests, lake), partial(run_models, lake), history_task],
    )
    return tests_passed


def refresh_pending(
    lake: Lake,
    cities: DataFrame,
    raw_tables: Mapping[str, DataFrame] | None = None,
    *,
    with_models: bool = False,
    alert_rules: DataFrame | None = None,
) -> RefreshResult:
    """Promote uploaded snapshots to silver and processed ones to gold, and update their status.

    Each stage overwrites a snapshot's existing output before updating its status, so rerunning
    after an interruption finishes the load. A snapshot that lacks a stage's input, or has a
    rejected file, keeps its last status. The silver stage also writes the null rates and the
    breaches of ``alert_rules``.

    With ``with_models``, a snapshot is complete only once the marts and histories are updated too.
    """
    registry = Registry(lake)
    try:
        loaded, rejections = (
            _load_silver_snapshots(lake, raw_tables, registry.snapshots_in(UPLOADED)),
            [],
        )
    except RejectedFilesError as error:
        loaded, rejections = error.loaded, error.refusals
    cleaned = loaded.project(SNAPSHOT_KEY)
    if cleaned:
        monitor_silver(lake, alert_rules, cleaned)
    registry.mark(cleaned, PROCESSED)

    completed = build_gold(lake, cities, registry.snapshots_in(PROCESSED))
    if with_models and completed:
        update_tasks = [
            partial(update, lake, completed)
            for update in (run_models, update_histories)
        ]
        run_concurrently(lake.spark, update_tasks)
    registry.mark(completed, COMPLETE)
    registry.publish()
    return RefreshResult(cleaned, completed, rejections)


def _load_silver_snapshots(
    lake: Lake, raw_tables: Mapping[str, DataFrame] | None, snapshots: Scope | None
) -> Scope:
    if raw_tables is None:
        return load_silver_from_bronze(lake, snapshots)
    return load_silver(
        lake,
        {table: filter_to_scope(df, snapshots) for table, df in raw_tables.items()},
    )
