"""Command-line interface. Each job is a subcommand that reports to the scheduler by exit status."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from staylake import catalog
from staylake.analytics.reviews import estimate_distinct_counts
from staylake.gold.pricing import calendar_prices
from staylake.ingestion import inventory
from staylake.ingestion.discovery import DEFAULT_BASE_URL
from staylake.ingestion.marks import STAGES, status_counts
from staylake.ingestion.registry import Registry
from staylake.operators.snapshots import dated
from staylake.plans import (
    gold,
    history,
    ingest,
    monitoring,
    refresh,
    schemas,
    silver,
    warehouse,
)
from staylake.plans.concurrency import run_concurrently
from staylake.schema import TABLES
from staylake.session import build_session
from staylake.sources.lake import Lake
from staylake.sources.landing import Landing
from staylake.sources.objects import list_objects
from staylake.sources.pieces import read_mirrored_pieces
from staylake.sources.scope import Scope, filter_to_scope
from staylake.streaming import jobs as streams
from staylake.streaming.files import read_input_stream, drain

EXIT_FAILURE = 1

_MAX_DISPLAY_ROWS = 200
_STREAMS = [
    "silver",
    "prices",
    "neighbourhoods",
    "history",
    "registry",
    "weekly-reviews",
]


class Commands:
    """Subcommand handlers. A handler returns False for a failure that is not a program error."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    def ingest(self) -> None:
        """Download the published snapshots that aren't in the lake yet."""
        options = self.options
        report = ingest.ingest(
            self._lake,
            self._cities,
            self._pieces,
            pages=None if options.dates else self._landing.table("index_pages"),
            dates=options.dates,
            base_url=options.base_url,
        )
        self._deliver(report)

    def upload(self) -> None:
        """Copy downloaded snapshots into the bronze layer."""
        self._deliver(ingest.upload(self._lake, self._cities))

    def land(self) -> None:
        """Load the source files into string-typed tables, regardless of their headers."""
        lake, chunks = self._lake, self._pieces
        load_tasks = [
            partial(ingest.land_pieces, lake, chunks, table) for table in TABLES
        ]
        run_concurrently(self.spark, load_tasks)

    def silver(self) -> None:
        """Clean the bronze CSV files and load them into the silver layer."""
        loaded = silver.load_silver_from_bronze(self._lake, self._snapshots)
        self._deliver(loaded.select(silver.read_quality_metrics(self._lake)))

    def gold(self) -> None:
        """Build the star schema from the silver layer."""
        built = gold.build_gold(self._lake, self._cities, self._snapshots)
        print(f"built {len(built)} snapshots")

    def models(self) -> None:
        """Build the warehouse models from the star schema."""
        for model in warehouse.run_models(self._lake, self._snapshots):
            print(f"{model.schema_name}.{model.name} ({model.materialized})")

    def history(self) -> None:
        """Update the property history, the current listings and the review ledger."""
        history.update_histories(self._lake, self._snapshots)

    def test(self) -> bool:
        """Run the data tests, and fail if any test fails."""
        passed = warehouse.run_data_tests(self._lake)
        _show(self._lake.monitoring(warehouse.TEST_RESULTS).read())
        return passed

    def monitor(self) -> bool:
        """Compute data quality metrics for the silver layer, and fail if an alert rule is breached."""
        rules = self._landing.table("dq_thresholds")
        monitoring.monitor_silver(self._lake, rules, self._snapshots)
        breaches = self._lake.monitoring(monitoring.BREACHES).read(self._snapshots)
        self._deliver(breaches)
        return breaches.isEmpty()

    def sketch(self) -> None:
        """Update the silver review HLL sketches and estimate distinct reviewers from all sketches."""
        reviews = self._lake.silver("reviews").read(self._snapshots)
        sketches = monitoring.update_review_sketches(
            self._lake, reviews, self._snapshots
        )
        self._deliver(estimate_distinct_counts(sketches))

    def refresh(self) -> bool:
        """Process the registry's pending snapshots through the silver and gold layers."""
        progress = refresh.refresh_pending(
            self._lake,
            self._cities,
            self._landed_tables,
            with_models=self.options.with_models,
            alert_rules=self._alert_rules,
        )
        print(
            f"cleaned {len(progress.cleaned)} snapshots, completed {len(progress.completed)}"
        )
        for rejection in progress.refusals:
            print(rejection, file=sys.stderr)
        return not progress.refusals

    def rebuild(self) -> bool:
        """Rebuild every layer for every snapshot, and fail if any data test fails."""
        raw_tables = self._landed_tables
        rules = self._alert_rules
        return refresh.refresh_all(
            self._lake, self._cities, raw_tables, alert_rules=rules
        )

    def reload(self) -> None:
        """Reprocess the landed snapshot tables that have late-arriving records."""
        reloaded = silver.reload_changed(self._lake, self._landing.raw_tables())
        self._deliver(reloaded.select(silver.read_quality_metrics(self._lake)))

    def quarantine(self) -> None:
        """Quarantine the landed rows rejected during cleaning, with their rejection reasons."""
        raw_tables = self._landing.raw_tables()
        scoped_tables = {
            table: filter_to_scope(df, self._snapshots)
            for table, df in raw_tables.items()
        }
        silver.quarantine_rejected(self._lake, scoped_tables)

    def status(self) -> None:
        """Count the registered snapshots by status, or list each with its stage timestamps."""
        state = Registry(self._lake).state()
        report = state if self.options.entries else status_counts(state)
        self._deliver(report.orderBy(*report.columns))

    def mark(self) -> None:
        """Set snapshot status manually. Marking a snapshot as uploaded causes it to be reloaded."""
        registry = Registry(self._lake)
        registry.mark(self._snapshots, self.options.stage)
        _show(self._snapshots.select(registry.publish()))

    def inventory(self) -> bool:
        """Count the lake's files, and fail if a table expected by the registry has no files."""
        files = list_objects(self.spark, self._lake.root)
        objects = inventory.classify_objects(files, inventory.LAKE_LAYOUT)
        missing = inventory.find_missing_tables(
            dated(Registry(self._lake).state()), objects
        )
        self._deliver(inventory.folder_totals(objects), "folders")
        self._deliver(missing, "missing")
        return missing.isEmpty()

    def sql(self) -> None:
        """Run a Spark SQL statement over the lake's tables, models, metrics and registry."""
        schemas.register_lake(self._lake)
        schemas.register_foreign_tables(self.spark, self.options.lake)
        self._deliver(self.spark.sql(self.options.statement))

    def stream(self) -> None:
        """Incrementally update tables from Parquet files arriving in the inbox folder."""
        writers = self._stream_writers(self.options.name)
        if not self.options.every:
            run_concurrently(self.spark, [partial(drain, writer) for writer in writers])
            return
        for writer in writers:
            writer.trigger(processingTime=self.options.every).start()
        self.spark.streams.awaitAnyTermination()

    def query(self) -> None:
        """Run a named query over the landing folder."""
        self._deliver(
            catalog.get_all_queries()[self.options.name](
                self.spark, self.options.landing
            )
        )

    def _deliver(self, df: DataFrame, subdir: str = "") -> None:
        if self.options.output:
            df.write.parquet(f"{self.options.output}/{subdir}")
        else:
            _show(df)

    @cached_property
    def _lake(self) -> Lake:
        return Lake(self.spark, self.options.lake)

    @cached_property
    def _landing(self) -> Landing:
        return Landing(self.spark, self.options.landing)

    @property
    def _cities(self) -> DataFrame:
        return self._landing.table("cities")

    @property
    def _alert_rules(self) -> DataFrame | None:
        return (
            self._landing.table("dq_thresholds")
            if self._landing.has("dq_thresholds")
            else None
        )

    @property
    def _pieces(self) -> DataFrame:
        if self.options.mirror:
            return read_mirrored_pieces(
                self.spark, self.options.mirror, self.options.base_url
            )
        return self._landing.table("source_files")

    @property
    def _landed_tables(self) -> dict[str, DataFrame] | None:
        return self._landing.raw_tables() if self.options.source == "landing" else None

    @property
    def _snapshots(self) -> Scope | None:
        selected = self.options.snapshot
        if not selected:
            return None
        return Scope.snapshots(
            *((city, date.fromisoformat(date_str)) for city, date_str in selected)
        )

    def _stream_writers(self, name: str) -> list[DataStreamWriter]:
        """Build the writers for the named streaming job.

        The three silver streams run in one process because they share a metrics table.
        """
        lake, options = self._lake, self.options

        def read_stream(table: str) -> DataFrame:
            return read_input_stream(
                self.spark, f"{options.inbox}/{table}", table, options.max_bytes
            )

        match name:
            case "silver":
                return [
                    streams.silver_stream(lake, read_stream(f"raw_{table}"), table)
                    for table in TABLES
                ]
            case "prices":
                return [streams.price_stream(lake, read_stream("raw_calendar"))]
            case "neighbourhoods":
                return [
                    streams.neighbourhood_stream(
                        lake, read_stream("raw_listings"), self._cities
                    )
                ]
            case "history":
                prices = calendar_prices(lake.silver("calendar").read())
                return [
                    streams.history_stream(lake, read_stream("raw_listings"), prices)
                ]
            case "registry":
                return [streams.registry_stream(lake, read_stream("registry_events"))]
            case "weekly-reviews":
                return [streams.weekly_review_stream(lake, read_stream("raw_reviews"))]
        raise ValueError(f"{name!r} is not one of {_STREAMS}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_queries()
        return 0
    spark = SparkSession.getActiveSession() or build_session(
        f"staylake {options.command}"
    )
    try:
        result = getattr(Commands(spark, options), options.command)()
    except (silver.RejectedFilesError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return EXIT_FAILURE
    return EXIT_FAILURE if result is False else 0


_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--landing": {
        "required": True,
        "help": "folder of the input tables, such as cities.parquet",
    },
    "--mirror": {"help": "folder that mirrors the publisher's files"},
    "--base-url": {"default": DEFAULT_BASE_URL, "help": "start of the files' urls"},
    "--snapshot": {
        "nargs": 2,
        "action": "append",
        "metavar": ("CITY", "DATE"),
        "help": "work on this snapshot only; may be repeated",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet (default: print a part)"
    },
    "--with-models": {
        "action": "store_true",
        "help": "also update the marts and histories",
    },
    "--source": {
        "choices": ["bronze", "landing"],
        "default": "bronze",
        "help": "take raw records from the lake's CSV files or from the landed tables",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="staylake", description="Load and query a rental data lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, *shared_flags: str) -> ArgumentParser:
        summary = getattr(Commands, name).__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for flag in shared_flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    ingest_parser = add_command(
        "ingest", "--lake", "--landing", "--mirror", "--base-url", "--output"
    )
    ingest_parser.add_argument(
        "--dates", nargs="+", default=[], help="try these instead of the pages"
    )
    add_command("upload", "--lake", "--landing", "--output")
    add_command("land", "--lake", "--landing", "--mirror", "--base-url")
    add_command("silver", "--lake", "--snapshot", "--output")
    add_command("gold", "--lake", "--landing", "--snapshot")
    add_command("models", "--lake", "--snapshot")
    add_command("history", "--lake", "--snapshot")
    add_command("test", "--lake")
    add_command("monitor", "--lake", "--landing", "--snapshot", "--output")
    add_command("sketch", "--lake", "--snapshot", "--output")
    add_command("refresh", "--lake", "--landing", "--source", "--with-models")
    add_command("rebuild", "--lake", "--landing", "--source")
    add_command("reload", "--lake", "--landing", "--output")
    add_command("quarantine", "--lake", "--landing", "--snapshot")
    status_parser = add_command("status", "--lake", "--output")
    status_parser.add_argument(
        "--entries", action="store_true", help="list every snapshot"
    )
    mark_parser = add_command("mark", "--lake")
    mark_parser.add_argument("stage", choices=STAGES)
    mark_parser.add_argument("--snapshot", required=True, **_OPTIONS["--snapshot"])
    add_command("inventory", "--lake", "--output")
    add_command("sql", "--lake", "--output").add_argument("statement")
    stream_parser = add_command("stream", "--lake", "--landing")
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="has a folder for each input table"
    )
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '10 minutes'"
    )
    stream_parser.add_argument(
        "--max-bytes", type=int, help="most bytes of files to take in one batch"
    )
    query_parser = add_command("query", "--landing", "--output")
    query_parser.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _list_queries() -> None:
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
