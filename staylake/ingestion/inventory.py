"""Read-only audits of an object store, based on a listing of its keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.parsing import to_date
from staylake.gold.star import GOLD_TABLES
from staylake.ingestion.marks import COMPLETE, PROCESSED, STAGES, UPLOADED
from staylake.operators.frames import with_columns_no_pushdown
from staylake.operators.joins import skew_join
from staylake.schema import SNAPSHOT_KEY, TABLES
from staylake.sources.literals import text_frame

OTHER_LAYER = "other"

_FOLDER_KEY = ["layer", "table_name", *SNAPSHOT_KEY]
_CITY_AND_DATE = r"[^/]+/snapshot_date=\d{4}-\d{2}-\d{2}"
_PARQUET_FILE = r"[^/._][^/]*\.parquet"
_WRITE_ID = "[0-9a-f]{32}"

# Maps each layer to the load stage that populates it and the tables it contains.
LAYERS = {
    "bronze": (UPLOADED, TABLES),
    "silver": (PROCESSED, TABLES),
    "gold": (COMPLETE, GOLD_TABLES),
}


@dataclass(frozen=True)
class LayerPathSpec:
    """Path convention for a layer's data files.

    Attributes:
        key_pattern: Regex that matches a data file's full key and captures its table name.
        city_segment: 1-based path segment index of the city partition. The date partition is next.
        escaped: Whether the city partition value is percent-encoded (``%XX``).
    """

    key_pattern: str
    city_segment: int
    escaped: bool = False


# Layout of the object store listed in ``lake_objects``.
STORE_LAYOUT = {
    "bronze": LayerPathSpec(rf"raw/city={_CITY_AND_DATE}/([^/]+)\.csv", 2),
    "silver": LayerPathSpec(
        rf"cleaned/city={_CITY_AND_DATE}/([^/]+)/{_PARQUET_FILE}", 2
    ),
    "gold": LayerPathSpec(
        rf"star_schema/table=([^/]+)/city={_CITY_AND_DATE}/{_PARQUET_FILE}", 3
    ),
}
# Layout of the lake written by the jobs.
LAKE_LAYOUT = {
    "bronze": LayerPathSpec(
        rf"raw/city={_CITY_AND_DATE}/(?:file=)?(\w+)\.csv(?:\.gz|/.+)?", 2, True
    ),
    "silver": LayerPathSpec(
        rf"silver/([^/]+)/city_slug={_CITY_AND_DATE}/{_PARQUET_FILE}", 3, True
    ),
    "gold": LayerPathSpec(
        rf"gold/([^/]+)/city_slug={_CITY_AND_DATE}/{_PARQUET_FILE}", 3, True
    ),
}


def classify_objects(
    objects: DataFrame, layout: Mapping[str, LayerPathSpec] = STORE_LAYOUT
) -> DataFrame:
    """Add each object's layer, table and snapshot key. Non-data files get the layer ``other``."""
    parsed_key = F.coalesce(
        *(_parse_object_key(layer, path_spec) for layer, path_spec in layout.items())
    )
    parsed_columns = {
        name: F.when(F.isnotnull("snapshot_date"), F.col(f"place.{name}"))
        for name in ("layer", "table_name", "city_slug")
    }
    return (
        with_columns_no_pushdown(objects, {"place": parsed_key})
        .withColumn("snapshot_date", to_date("place.day"))
        .withColumns(parsed_columns)
        .drop("place")
        .fillna({"layer": OTHER_LAYER})
    )


def folder_totals(objects: DataFrame) -> DataFrame:
    """Count files and bytes per layer, table and snapshot in :func:`classify_objects` output."""
    return objects.groupBy(*_FOLDER_KEY).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def find_missing_tables(state: DataFrame, objects: DataFrame) -> DataFrame:
    """Find tables that should exist according to the registry ``state`` but have no files.

    ``objects`` is the output of :func:`classify_objects`. ``snapshot_absent`` distinguishes a fully
    archived snapshot from a partially missing one.
    """
    expected_rows = [
        (stage, layer, table)
        for layer, (load_stage, tables) in LAYERS.items()
        for stage in STAGES[STAGES.index(load_stage) :]
        for table in tables
    ]
    expected = text_frame(
        state.sparkSession, ["status", "layer", "table_name"], expected_rows
    )
    table = F.concat_ws("/", "layer", "table_name")
    # Exclude unknown tables to bound the size of the set collected for each snapshot.
    known_table = F.when(F.col("table_name").isin(*TABLES, *GOLD_TABLES), table)
    stored = objects.groupBy(*SNAPSHOT_KEY).agg(
        F.collect_set(known_table).alias("stored")
    )
    is_absent = F.isnull("stored")
    return (
        state.join(stored, SNAPSHOT_KEY, "left")
        .join(expected, "status")
        .filter(is_absent | ~F.array_contains("stored", table))
        .select(
            *SNAPSHOT_KEY, "layer", "table_name", is_absent.alias("snapshot_absent")
        )
    )


def find_stale_files(objects: DataFrame) -> DataFrame:
    """Find Parquet files left over from writes that precede the latest write to their folder.

    ``objects`` is the output of :func:`classify_objects`.
    """
    write_id = F.regexp_extract(F.substring_index("object_key", "/", -1), _WRITE_ID, 0)
    parquet = objects.filter(F.col("layer").isin("silver", "gold"))
    files = with_columns_no_pushdown(parquet, {"write_id": write_id}).filter(
        F.col("write_id") != ""
    )
    latest_write_id = F.max_by("write_id", F.struct("modified_at", "write_id")).alias(
        "current_write_id"
    )
    latest_writes = (
        files.groupBy(*_FOLDER_KEY, "write_id")
        .agg(F.max("modified_at").alias("modified_at"))
        .groupBy(*_FOLDER_KEY)
        .agg(latest_write_id)
    )
    is_stale = F.col("write_id") != F.col("current_write_id")
    return skew_join(files, latest_writes, _FOLDER_KEY, condition=is_stale).select(
        "object_key", *_FOLDER_KEY, "write_id", "current_write_id", "size_bytes"
    )


def _parse_object_key(layer: str, path_spec: LayerPathSpec) -> Column:
    """Parse an object key into layer, table, city and date. Null if it doesn't match the spec."""

    def partition_value(segment: int) -> Column:
        folder = F.substring_index(
            F.substring_index("object_key", "/", segment), "/", -1
        )
        return F.substr(folder, F.instr(folder, "=") + 1)

    table = F.regexp_extract("object_key", rf"^{path_spec.key_pattern}\z", 1)
    city = partition_value(path_spec.city_segment)
    if path_spec.escaped:
        city = F.try_url_decode(F.replace(city, F.lit("+"), F.lit("%2B")))
    parsed_key = F.struct(
        F.lit(layer).alias("layer"),
        table.alias("table_name"),
        city.alias("city_slug"),
        partition_value(path_spec.city_segment + 1).alias("day"),
    )
    return F.when(table != "", parsed_key)
