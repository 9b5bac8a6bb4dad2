"""The bronze layer: the publisher's CSV text below ``city=<slug>/snapshot_date=<date>/``.

A table lies there as one file, ``<table>.csv`` or ``<table>.csv.gz``, or in pieces below
``file=<table>.csv/piece=<number>/``. Every file has its own header, and headers drift.
"""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions.columns import quoted
from staylake.functions.parsing import to_id
from staylake.operators.joins import broadcast_if_few
from staylake.operators.tasks import register_pickle_by_value
from staylake.schema import INPUT_SCHEMAS, SNAPSHOT_KEY, SOURCE_COLUMNS
from staylake.sources.filesystem import FileSystem
from staylake.sources.literals import empty_frame, text_frame
from staylake.sources.partitions import (
    folder_name,
    parse_partition_value,
    extract_partition_value,
    replace_partitions,
)
from staylake.sources.scope import Scope
from staylake.sources.scratch import checkpointed

register_pickle_by_value(__name__)

LAYOUT = ["city", "snapshot_date", "file", "piece"]

# Quoted fields may span lines, quotes are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}

_LOCATION = re.compile(r".*/(city=[^/]*)/(snapshot_date=[^/]*)/")
_FILE_PATH = "_metadata.file_path"
# A derived row id packs the record position into these low bits and the file number above them.
_POSITION_BITS = 36


@dataclass(frozen=True, order=True)
class Header:
    """A CSV header line shared by one or more files of a snapshot; ``files`` is their count."""

    snapshot: tuple[str, str]
    first_file_no: int
    first_url: str
    line: str
    files: int
    follows_blank_line: bool

    @property
    def names(self) -> list[str]:
        """The column names in the header, or an empty list if it can't be parsed as CSV."""
        try:
            return next(csv.reader([self.line]))
        except csv.Error:
            return []


@dataclass(frozen=True)
class CsvFiles:
    """The CSV files of one table.

    Attributes:
        paths: The table's file or folder in each snapshot.
        headers: Each snapshot's distinct headers, in piece order.
        listing: One row per non-empty file. Not collected to the driver, as it grows with the data.
    """

    paths: Sequence[str]
    headers: Sequence[Header]
    listing: DataFrame | None

    @property
    def snapshots(self) -> Scope:
        """The snapshots that have a file, even an empty one."""
        return Scope.snapshots(*map(_parse_snapshot_path, self.paths))

    def without(self, snapshots: Collection[tuple[str, str]]) -> CsvFiles:
        """Return a copy that excludes the paths and headers of ``snapshots``."""
        paths = [
            path for path in self.paths if _parse_snapshot_path(path) not in snapshots
        ]
        headers = [
            header for header in self.headers if header.snapshot not in snapshots
        ]
        return replace(self, paths=paths, headers=headers)

    def columns(self) -> list[tuple[str, ...]]:
        """Return the city, date, name, position and type of each header column per snapshot."""
        positions: dict[tuple[str, ...], str] = {}
        for header in self.headers:
            for position, name in enumerate(header.names, start=1):
                positions.setdefault((*header.snapshot, name), str(position))
        return [
            (*column_key, position, "string")
            for column_key, position in positions.items()
        ]


def write_chunks(chunks_df: DataFrame, root: str, snapshots: Scope) -> None:
    """Overwrite ``snapshots`` with the decompressed pieces, byte for byte, one file per piece.

    Spark's text writer appends a line separator to every value, so each chunk's last byte is
    stripped and used as the separator. This takes one write per distinct final byte of the pieces.
    """
    chunks_df = chunks_df.withColumnsRenamed({"city_slug": "city", "file_id": "piece"})
    chunks_df = chunks_df.withColumn("file", F.concat("table_name", F.lit(".csv")))
    endings_df = chunks_df.filter("is_last").select(
        *LAYOUT, F.substring("csv", -1, 1).alias("ending")
    )
    non_lf_pieces_df = checkpointed(endings_df.filter(F.col("ending") != b"\n"))
    counts_by_ending = {
        bytes(ending): count
        for ending, count in non_lf_pieces_df.groupBy("ending").count().collect()
    }
    non_lf_pieces_df = broadcast_if_few(
        non_lf_pieces_df, sum(counts_by_ending.values())
    )

    lf_chunks_df = _sort_chunks(chunks_df.join(non_lf_pieces_df, LAYOUT, "left_anti"))
    replace_partitions(_strip_last_byte(lf_chunks_df), root, LAYOUT, snapshots, "text")
    for ending in counts_by_ending:
        pieces = non_lf_pieces_df.filter(F.col("ending") == ending).select(*LAYOUT)
        if ending:
            _write_with_line_separator(
                ending, chunks_df.join(pieces, LAYOUT, "left_semi"), root
            )
        else:
            _write_empty_files(pieces, root)


def find_files(
    spark: SparkSession, root: str, table: str, snapshots: Scope | None = None
) -> CsvFiles:
    """Find the files of ``table`` and read their headers on the executors."""
    name_patterns = f"{table}.csv,{table}.csv.gz,file={table}.csv"
    entries = FileSystem(spark).glob(
        f"{root}/city=*/snapshot_date=*/{{{name_patterns}}}"
    )
    paths = [entry.path for entry in entries]
    if snapshots is not None:
        paths = [
            path for path in paths if _parse_snapshot_path(path) in snapshots.members
        ]
    if not paths:
        return CsvFiles([], [], None)
    files_df = checkpointed(_list_files_with_headers(spark, paths))
    headers_df = files_df.groupBy(*SNAPSHOT_KEY, "_line").agg(
        F.min(F.struct("_file_no", "_url")), F.count("*"), F.bool_or("_after_blank")
    )
    headers = [
        Header((city, snapshot_date), *first_file, line, file_count, follows_blank_line)
        for city, snapshot_date, line, first_file, file_count, follows_blank_line in headers_df.collect()
    ]
    return CsvFiles(paths, sorted(headers), files_df)


def land_files(
    spark: SparkSession, files: CsvFiles, table: str, folder: str
) -> DataFrame:
    """Stage ``files`` as Parquet in the new ``folder`` and return their records as a raw table.

    Multi-line CSV isn't splittable, so each file is parsed once and later steps read the Parquet.
    Unknown columns are preserved. A missing ``row_id`` is derived from the record's position.
    """
    if not files.headers:
        return empty_frame(spark, INPUT_SCHEMAS[f"raw_{table}"]).drop("landed_at")
    file_count = sum(header.files for header in files.headers)
    records_df = _read_named_records(spark, files, table, file_count)
    records_df.write.parquet(folder, compression="zstd")
    staged_df = spark.read.schema(records_df.schema).parquet(folder)
    if any(
        header.follows_blank_line or "row_id" not in header.names
        for header in files.headers
    ):
        staged_df = _assign_row_ids(staged_df, file_count)
    return staged_df.drop("_file_no", "_position", "_after_blank")


def _sort_chunks(chunks_df: DataFrame) -> DataFrame:
    sorted_df = chunks_df.repartition(*LAYOUT).sortWithinPartitions(*LAYOUT, "chunk_no")
    return sorted_df.select(*LAYOUT, "csv")


def _strip_last_byte(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.selectExpr(
        *LAYOUT, "string(substring(csv, 1, length(csv) - 1)) AS text"
    )


def _write_with_line_separator(ending: bytes, chunks_df: DataFrame, root: str) -> None:
    chunks_df = _sort_chunks(chunks_df)
    realigned_df = _strip_last_byte(
        chunks_df.mapInArrow(partial(_realign_chunks, ending), chunks_df.schema)
    )
    writer = realigned_df.write.options(
        lineSep=ending.decode("iso-8859-1"), encoding="iso-8859-1"
    )
    writer.save(root, "text", "overwrite", LAYOUT, partitionOverwriteMode="dynamic")


def _realign_chunks(
    ending: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each chunk after its last ``ending`` and prepend the rest to the piece's next chunk."""
    remainder = b""
    for batch in batches:
        for row in batch.to_pylist():
            head, separator, remainder = (remainder + row["csv"]).rpartition(ending)
            if separator:
                yield pa.RecordBatch.from_pylist(
                    [row | {"csv": head + separator}], batch.schema
                )


def _write_empty_files(pieces: DataFrame, root: str) -> None:
    """Create an empty file for each piece, since Spark writes no file for an empty partition."""
    fs = FileSystem(pieces.sparkSession)
    for piece in pieces.toLocalIterator():
        partition_folders = map(folder_name, LAYOUT, map(str, piece))
        fs.write_bytes("/".join([root, *partition_folders, "part-empty.txt"]), b"")


def _parse_snapshot_path(path: str) -> tuple[str, str]:
    city_folder, date_folder = _LOCATION.match(path).groups()
    return parse_partition_value(city_folder), parse_partition_value(date_folder)


def _list_files_with_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return each file's snapshot, index within that snapshot and first non-blank line."""
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.filter(
        "_metadata.file_block_start = 0 AND value != ''"
    ).selectExpr(
        f"{_FILE_PATH} AS _url", "value", "monotonically_increasing_id() AS position"
    )
    is_blank = F.col("value") == "\r"
    header_line = F.min(F.when(~is_blank, F.struct("position", "value")))
    # collect_set makes Spark use hash aggregation (one entry per file) instead of sorting all lines.
    has_blank = F.array_contains(F.collect_set(is_blank), True)
    follows_blank_line = has_blank & (header_line["position"] > F.min("position"))
    files_df = lines_df.groupBy("_url").agg(
        header_line["value"].alias("_line"), follows_blank_line.alias("_after_blank")
    )
    url = F.col("_url")
    piece_number = F.zeroifnull(
        F.regexp_extract(url, r"/piece=(-?\d+)/", 1).try_cast("bigint")
    )
    snapshot_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy(piece_number, url)
    return (
        files_df.dropna()
        .withColumns(
            {
                name: extract_partition_value(url, partition_key)
                for name, partition_key in zip(SNAPSHOT_KEY, LAYOUT)
            }
        )
        .withColumn("_file_no", F.row_number().over(snapshot_window).cast("bigint") - 1)
    )


def _read_named_records(
    spark: SparkSession, files: CsvFiles, table: str, file_count: int
) -> DataFrame:
    """Read all files in one query plan, mapping positional fields to columns by each file's header."""
    names_by_header = {
        header.line: _normalize_column_names(header.names, table)
        for header in files.headers
    }
    columns = list(
        dict.fromkeys(
            chain(["row_id"], SOURCE_COLUMNS[table], *names_by_header.values())
        )
    )
    column_positions = [
        (
            line,
            json.dumps(
                [
                    header_names.index(name) if name in header_names else None
                    for name in columns
                ]
            ),
        )
        for line, header_names in names_by_header.items()
    ]
    file_metadata_df = files.listing.join(
        text_frame(spark, ["_line", "_places"], column_positions), "_line"
    )
    cast_exprs = {
        "snapshot_date": F.col("snapshot_date").try_cast("date"),
        "_places": F.from_json("_places", "array<int>"),
    }
    column_exprs = [
        f"get(_fields, _places[{index}]) AS {quoted(name)}"
        for index, name in enumerate(columns)
    ]
    return (
        _read_positional_records(
            spark, files.paths, width=max(map(len, names_by_header.values()))
        )
        .join(
            broadcast_if_few(file_metadata_df.withColumns(cast_exprs), file_count),
            "_url",
        )
        .selectExpr(
            *SNAPSHOT_KEY, "_file_no", "_position", "_after_blank", *column_exprs
        )
        .withColumn("row_id", to_id("row_id"))
    )


def _read_positional_records(
    spark: SparkSession, paths: Sequence[str], width: int
) -> DataFrame:
    """Read the first ``width`` fields of each record, plus one more to detect extra fields.

    A file may mix LF and CRLF line endings, but the reader accepts only one line separator.
    Records are split on LF, and the trailing CR left on an unquoted last field is stripped.
    """
    fields = [f"_c{index}" for index in range(width + 1)]
    reader = spark.read.schema(", ".join(f"{name} string" for name in fields))
    reader = reader.options(**CSV_DIALECT, lineSep="\n", recursiveFileLookup=True)
    fields_sql = ", ".join(fields)
    is_last_field = f"array_join(slice(array({fields_sql}), at + 2, {width}), '') = ''"
    has_trailing_cr = (
        rf"""endswith(field, '\r') AND field NOT RLIKE '[,\n]' AND {is_last_field}"""
    )
    strip_cr_expr = (
        f"if({has_trailing_cr}, nullif(left(field, length(field) - 1), ''), field)"
    )
    return (
        reader.csv(list(paths))
        .filter(rf"NOT (_c0 <=> '\r' AND concat_ws('', {fields_sql}) = '\r')")
        .selectExpr(
            rf"""if(endswith(coalesce({", ".join(reversed(fields))}), '\r'),
                transform(array({fields_sql}), (field, at) -> {strip_cr_expr}), array({fields_sql})) AS _fields""",
            f"{_FILE_PATH} AS _url",
            "monotonically_increasing_id() AS _position",
        )
    )


def _normalize_column_names(header: Sequence[str], table: str) -> list[str]:
    """Lowercase the header's column names, appending the position to any that would collide."""
    expected_names = {"row_id", *SOURCE_COLUMNS[table]}
    reserved_names = {"", "landed_at", *SNAPSHOT_KEY, *expected_names}
    normalized_names = []
    for position, name in enumerate(header, start=1):
        if name in expected_names:
            expected_names.remove(name)
        elif name.lower() in reserved_names or name.startswith("_"):
            name = f"{name}_column_{position}"
        reserved_names.add(name.lower())
        normalized_names.append(name.lower())
    return normalized_names


def _assign_row_ids(rows: DataFrame, file_count: int) -> DataFrame:
    """Fill missing row ids from per-file offsets, so they don't depend on what else was read.

    If the reader treated a blank line as the header, the first record is the header and is dropped.
    """
    file_key = [*SNAPSHOT_KEY, "_file_no"]
    start_position = F.min("_position") + F.bool_or("_after_blank").cast("int")
    start_positions_df = rows.groupBy(*file_key).agg(start_position.alias("_start"))
    derived_row_id = (
        F.shiftleft("_file_no", _POSITION_BITS)
        + F.col("_position")
        - F.col("_start")
        + 1
    )
    return (
        rows.join(broadcast_if_few(start_positions_df, file_count), file_key)
        .filter("_position >= _start")
        .withColumn("row_id", F.coalesce("row_id", derived_row_id))
        .drop("_start")
    )
