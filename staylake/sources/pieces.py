"""Read delivered pieces: rows whose binary ``content`` is a gzipped CSV with its own header.

Spark has no expression to decompress a gzip value, so this runs in ``mapInArrow``. Each piece is
streamed and emitted in bounded batches, so memory use is independent of its uncompressed size.
"""

from __future__ import annotations

import csv
import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylake.functions.columns import quoted
from staylake.operators.tasks import register_pickle_by_value
from staylake.schema import TABLES
from staylake.sources.objects import list_objects

register_pickle_by_value(__name__)

CHUNK_BYTES = 4 << 20

_ROWS_PER_BATCH = 4096
_MAX_FIELD_SIZE = _NOWHERE = 2**31 - 1

# A columnar batch of rows: one list or array per column.
_Columns = tuple[Sequence, ...]


def read_mirrored_pieces(
    spark: SparkSession, mirror_path: str, base_url: str
) -> DataFrame:
    """Read each gzip file in a mirror of the publisher's paths as one piece."""
    files_df = list_objects(spark, mirror_path, "*.gz")
    url = F.concat(F.lit(f"{base_url}/"), "object_key")
    return files_df.select(
        F.xxhash64(url).alias("file_id"), url.alias("url"), "content"
    )


def is_file_of(table: str) -> Column:
    """Return whether a piece's ``url`` points to the source file of ``table``."""
    return F.col("url").endswith(f"/{table}.csv.gz")


def table_of_url() -> Column:
    """Return the source table name for a piece's ``url``, or null if none matches."""
    return F.coalesce(*(F.when(is_file_of(table), table) for table in TABLES))


def profile_pieces(pieces_df: DataFrame) -> DataFrame:
    """Compute ``header``, ``records`` and ``ragged_records`` per piece, all null if unreadable."""
    return _flat_map_content(
        pieces_df,
        _profile_piece,
        "header array<string>, records bigint, ragged_records bigint",
    )


def read_piece_chunks(
    pieces_df: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Decompress each piece in one pass into numbered ``csv`` chunks, split at line breaks.

    The final chunk of each piece has ``is_last`` set. Its ``csv`` is null if the gzip data is
    truncated or invalid, in which case the piece's earlier chunks must be discarded.
    """
    parse_fn = partial(_iter_chunks, chunk_bytes=chunk_bytes)
    return _flat_map_content(
        pieces_df, parse_fn, "chunk_no int, csv binary, is_last boolean"
    )


def read_piece_records(pieces_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the readable pieces into string columns, using each piece's own header.

    Columns absent from the header are null, as are empty or missing fields. Header columns not
    listed in ``columns`` go into the ``extra_columns`` map.
    """
    parse_fn = partial(_iter_named_records, columns=list(columns))
    records_df = _flat_map_content(
        pieces_df, parse_fn, "fields array<string>, extra_columns map<string,string>"
    )
    field_exprs = [
        f"fields[{index}] AS {quoted(name)}" for index, name in enumerate(columns)
    ]
    return records_df.selectExpr(
        "* EXCEPT (fields, extra_columns)", *field_exprs, "extra_columns"
    )


def _flat_map_content(
    pieces_df: DataFrame,
    parse_fn: Callable[[bytes | None], Iterable[_Columns]],
    parsed_ddl: str,
) -> DataFrame:
    """Expand ``content`` into the rows returned by ``parse_fn``, keeping the other columns."""
    parsed_schema = StructType.fromDDL(parsed_ddl)
    arrow_types = to_arrow_schema(parsed_schema).types
    output_schema = StructType([*pieces_df.drop("content").schema, *parsed_schema])

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            for index, content in enumerate(batch["content"]):
                for columns in parse_fn(content.as_py()):
                    parsed_arrays = list(map(pa.array, columns, arrow_types))
                    metadata_arrays = metadata.take(
                        np.full(len(parsed_arrays[0]), index)
                    ).columns
                    yield pa.record_batch(
                        [*metadata_arrays, *parsed_arrays], output_schema.names
                    )

    return pieces_df.mapInArrow(expand_batches, output_schema)


def _iter_chunks(content: bytes | None, chunk_bytes: int) -> Iterator[_Columns]:
    chunk_no, chunk = 0, None
    try:
        with gzip.open(io.BytesIO(content)) as stream:
            chunk = stream.read(chunk_bytes) + stream.readline()
            while stream.peek(1):
                yield [chunk_no], [chunk], [False]
                chunk_no, chunk = (
                    chunk_no + 1,
                    stream.read(chunk_bytes) + stream.readline(),
                )
    except (OSError, EOFError, zlib.error):
        chunk = None
    yield [chunk_no], [chunk if content else None], [True]


def _is_valid_gzip(content: bytes | None) -> bool:
    """Check gzip integrity. This requires a full read because the checksum is at the end."""
    return all(chunk is not None for _, (chunk,), _ in _iter_chunks(content, 1 << 16))


def _iter_csv_records(content: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    compressed = io.BytesIO(content)
    with gzip.open(
        compressed, "rt", encoding="utf-8-sig", errors="replace", newline=""
    ) as stream:
        yield from filter(None, csv.reader(stream))


def _profile_piece(content: bytes | None) -> list[_Columns]:
    if not _is_valid_gzip(content):
        return [([None], [None], [None])]
    records = _iter_csv_records(content)
    header = next(records, [])
    record_count = ragged_count = 0
    for record in records:
        record_count += 1
        ragged_count += len(record) != len(header)
    return [([header], [record_count], [ragged_count])]


def _iter_named_records(
    content: bytes | None, columns: list[str]
) -> Iterator[_Columns]:
    if not _is_valid_gzip(content):
        return
    records = _iter_csv_records(content)
    index_by_name = {name: index for index, name in enumerate(next(records, []))}
    extra_columns = [name for name in index_by_name if name not in columns]
    while batch := list(islice(records, _ROWS_PER_BATCH)):
        fields = pa.array(batch, pa.list_(pa.string()))
        row_offsets = np.arange(len(batch) + 1)
        values = _fields_at(
            fields, [index_by_name.get(name, _NOWHERE) for name in columns]
        )
        extra_values = _fields_at(
            fields, [index_by_name[name] for name in extra_columns]
        )
        extra_keys = pa.array(extra_columns * len(batch), pa.string())
        yield (
            pa.ListArray.from_arrays(row_offsets * len(columns), values),
            pa.MapArray.from_arrays(
                row_offsets * len(extra_columns), extra_keys, extra_values
            ),
        )


def _fields_at(records: pa.ListArray, indices: list[int]) -> pa.Array:
    """Return each record's fields at ``indices`` in one flat array, null if empty or missing."""
    offsets = records.offsets.to_numpy()[:, None]
    value_indices = offsets[:-1] + np.array(indices, np.int64)
    values = records.values.take(
        pa.array(value_indices.ravel(), mask=(value_indices >= offsets[1:]).ravel())
    )
    return pc.if_else(pc.equal(values, ""), None, values)
