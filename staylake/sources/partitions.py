"""Selectively overwrite the Hive-style (``name=value``) partitions of a table."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.sources.filesystem import FileSystem
from staylake.sources.scope import Scope
from staylake.sources.scratch import checkpointed

# Spark's partition path encoding: the characters it escapes and its placeholder for ''.
_CHARS_TO_ESCAPE = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def folder_name(column: str, value: str) -> str:
    """Return the partition folder name that Spark uses for ``value`` in ``column``."""
    escaped = _CHARS_TO_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{column}={escaped or _HIVE_DEFAULT_PARTITION}"


def parse_partition_value(name: str) -> str:
    """Parse the partition value from a ``name=value`` folder name."""
    value = name.split("=", 1)[1]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def extract_partition_value(url: Column, column: str) -> Column:
    """Extract the value of the last ``column=value`` folder in a URL, where it is double-encoded."""

    def url_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    value = url_decode(url_decode(F.regexp_extract(url, f".*/{column}=([^/]*)/", 1)))
    return F.replace(value, F.lit(_HIVE_DEFAULT_PARTITION))


def folders(root: str, partition_by: Sequence[str], scope: Scope) -> Iterator[str]:
    """Yield the path of each member of a scope defined on the leading partition columns."""
    for member in scope:
        yield "/".join([root, *map(folder_name, partition_by, member)])


def replace_partitions(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str],
    scope: Scope,
    file_format: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite all partitions in ``scope`` with ``df``.

    Dynamic partition overwrite only replaces partitions that receive rows. Any other partition in
    scope would keep stale rows from an earlier run, so it is overwritten with an empty DataFrame.
    """
    spark = df.sparkSession
    paths = list(folders(root, partition_by, scope))
    track_unchanged = (
        _track_unchanged_partitions
        if len(scope.columns) == len(partition_by)
        else _track_unchanged_partitions_under
    )
    get_unchanged = track_unchanged(spark, paths)
    writer = df.write.format(file_format).option("partitionOverwriteMode", "dynamic")
    writer.save(
        root, mode="overwrite", partitionBy=list(partition_by), **(options or {})
    )
    for folder in get_unchanged():
        df.drop(*partition_by).limit(0).write.save(folder, file_format, "overwrite")


def _track_unchanged_partitions(
    spark: SparkSession, partitions: list[str]
) -> Callable[[], list[str]]:
    """Return a function that lists the existing partitions not overwritten since this call."""
    fs = FileSystem(spark)
    sample_files = {folder: next(fs.children(folder), None) for folder in partitions}
    return lambda: [
        folder for folder, file in sample_files.items() if file and fs.exists(file.path)
    ]


def _track_unchanged_partitions_under(
    spark: SparkSession, parents: list[str]
) -> Callable[[], list[str]]:
    """Return a function that lists partitions under ``parents`` not overwritten since this call.

    There can be many partitions, so the file listing is delegated to Spark.
    """
    parents = list(filter(FileSystem(spark).exists, parents))
    if not parents:
        return list

    def list_files() -> DataFrame:
        return spark.read.load(parents, "binaryFile", recursiveFileLookup=True).select(
            "path"
        )

    def get_unchanged() -> list[str]:
        unchanged_df = (
            list_files()
            .intersect(before_df)
            .select(F.regexp_replace("path", "/[^/]*$", ""))
        )
        return [folder for (folder,) in unchanged_df.distinct().collect()]

    before_df = checkpointed(list_files())
    return get_unchanged
