"""List a folder's files in the format of an object store inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import to_utc_ntz
from staylake.sources.filesystem import FileSystem


def list_objects(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """List the non-hidden, non-empty files under ``root`` that match the glob ``pattern``.

    ``object_key`` is relative to ``root``. A file is opened only if ``content`` is selected.
    """
    files_df = spark.read.load(
        root, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    prefix = f"{FileSystem(spark).stat(root).path}/"
    return files_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("object_key"),
        F.col("length").alias("size_bytes"),
        to_utc_ntz("modificationTime").alias("modified_at"),
        "content",
    )
