"""Helpers for running Python code on executors and materializing intermediate tables."""

from __future__ import annotations

import io
import itertools
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import staylake
from staylake.operators.joins import broadcast_if_few
from staylake.sources.filesystem import FileSystem
from staylake.sources.scratch import new_scratch_folder, temporary_folder

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_applications: set[str] = set()
_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and default to a small Arrow batch size.

    Functions pickled by value would lose the workers' word caches after each task.
    The upload is skipped if the library was imported from an archive, since it has already been
    shipped. A batch size set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")
    sc = spark.sparkContext
    package_dir = Path(staylake.__file__).parent
    with _upload_lock:
        if package_dir.is_dir() and sc.applicationId not in _prepared_applications:
            path = f"{new_scratch_folder(spark, 'code').path}/{package_dir.name}-modules.zip"
            FileSystem(spark).write_bytes(path, _zip_package(package_dir))
            sc.addPyFile(path)
            _prepared_applications.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring that executors can import the library."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame of narrow rows and add a broadcast hint if it is small."""
    return broadcast_if_few(materialized_df, materialized_df.count())


class Workspace:
    """Stores intermediate Parquet tables on shared storage, so they survive executor loss."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._paths = (f"{folder}/{index}" for index in itertools.count())

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, clean up its shuffle files, and read it back."""
        path, conf = next(self._paths), self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Checkpoint any results needed afterwards."""
    prepare_workers(spark)
    with temporary_folder(spark, label) as folder:
        yield Workspace(spark, folder)
