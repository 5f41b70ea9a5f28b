"""Helpers for running this package's Arrow code in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import exportlake
from exportlake.llm.arrays import slice_by_bytes
from exportlake.sources.files import HadoopFileSystem
from exportlake.staging import new_work_dir

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_contexts_with_library = WeakSet()
_distribution_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to executors and set a small Arrow batch size unless one is already configured.

    Batches are kept small because the executor and its Python worker each hold several off-heap copies.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _distribute_library(spark)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `func` with `mapInArrow` after preparing the workers to run this library's code."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_bytes(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Split batches so each holds about `target_bytes` in its `text` column. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library as a zip via the shared folder, so executors can import it without installing it."""
    package_dir = Path(exportlake.__file__).parent
    with _distribution_lock:
        # If the library was imported from an archive, it was already submitted with the job.
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{new_work_dir(spark, 'library')}.zip"
        filesystem = HadoopFileSystem(spark, path)
        filesystem.create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.uri(path))
        _contexts_with_library.add(spark.sparkContext)
