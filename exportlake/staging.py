"""Staging tables that materialize reused DataFrames and truncate their lineage.

They are written to the shared directory set by `spark.checkpoint.dir`, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from exportlake import sizing
from exportlake.sources.files import HadoopFileSystem, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_job_dir: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="exportlake-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{get_shared_dir(spark)}/exportlake/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory for an iterative computation's intermediate tables, and delete it on exit."""
    parent_dir = f"{get_shared_dir(spark)}/exportlake/scratch"
    scratch_dir = ManagedFolder(HadoopFileSystem(spark, parent_dir), parent_dir)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit. Save or consume results before leaving the block."""
    with scratch_folder(spark) as scratch_dir:
        token = _job_dir.set(scratch_dir)
        try:
            yield
        finally:
            _job_dir.reset(token)


def stage(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table and read it back.

    The table is deleted with `scratch` if given, otherwise with the enclosing `job_scope`, or failing that
    when the shared directory is expired. Unlike caching, staging survives executor loss and truncates lineage.
    Unlike checkpointing, it gives downstream steps column pruning and accurate sizes for join planning.
    """
    return _write_and_read_back(rows, _new_staging_dir(rows.sparkSession, scratch))


def stage_if_large(rows: DataFrame) -> DataFrame:
    """Stage `rows`, unless its inputs are small enough that recomputing is faster than writing."""
    return rows if sizing.is_small(rows) else stage(rows)


def stage_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Stage `rows` partitioned by `partition_col`, so downstream filters can use partition pruning."""
    staging_dir = _new_staging_dir(rows.sparkSession, None)
    rows.write.parquet(staging_dir, partitionBy=partition_col)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def compute_and_stage(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `compute` and delete any intermediate tables it staged."""
    staging_dir = _new_staging_dir(spark, None)
    with job_scope(spark):
        return _write_and_read_back(compute(), staging_dir)


def _new_staging_dir(spark: SparkSession, scratch: str | None) -> str:
    parent_dir = scratch or _job_dir.get()
    return (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else new_work_dir(spark, "stage")
    )


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
