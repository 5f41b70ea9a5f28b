"""Helpers for creating a SparkSession and running independent steps concurrently within it.

The library needs no particular session settings: its expressions are independent of the session's
time zone and ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession, with `settings` overriding the defaults."""
    defaults = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Capturing the Python call site of a column expression takes longer than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A daily run generates more classes than fit in the default codegen cache of 100 entries.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("exportlake")
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to a few independent items in a thread pool, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(func), item)
            for item in items
        ]
        return [future.result() for future in futures]
