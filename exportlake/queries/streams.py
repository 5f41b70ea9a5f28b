"""Streaming queries, each of which processes an entire dataset as a file stream.

Given the `location` of a previous run, a job resumes from there and reads only the files added since.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from exportlake.operators.joins import union_all
from exportlake.operators.reports import DAILY_EARNINGS
from exportlake.plans import scans
from exportlake.queries.workspace import place, restored_changes, restored_snapshots
from exportlake.session import run_concurrently
from exportlake.sources.datasets import load, load_stream
from exportlake.staging import new_work_dir
from exportlake.streaming import change_files, monitors, refresh, replicas
from exportlake.tables import CUSTOMER_ORDER, TABLES, KeyValueTable

_RESTORE_FUNCTIONS_BY_JOB = {
    refresh.SnapshotRefresh: restored_snapshots,
    refresh.ChangeRefresh: restored_changes,
}


def refresh_on_full_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point the table at each full export as it completes, and refresh the table's reports."""
    return _run_refresh_job(spark, data_dir, refresh.SnapshotRefresh).result()


def refresh_on_change_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the table's reports from the full change log whenever an incremental export completes."""
    return _run_refresh_job(spark, data_dir, refresh.ChangeRefresh).result()


def publish_refreshed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the reports after each full or incremental export, and return the published JSON records."""
    jobs = run_concurrently(
        spark, partial(_run_refresh_job, spark, data_dir), _RESTORE_FUNCTIONS_BY_JOB
    )
    return union_all(job.published() for job in jobs).replace(
        DAILY_EARNINGS, "earnings", "report"
    )


def stream_stage_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load change files into typed staging tables as they arrive, staging each write exactly once."""
    root = restored_changes(spark, data_dir)

    def stage_writes(table: KeyValueTable) -> DataFrame:
        return change_files.StagedWrites(
            root, table, f"{root.path}/staged/{table.sql_name}"
        ).catch_up()

    writes_by_table = dict(
        zip(TABLES, run_concurrently(spark, stage_writes, TABLES), strict=True)
    )
    return scans.stacked(writes_by_table.get)


def stream_current_state(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Keep a replica of the order table up to date by merging changes into it as they arrive."""
    snapshot = load(spark, data_dir, "customer_order")
    job = replicas.TableReplica(snapshot, CUSTOMER_ORDER, place(spark, location))
    return job.run(load_stream(spark, data_dir, "order_changes"))


def stream_daily_earnings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain daily earnings incrementally, applying retractions for updated, moved and deleted rows."""
    snapshot = load(spark, data_dir, "customer_order")
    job = replicas.DailyEarnings(snapshot, place(spark, location))
    return job.run(load_stream(spark, data_dir, "order_changes"))


def stream_item_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain the count and price range of existing items per category."""
    job = replicas.ItemCounts(
        load(spark, data_dir, "item_catalog"), place(spark, location)
    )
    return job.run(load_stream(spark, data_dir, "item_changes"))


def stream_change_rates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count the order table's inserts, updates and deletes per hour and entity."""
    job = monitors.ChangeRates(spark, place(spark, location))
    return job.run(load_stream(spark, data_dir, "order_changes"))


def stream_match_order_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Match new order lines to new orders, and flag lines with no matching order within two days."""
    job = monitors.LineMatches(spark, place(spark, location))
    return job.run(load_stream(spark, data_dir, "order_changes"))


def stream_price_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Emit one alert for each item price change of 25% or more."""
    job = monitors.PriceAlerts(spark, place(spark, location))
    return job.run(load_stream(spark, data_dir, "item_changes"))


def stream_write_bursts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Group each item's writes into bursts to detect keys that are rewritten in quick succession."""
    job = monitors.WriteBursts(spark, place(spark, location))
    return job.run(load_stream(spark, data_dir, "item_writes"))


def _run_refresh_job(
    spark: SparkSession, data_dir: str, job_type: type[refresh.ReportRefresh]
) -> refresh.ReportRefresh:
    job = job_type(
        _RESTORE_FUNCTIONS_BY_JOB[job_type](spark, data_dir),
        new_work_dir(spark, "refresh"),
    )
    job.run(load_stream(spark, data_dir, "bucket_events"))
    return job
