"""Queries that write, discover, register and read exports."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from exportlake import sizing
from exportlake.functions import images
from exportlake.operators import envelopes, export_windows, inventory, writes
from exportlake.operators.export_windows import ExportRun
from exportlake.plans import change_export, full_export, scans
from exportlake.queries.reports import SNAPSHOT_DAY, SNAPSHOT_TIME
from exportlake.queries.workspace import (
    export_root,
    feed,
    place,
    restored_changes,
    restored_snapshots,
)
from exportlake.session import run_concurrently
from exportlake.sources import ion_reader
from exportlake.sources.catalog import ExportCatalog
from exportlake.sources.datasets import load
from exportlake.sources.export_root import ExportRoot
from exportlake.sources.quarantine import Quarantine, accepted
from exportlake.staging import stage
from exportlake.tables import CUSTOMER_ORDER, ITEM, KeyValueTable

log = logging.getLogger(__name__)

SNAPSHOT_DATABASE = "snapshots"
SECOND_DELIVERY_TIME = datetime(2025, 3, 16, tzinfo=UTC)


def daily_full_export_run(
    spark: SparkSession,
    data_dir: str,
    day: date | None = SNAPSHOT_DAY,
    location: str | None = None,
) -> DataFrame:
    """Export both tables, register the exports, and publish the day's three reports as JSON."""
    order_table = load(spark, data_dir, "customer_order")
    items = load(spark, data_dir, "item_catalog")
    return full_export.run_full_export(
        export_root(spark, location), order_table, items, day, as_of=SNAPSHOT_TIME
    )


def daily_change_export_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export checkout writes incrementally, and publish each run's reports from the cumulative change log."""
    summary = change_export.run_change_export(
        export_root(spark, location), [feed(spark, data_dir, CUSTOMER_ORDER)]
    )
    return summary.select("export_id", "inserts", "updates", "earnings")


def daily_item_export_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export item writes incrementally, and publish each run's cumulative count of inserted items."""
    summary = change_export.run_change_export(
        export_root(spark, location), [feed(spark, data_dir, ITEM)]
    )
    return summary.drop("table_name")


def export_full(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write full exports of both tables to new directories, and read back every exported value."""
    root = export_root(spark, location)
    datasets = {CUSTOMER_ORDER: "customer_order", ITEM.declaring_all(): "item_catalog"}

    def export_table(table: KeyValueTable) -> list[str]:
        return [
            full_export.export_snapshot(
                root, table, load(spark, data_dir, datasets[table]), SNAPSHOT_TIME
            )
        ]

    export_ids = dict(
        zip(datasets, run_concurrently(spark, export_table, datasets), strict=True)
    )
    key_columns = {"pk": coalesce("pk", "item_id"), "sk": coalesce("sk", lit(""))}
    return (
        scans.scan_snapshots(root, export_ids=export_ids)
        .withColumns(key_columns)
        .drop("export_id")
    )


def export_changes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export each run's window of item writes as net changes, and read them back from the files."""
    return _export_item_changes(
        export_root(spark, location), data_dir, _load_item_runs(spark, data_dir)
    )


def export_changes_without_gaps(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export item writes with each window extended back to the previous run, so evening writes are not missed."""
    runs = export_windows.without_gaps(_load_item_runs(spark, data_dir))
    return _export_item_changes(export_root(spark, location), data_dir, runs)


def scan_full_export(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read all snapshot files as typed rows. Quarantine malformed lines, or fail on them if `strict`."""
    root = restored_snapshots(spark, data_dir)
    return scans.scan_snapshots(
        root, None if strict else Quarantine(spark, f"{root.path}/decoded")
    )


def scan_change_export(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read all change files as typed records. Quarantine malformed lines, or fail on them if `strict`."""
    root = restored_changes(spark, data_dir)
    return scans.scan_change_files(
        root, None if strict else Quarantine(spark, f"{root.path}/decoded")
    )


def quarantine_export_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine export lines that fail to parse with their declared schema, and return each with the reason."""
    quarantine = Quarantine(spark, place(spark, location))
    quarantine.sift(inventory.validate_lines(load(spark, data_dir, "export_lines")))
    return quarantine.read().select("object_key", "line_no", "reason", "line")


def discover_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover completed exports from bucket event notifications. Unknown tables are logged as errors."""
    completed_exports = inventory.get_completed_exports(
        load(spark, data_dir, "bucket_events")
    )
    unknown_tables = (
        completed_exports.filter(~col("known")).select("table_name").distinct()
    )
    for (table_name,) in sizing.collect_control_rows(unknown_tables, "unknown tables"):
        log.error("There is an export of the unknown table %s", table_name)
    return completed_exports


def replace_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point `snapshots.customer_order` and `snapshots.item` at the latest completed exports."""
    catalog = ExportCatalog(restored_snapshots(spark, data_dir), SNAPSHOT_DATABASE)
    scans.register_current_snapshots(catalog, load(spark, data_dir, "bucket_events"))
    return scans.registered_snapshots(catalog)


def ensure_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the item change log in two batches; the table registered after the first batch exposes both."""
    catalog = ExportCatalog(export_root(spark))
    item_log = load(spark, data_dir, "item_changes")
    is_first_batch = col("write_time") < SECOND_DELIVERY_TIME

    def append_batch(batch_number: int, changes: DataFrame) -> DataFrame:
        change_export.append_export(
            catalog.root, ITEM, changes, f"delivery-{batch_number}"
        )
        created = catalog.ensure_change_log(ITEM)
        table_stats = envelopes.unwrap_changes(catalog.records(ITEM), ITEM).agg(
            lit(batch_number).alias("delivery"),
            lit(created).alias("created"),
            count("*").alias("visible_rows"),
            count_distinct("item_id").alias("visible_items"),
            count_if(images.is_delete()).alias("visible_deletes"),
        )
        return stage(table_stats)

    return append_batch(1, item_log.filter(is_first_batch)).unionByName(
        append_batch(2, item_log.filter(~is_first_batch))
    )


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each snapshot's size and status: current, superseded or incomplete."""
    lines = load(spark, data_dir, "export_lines")
    bucket_events = load(spark, data_dir, "bucket_events")
    return inventory.compute_snapshot_sizes(lines, bucket_events)


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the attributes and types in each snapshot, including those outside the declared schema."""
    root = restored_snapshots(spark, data_dir)
    return inventory.profile_attributes(
        scans.stacked(lambda table: ion_reader.read_snapshot_lines(root, table))
    )


def export_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage gap before each export window and the item writes missed in that gap."""
    gaps = export_windows.compute_window_gaps(
        _load_valid_item_writes(spark, data_dir), ITEM, _load_item_runs(spark, data_dir)
    )
    return gaps.withColumnRenamed("missed_keys", "missed_items")


def _load_item_runs(spark: SparkSession, data_dir: str) -> list[ExportRun]:
    return export_windows.get_incremental_runs(
        load(spark, data_dir, "export_runs"), ITEM
    )


def _load_valid_item_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(writes.validate_writes(load(spark, data_dir, "item_writes"), ITEM))


def _export_item_changes(
    root: ExportRoot, data_dir: str, runs: list[ExportRun]
) -> DataFrame:
    catalog = load(root.spark, data_dir, "item_catalog")
    item_writes = _load_valid_item_writes(root.spark, data_dir)
    change_export.export_changes(root, ITEM, catalog, item_writes, runs)
    return change_export.read_exported_changes(root, ITEM).select(
        "export_id", "item_id", "write_time", *images.flatten_change(ITEM.image_columns)
    )
