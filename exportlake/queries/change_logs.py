"""Queries that reconstruct table state and history from snapshots and change logs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from exportlake.functions import images
from exportlake.operators import changes, history
from exportlake.plans import change_export
from exportlake.queries.workspace import export_root, stored
from exportlake.sources.datasets import load
from exportlake.sources.export_root import new_export_id
from exportlake.staging import stage_if_large
from exportlake.tables import CUSTOMER_ORDER, ITEM

RESTORE_POINT = datetime(2025, 3, 14, 15, tzinfo=UTC)


def current_state(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge all incremental exports into the order table's base snapshot."""
    change_log = load(spark, data_dir, "order_changes")
    snapshot = load(spark, data_dir, "customer_order")
    return stored(
        changes.merge_changes(change_log, CUSTOMER_ORDER, snapshot).drop("changed_at"),
        location,
    )


def state_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RESTORE_POINT,
    location: str | None = None,
) -> DataFrame:
    """Reconstruct the order table's point-in-time state at `as_of` from its exports."""
    change_log = load(spark, data_dir, "order_changes").filter(
        col("write_time") <= as_of
    )
    snapshot = load(spark, data_dir, "customer_order")
    return stored(changes.merge_changes(change_log, CUSTOMER_ORDER, snapshot), location)


def rollback_writes(
    spark: SparkSession,
    data_dir: str,
    restore_point: datetime = RESTORE_POINT,
    location: str | None = None,
) -> DataFrame:
    """Build the puts and deletes that roll back all order table writes after `restore_point`."""
    change_log = load(spark, data_dir, "order_changes")
    snapshot = load(spark, data_dir, "customer_order")
    return stored(
        changes.build_rollback_writes(
            change_log, CUSTOMER_ORDER, snapshot, restore_point
        ),
        location,
    )


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts, updates and deletes in each incremental export of the order and item tables."""
    order_counts = changes.count_changes_by_kind(
        load(spark, data_dir, "order_changes"), CUSTOMER_ORDER
    )
    return order_counts.unionByName(
        changes.count_changes_by_kind(load(spark, data_dir, "item_changes"), ITEM)
    )


def distinct_old_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table keys that were ever updated or deleted, which log-only reports may miscount."""
    return changes.get_updated_or_deleted_keys(
        load(spark, data_dir, "order_changes"), CUSTOMER_ORDER
    )


def compact_change_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compact the order change log to one net change per key.

    The result is written to the export root `location` as a new incremental export, with the completion marker
    written last. Scans and refresh jobs discover it like any other export. If a root contains several compacted
    exports, the latest takes precedence in a merge.
    """
    compacted = stage_if_large(
        changes.compact(load(spark, data_dir, "order_changes"), CUSTOMER_ORDER)
    )
    change_export.append_export(
        export_root(spark, location),
        CUSTOMER_ORDER,
        compacted,
        new_export_id("compacted"),
    )
    return compacted


def changed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes changed by each order table update, with their old and new values."""
    return changes.get_attribute_changes(
        load(spark, data_dir, "order_changes"), CUSTOMER_ORDER
    )


def item_version_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return every version of each item with its validity interval (SCD Type 2)."""
    catalog = load(spark, data_dir, "item_catalog")
    change_log = load(spark, data_dir, "item_changes")
    return stored(history.build_version_history(catalog, change_log, ITEM), location)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change log by diffing consecutive item snapshots."""
    diffs = history.diff_consecutive_snapshots(
        load(spark, data_dir, "item_snapshots"), ITEM
    )
    return diffs.select(
        "export_time", "item_id", *images.flatten_change(ITEM.image_columns)
    )


def repair_change_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find the missing item changes needed to reconcile the base snapshot plus log with each later full export."""
    catalog = load(spark, data_dir, "item_catalog")
    change_log = load(spark, data_dir, "item_changes")
    missing_changes = history.find_missing_changes(
        catalog, change_log, load(spark, data_dir, "item_snapshots"), ITEM
    )
    flattened = missing_changes.select(
        "export_time", "item_id", *images.flatten_change(ITEM.image_columns)
    )
    return stored(flattened, location)


def item_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-only and actual item counts after each export."""
    catalog = load(spark, data_dir, "item_catalog")
    change_log = load(spark, data_dir, "item_changes")
    return history.count_keys_by_export(catalog, change_log, ITEM)


def earnings_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earnings restatements by write date and order date."""
    snapshot = load(spark, data_dir, "customer_order")
    change_log = load(spark, data_dir, "order_changes")
    return history.compute_restatements(snapshot, change_log)
