"""Data quality checks for snapshots and change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exportlake.operators import audits
from exportlake.queries.workspace import stored
from exportlake.sources.datasets import load
from exportlake.tables import CUSTOMER_ORDER, ITEM


def integrity_audit(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find snapshot rows that violate the key schema or that reports would drop or double-count."""
    return stored(
        audits.find_integrity_violations(load(spark, data_dir, "customer_order")),
        location,
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkouts that were stored more than once under different order IDs."""
    return audits.find_duplicate_orders(load(spark, data_dir, "customer_order"))


def reconcile_log_with_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose state, rebuilt from the base snapshot and change log, differs from a later full export."""
    catalog = load(spark, data_dir, "item_catalog")
    change_log = load(spark, data_dir, "item_changes")
    mismatches = audits.find_snapshot_mismatches(
        catalog, change_log, load(spark, data_dir, "item_snapshots"), ITEM
    )
    price_exprs = ("rebuilt.price AS rebuilt_price", "snapshot.price AS snapshot_price")
    return mismatches.selectExpr("export_time", "item_id", "problem", *price_exprs)


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost writes by finding changes whose old image does not match the row's previous state."""
    base = load(spark, data_dir, "customer_order")
    change_log = load(spark, data_dir, "order_changes")
    return audits.find_change_log_gaps(base, change_log, CUSTOMER_ORDER)


def report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between daily earnings from the change log alone and from the merged table."""
    base = load(spark, data_dir, "customer_order")
    change_log = load(spark, data_dir, "order_changes")
    return audits.compute_earnings_drift(base, change_log)


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving orders that no daily report includes because they were first exported after their order date."""
    change_log = load(spark, data_dir, "order_changes")
    runs = load(spark, data_dir, "export_runs")
    return audits.find_late_orders(change_log, runs)


def line_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price on each new order line with the item's price at order time."""
    catalog = load(spark, data_dir, "item_catalog")
    item_change_log = load(spark, data_dir, "item_changes")
    return audits.compare_line_prices(
        load(spark, data_dir, "order_changes"), catalog, item_change_log
    )
