"""Input and storage helpers for the named queries. Files go to a given location or a new working directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exportlake.operators import export_windows
from exportlake.plans.change_export import TableFeed
from exportlake.sources import archive
from exportlake.sources.datasets import load
from exportlake.sources.export_root import ExportRoot
from exportlake.sources.stored_table import StoredTable
from exportlake.staging import new_work_dir
from exportlake.tables import CUSTOMER_ORDER, ITEM, KeyValueTable

_DATASETS_BY_TABLE = {
    CUSTOMER_ORDER: ("customer_order", "order_requests"),
    ITEM: ("item_catalog", "item_writes"),
}


def feed(spark: SparkSession, data_dir: str, table: KeyValueTable) -> TableFeed:
    """Build a `TableFeed` from the table's snapshot, its write queue and all of its incremental runs."""
    snapshot, queue = (
        load(spark, data_dir, name) for name in _DATASETS_BY_TABLE[table]
    )
    return TableFeed(
        table,
        snapshot,
        queue,
        export_windows.get_incremental_runs(
            load(spark, data_dir, "export_runs"), table
        ),
    )


def place(spark: SparkSession, location: str | None) -> str:
    """Return `location`, or a new working directory if it is None."""
    return location or new_work_dir(spark, "query")


def stored(df: DataFrame, location: str | None) -> DataFrame:
    """Atomically overwrite the table at `location` with `df` and read it back."""
    spark = df.sparkSession
    return StoredTable(spark, place(spark, location)).replace(df).read()


def export_root(spark: SparkSession, location: str | None = None) -> ExportRoot:
    return ExportRoot(spark, place(spark, location))


def restored_snapshots(spark: SparkSession, data_dir: str) -> ExportRoot:
    """Restore the snapshot files archived in `export_lines` to a new export root and return it."""
    root = export_root(spark)
    archive.restore_snapshots(load(spark, data_dir, "export_lines"), root)
    return root


def restored_changes(spark: SparkSession, data_dir: str) -> ExportRoot:
    """Restore the change files archived in `export_lines` to a new export root and return it."""
    root = export_root(spark)
    archive.restore_changes(load(spark, data_dir, "export_lines"), root)
    return root
