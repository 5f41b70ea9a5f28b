"""Test that change log repair, compaction, rollback and roll-forward produce the expected table state."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit
from exportlake.functions import times
from exportlake.operators import (
    audits,
    changes,
    export_windows,
    history,
    inventory,
    writes,
)
from exportlake.operators.export_windows import ExportRun
from exportlake.plans import change_export, full_export
from exportlake.plans.roll_forward import roll_forward
from exportlake.queries.change_logs import RESTORE_POINT, compact_change_log
from exportlake.sources import ion_reader
from exportlake.sources.datasets import load
from exportlake.sources.quarantine import accepted
from exportlake.tables import CUSTOMER_ORDER, FULL_EXPORT, ITEM
from tests.small_shop import ROWS, change, line, make_order_changelog, make_order_table
from tests.support import assert_same_rows


@pytest.fixture
def orders(spark, awkward_dir):
    """Return the order table's base snapshot and change log."""
    return load(spark, awkward_dir, "customer_order"), load(
        spark, awkward_dir, "order_changes"
    )


def test_rollback_writes_revert_table_to_restore_point(orders):
    base_df, log_df = orders
    key_columns = CUSTOMER_ORDER.key_columns
    rollback_df = changes.build_rollback_writes(
        log_df, CUSTOMER_ORDER, base_df, RESTORE_POINT
    ).withColumns({"write_time": lit(RESTORE_POINT), "write_id": lit(0)})
    table_df = changes.merge_changes(log_df, CUSTOMER_ORDER, base_df).drop("changed_at")
    table_df = writes.delete_rows(
        table_df, rollback_df.filter("op = 'delete'"), key_columns
    )
    table_df = writes.replace_rows(
        table_df, rollback_df.filter("op = 'put'"), key_columns
    )
    expected_df = changes.merge_changes(
        log_df.filter(col("write_time") <= RESTORE_POINT), CUSTOMER_ORDER, base_df
    )
    assert_same_rows(table_df, expected_df.drop("changed_at"))


def test_repaired_log_matches_all_snapshots(spark, awkward_dir):
    dataset_names = ("item_catalog", "item_changes", "item_snapshots")
    base_df, log_df, snapshots_df = (
        load(spark, awkward_dir, name) for name in dataset_names
    )
    repair_time = times.add_duration(col("export_time"), -timedelta(microseconds=1))
    repairs_df = history.find_missing_changes(
        base_df, log_df, snapshots_df, ITEM
    ).withColumns(
        {
            "write_time": repair_time,
            "export_id": lit("\uffff sorts after every other export"),
        }
    )
    assert not audits.find_snapshot_mismatches(
        base_df, log_df, snapshots_df, ITEM
    ).isEmpty()
    assert audits.find_snapshot_mismatches(
        base_df, log_df.unionByName(repairs_df.drop("export_time")), snapshots_df, ITEM
    ).isEmpty()


def test_roll_forward_of_contiguous_exports_matches_applying_all_writes(
    spark, awkward_dir, root
):
    base_df = load(spark, awkward_dir, "item_catalog")
    queue_df = accepted(
        writes.validate_writes(load(spark, awkward_dir, "item_writes"), ITEM)
    )
    runs = [
        ExportRun(f"e{day}", datetime(2025, 3, day, 20, tzinfo=UTC))
        for day in (9, 12, 15, 18)
    ]
    base_id = full_export.export_snapshot(root, ITEM, base_df, runs[0].window_start)
    change_export.export_changes(
        root, ITEM, base_df, queue_df, export_windows.without_gaps(runs)
    )

    new_id = roll_forward(root, ITEM, base_id)
    assert roll_forward(root, ITEM, base_id) == new_id != base_id
    expected_df = writes.apply_writes(base_df, queue_df, ITEM)
    assert not expected_df.filter("description IS NOT NULL").isEmpty()
    assert_same_rows(
        ion_reader.read_snapshot_rows(root, ITEM.declaring_all(), new_id), expected_df
    )
    assert full_export.get_snapshot_time(root, ITEM, new_id) == runs[-1].run_time
    snapshots_df = inventory.get_completed_snapshots(root.notices(FULL_EXPORT)).select(
        "export_id", "is_current"
    )
    assert_same_rows(snapshots_df, [(base_id, False), (new_id, True)])


def test_roll_forward_rejects_incomplete_base_snapshot(root):
    with pytest.raises(FileNotFoundError, match="no finished export"):
        roll_forward(root, ITEM, "interrupted")
