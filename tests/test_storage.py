"""Test stored tables, quarantines and table maintenance jobs."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from exportlake import staging
from exportlake.plans import maintenance
from exportlake.session import run_concurrently
from exportlake.sizing import create_control_df
from exportlake.sources.datasets import SCHEMAS, load
from exportlake.sources.export_root import path_name
from exportlake.sources.files import HadoopFileSystem, Journal
from exportlake.sources.quarantine import Quarantine
from exportlake.sources.stored_table import StoredTable
from exportlake.tables import ITEM
from tests import small_shop
from tests.support import Stopped, assert_same_rows, stopping_before_move


def make_df(spark, *rows):
    return create_control_df(spark, rows, "part string, n int")


def test_failed_write_preserves_previous_table_version(spark, location):
    table = StoredTable(spark, location)
    table.replace(make_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="midway"):
        table.replace(table.read().withColumn("n", raise_error("midway").cast("int")))
    with stopping_before_move(1), pytest.raises(Stopped):
        table.replace(make_df(spark, ("b", 2)))
    assert_same_rows(table.read(), [("a", 1)])
    assert_same_rows(
        table.replace(table.read().withColumn("n", col("n") + 1)).read(), [("a", 2)]
    )


def test_partitions_are_overwritten_and_cleared_independently(spark, location):
    table = StoredTable(spark, location, by="part")
    table.replace(
        make_df(
            spark, ("01", 1), ("a/b=%41 *", 2), (None, 3), ("gone", 4), ("{é},+", 5)
        )
    )
    table.replace_folders(make_df(spark, ("a/b=%41 *", 20)), values=["gone"])
    assert_same_rows(
        table.read(), [("01", 1), ("a/b=%41 *", 20), (None, 3), ("{é},+", 5)]
    )
    assert_same_rows(table.read(["a/b=%41 *", None]), [("a/b=%41 *", 20), (None, 3)])
    assert table.read(["gone"]).dtypes == table.read().dtypes


def test_obsolete_folders_exclude_current_data_and_in_progress_writes(spark, location):
    table = StoredTable(spark, location)
    replaced_paths = table.replace(make_df(spark, ("a", 1))).paths()
    table.replace(make_df(spark, ("a", 2)))
    table.append(make_df(spark, ("a", 3)))
    with stopping_before_move(1), pytest.raises(Stopped):
        table.append(make_df(spark, ("under way", 4)))
    assert table.obsolete_folders() == replaced_paths


def test_scratch_folder_cleanup_deletes_only_its_own_tables(spark):
    with staging.scratch_folder(spark) as scratch_dir:
        result_df = staging.stage(staging.stage(make_df(spark, ("a", 1)), scratch_dir))
        assert Path(scratch_dir).exists()
    assert not Path(scratch_dir).exists()
    assert_same_rows(result_df, [("a", 1)])


def test_job_keeps_result_and_deletes_concurrently_staged_intermediates(spark):
    def compute():
        staged_dfs.extend(
            run_concurrently(
                spark,
                staging.stage,
                [make_df(spark, ("a", 1)), make_df(spark, ("b", 2))],
            )
        )
        return staged_dfs[0].union(staged_dfs[1])

    def is_stored(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    staged_dfs = []
    with staging.job_scope(spark):
        result_df = staging.compute_and_stage(spark, compute)
        assert not any(map(is_stored, staged_dfs))
        assert_same_rows(result_df, [("a", 1), ("b", 2)])
    assert not is_stored(result_df)


def test_finds_latest_journal_entry_without_listing_files(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    for entry_no in range(1, 3001):
        (tmp_path / f"{entry_no:08d}.json").touch()
    with patch.object(fs, "exists", wraps=fs.exists) as exists_spy:
        assert Journal(fs, str(tmp_path)).last_number() == 3000
    assert exists_spy.call_count < 50


def test_column_named_commit_does_not_conflict_with_table_layout(spark, location):
    df = make_df(spark, ("a", 1)).withColumnRenamed("part", "commit")
    assert_same_rows(StoredTable(spark, location).replace(df).read(), [("a", 1)])


def test_append_is_idempotent_per_batch_id(spark, location):
    table = StoredTable(spark, location)
    for batch_id in (0, 1, 1):
        additions = table.append(make_df(spark, ("a", batch_id)), batch_id).additions()
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])
    assert_same_rows(additions.read(), [("a", 1)])


@pytest.mark.parametrize(
    "export_id, name",
    [
        ("01740859200400-997cf763",) * 2,
        ("..", "%2E%2E"),
        ("_a*", "%5Fa%2A"),
        ("data", "%64ata"),
        ("é", "%C3%A9"),
    ],
)
def test_export_ids_are_escaped_to_safe_path_names(export_id, name):
    assert path_name(export_id) == name


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert staging.new_work_dir(cluster_session, "x").startswith(
        "hdfs:///shared/exportlake/x-"
    )


def test_order_request_is_ingested_atomically_or_quarantined_with_reason(
    spark, location
):
    valid_item = ("i1", "Pen", None, None)
    item_without_id = ("", "Pen", None, None)
    requests = {
        None: ("n1", "c1", [valid_item]),
        "missing_order_id": ("", "c1", [valid_item]),
        "missing_customer_id": ("n2", None, [valid_item]),
        "missing_items": ("n3", "c1", None),
        "missing_item_id": ("n4", "c1", [valid_item, item_without_id]),
        "repeated_item_id": ("n5", "c1", [valid_item, valid_item]),
    }
    rows = [
        (
            i,
            datetime(2025, 3, 1, tzinfo=UTC),
            order_id,
            customer_id,
            reason,
            None,
            None,
            items,
        )
        for i, (reason, (order_id, customer_id, items)) in enumerate(requests.items())
    ]
    queue_df = create_control_df(spark, rows, SCHEMAS["order_requests"])
    merged_df = maintenance.ingest_requests(
        small_shop.make_order_table(spark), queue_df, location
    )
    assert_same_rows(
        merged_df.filter("order_id LIKE 'n%'").select("sk"),
        [("ORDER#n1",), ("ORDER_ITEM#i1",)],
    )
    rejected_df = Quarantine(spark, f"{location}/quarantine").read()
    assert_same_rows(
        rejected_df.select("name", "reason"),
        [(reason, reason) for reason in requests if reason],
    )
    assert_same_rows(
        maintenance.ingest_requests(merged_df, queue_df, location), merged_df
    )


def test_apply_queue_is_idempotent(spark, awkward_dir, location):
    queue_df = load(spark, awkward_dir, "item_writes")
    first_run_df = maintenance.apply_queue(
        load(spark, awkward_dir, "item_catalog"), queue_df, ITEM, location
    )
    assert_same_rows(
        maintenance.apply_queue(first_run_df, queue_df, ITEM, location), first_run_df
    )
    reasons_df = (
        Quarantine(spark, f"{location}/quarantine").read().select("reason").distinct()
    )
    assert_same_rows(reasons_df, [("unknown_op",), ("missing_key",)])
