"""End-to-end tests of pipeline outputs and crash recovery."""

import gzip
import json
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException

from exportlake import staging
from exportlake.operators import export_windows
from exportlake.operators.export_windows import ExportRun
from exportlake.plans import change_export, full_export, reporting
from exportlake.queries import exports, get_reference_sql, workspace
from exportlake.sizing import create_control_df
from exportlake.sources import ion_writer
from exportlake.sources.catalog import ExportCatalog
from exportlake.sources.datasets import SCHEMAS, load
from exportlake.sources.report_store import ReportStore
from exportlake.streaming.change_files import DecodedChangeFiles
from exportlake.tables import CUSTOMER_ORDER, ITEM, TABLES
from tests import small_shop
from tests.small_shop import DAY
from tests.support import (
    LARGE_INPUT_CONF,
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    measured_work,
    force_full_sampling,
    settings,
    stopping_before_move,
)

EXPECTED_SUMMARY = (DAY, Decimal("300.96"), "o2", "Bo", Decimal("59.97"), 3)


def published(root, report):
    records_df = ReportStore(root.spark, f"{root.path}/results").records(report).read()
    return [json.loads(row.value) for row in records_df.collect()]


def test_full_export_writes_snapshots_registers_tables_and_publishes_reports(
    spark, root
):
    summary_df = full_export.run_full_export(
        root, small_shop.make_order_table(spark), small_shop.make_item_table(spark), DAY
    )
    assert_same_rows(summary_df, [EXPECTED_SUMMARY])
    assert published(root, "daily_earnings") == [
        {"orderDate": "2024-10-20T00:00:00.000Z", "total": 300.96}
    ]
    assert published(root, "item_count") == [{"totalItems": 3}]
    assert published(root, "top_order")[0]["items"] == [
        {"item_id": "i2", "item_name": "Book", "quantity": 3, "price": 19.99}
    ]

    (export_id,) = root.finished_ids(ITEM)
    files = Path(root.snapshot_folder(ITEM, export_id)).glob("*.gz")
    lines = sorted(
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    )
    assert (
        lines[0]
        == '$ion_1_0 {"Item":{"itemId":"i1","name":"Pen","price":10.50,"description":"blue"}}'
    )
    table = ExportCatalog(root).name(CUSTOMER_ORDER)
    customers_sql = f"SELECT Item.name FROM {table} WHERE Item.entity_type = 'CUSTOMER'"
    assert_same_rows(spark.sql(customers_sql), [("Ada",), ("Bo",)])


@pytest.mark.parametrize(
    "stop_at", ["manifest-files.json", "decoded", "top_order/json"]
)
@pytest.mark.parametrize("run_id", ["evening", None])
def test_interrupted_full_export_recovers_on_rerun(spark, root, stop_at, run_id):
    tables = small_shop.make_order_table(spark), small_shop.make_item_table(spark)
    with stopping_before_move(1, to=stop_at), pytest.raises(Stopped):
        full_export.run_full_export(root, *tables, DAY, run_id=run_id)
    num_finished = len(root.finished_ids(CUSTOMER_ORDER))
    assert num_finished == (stop_at != "manifest-files.json")
    for _ in range(2):
        assert_same_rows(
            full_export.run_full_export(root, *tables, DAY, run_id=run_id),
            [EXPECTED_SUMMARY],
        )
    assert len(root.finished_ids(CUSTOMER_ORDER)) == (1 if run_id else num_finished + 2)
    assert len(published(root, "top_order")) == 1


def test_same_day_rerun_reports_latest_table_state(spark, root):
    orders_df = small_shop.make_order_table(spark)
    items_df = small_shop.make_item_table(spark)
    full_export.run_full_export(
        root,
        orders_df.filter("order_id = 'o1'"),
        items_df.filter("item_id = 'i1'"),
        DAY,
    )
    assert_same_rows(
        full_export.run_full_export(root, orders_df, items_df, DAY), [EXPECTED_SUMMARY]
    )
    assert ExportCatalog(root).records(ITEM).count() == 3
    assert published(root, "item_count") == [{"totalItems": 3}]


def test_export_excludes_rows_from_other_exports_in_same_root(
    spark, data_root, awkward_dir, root
):
    exports.export_full(spark, str(data_root / "sf0.001"), root.path)
    with stopping_before_move(1, to="manifest-files.json"), pytest.raises(Stopped):
        exports.export_full(spark, str(awkward_dir), root.path)
    assert_matches_sql(
        exports.export_full(spark, str(awkward_dir), root.path),
        get_reference_sql("export_full"),
        awkward_dir,
    )
    assert (len(root.export_ids(ITEM)), len(root.finished_ids(ITEM))) == (3, 2)


def test_catalog_uses_latest_snapshot_and_retains_older_snapshots(spark, root):
    orders_df = small_shop.make_order_table(spark)
    items_df = small_shop.make_item_table(spark)
    full_export.run_full_export(root, orders_df, items_df, DAY, run_id="first")
    full_export.run_full_export(
        root, orders_df, items_df.filter("item_id = 'i1'"), "2024-10-22"
    )
    assert_same_rows(
        full_export.run_full_export(root, orders_df, items_df, DAY, run_id="first"),
        [EXPECTED_SUMMARY],
    )
    assert ExportCatalog(root).records(ITEM).count() == 1
    assert sorted(record["totalItems"] for record in published(root, "item_count")) == [
        1,
        3,
    ]
    assert len(published(root, "daily_earnings")) == 1


def test_report_day_defaults_to_today(spark, root):
    start_date = datetime.now(UTC).date()
    summary_df = full_export.run_full_export(
        root, small_shop.make_order_table(spark), small_shop.make_item_table(spark)
    )
    assert start_date <= summary_df.first().report_day <= datetime.now(UTC).date()


@pytest.mark.parametrize(
    "number, stop_at",
    [(1, "plan.json"), (2, ".ion.gz"), (2, "manifest-files.json"), (1, "results/runs")],
)
def test_change_export_resumes_without_duplicates(
    spark, awkward_dir, root, number, stop_at
):
    feeds = [workspace.feed(spark, str(awkward_dir), table) for table in TABLES]
    change_export.run_change_export(
        root, [replace(feed, runs=feed.runs[1::3]) for feed in feeds]
    )
    with stopping_before_move(number, to=stop_at), pytest.raises(Stopped):
        change_export.run_change_export(root, feeds)

    file_listings = []
    for _ in range(2):
        summary_df = change_export.run_change_export(root, feeds)
        for table, query_name in (
            (ITEM, "daily_item_export_run"),
            (CUSTOMER_ORDER, "daily_change_export_run"),
        ):
            expected = run_duckdb_query(
                awkward_dir, get_reference_sql(query_name)
            ).to_pylist()
            assert_same_rows(
                summary_df.filter(summary_df.table_name == table.name).select(
                    *expected[0]
                ),
                expected,
            )
        file_listings.append(
            [root.files.names_in(root.change_folder(table)) for table in TABLES]
        )
    assert file_listings[0] == file_listings[1]
    assert len(published(root, "item_count")) == len(feeds[1].runs)
    earnings = [
        (record["exportId"], record["total"])
        for record in published(root, "daily_earnings")
        if "total" in record
    ]
    assert_same_rows(
        earnings,
        [
            (row["export_id"], float(row["earnings"]))
            for row in expected
            if row["earnings"] is not None
        ],
    )


def append_change_export(root, hour, rows):
    """Append `rows` as inserts in a completed change export at the given hour of `DAY`."""
    run = ExportRun(
        f"e{hour}", datetime(DAY.year, DAY.month, DAY.day, hour, 30, tzinfo=UTC)
    )
    changelog_df = small_shop.make_order_changelog(
        root.spark, [small_shop.change(hour, None, row) for row in rows]
    )
    ion_writer.append_changes(
        root,
        CUSTOMER_ORDER,
        {run.export_id: change_export.build_window_metadata(run)},
        lambda _: changelog_df,
    )


def report_on_finished_runs(root):
    empty_requests_df = create_control_df(root.spark, [], SCHEMAS["order_requests"])
    feed = change_export.TableFeed(
        CUSTOMER_ORDER,
        small_shop.make_order_table(root.spark, []),
        empty_requests_df,
        [],
    )
    return change_export.run_change_export(root, [feed]).select(
        "export_id", "inserts", "earnings"
    )


def test_change_export_reports_scan_history_at_most_three_times(spark, root):
    history = [small_shop.line(f"old{i}", "i1", 1) for i in range(2000)]
    append_change_export(root, 1, history + small_shop.ROWS)
    DecodedChangeFiles(root, CUSTOMER_ORDER).catch_up()
    with settings(spark, LARGE_INPUT_CONF), measured_work(spark) as metrics:
        assert_same_rows(
            report_on_finished_runs(root), [("e1", 2011, Decimal("300.96"))]
        )
    assert metrics["read"] < 3.5 * len(history)


@pytest.mark.parametrize("large", [False, True], ids=["small", "as if large"])
def test_change_export_deduplicates_versions_by_entity_attributes(spark, root, large):
    def replace_fields(row, **overrides):
        columns = CUSTOMER_ORDER.key_columns + CUSTOMER_ORDER.image_columns
        return tuple((dict(zip(columns, row, strict=True)) | overrides).values())

    # Synthetic rows in which a customer and an order share the same ID.
    customer = small_shop.customer("x", "Ada", None)
    line_item = small_shop.line("x", "i1", 2)
    order = small_shop.order("x", "x", "2024-10-20T00:00:00.000Z")
    null_id_rows = [
        replace_fields(row, sk="other", order_id=None, customer_id=None)
        for row in (customer, order, line_item)
    ]
    append_change_export(
        root, 1, [customer, order, line_item, line_item, *null_id_rows]
    )
    duplicates = [
        replace_fields(customer, item_name="stray"),
        replace_fields(line_item, name="stray", customer_id="y"),
        order,
    ]
    append_change_export(
        root,
        2,
        [
            *duplicates,
            replace_fields(line_item, price=None),
            replace_fields(line_item, quantity=Decimal(1)),
        ],
    )
    append_change_export(
        root, 3, [replace_fields(line_item, entity_type=None, quantity=Decimal(7))]
    )

    with settings(spark, LARGE_INPUT_CONF if large else {}), force_full_sampling():
        summary_df = report_on_finished_runs(root)
    assert_same_rows(
        summary_df,
        [
            ("e1", 5, Decimal("21.00")),
            ("e2", 4, Decimal("31.50")),
            ("e3", 0, Decimal("31.50")),
        ],
    )
    top_orders = published(root, "top_order")
    assert_same_rows(
        [
            (
                record["exportId"],
                record["customerName"],
                record["total"],
                len(record["items"]),
            )
            for record in top_orders
        ],
        [("e1", "Ada", 21.0, 1), ("e2", "Ada", 31.5, 3), ("e3", "Ada", 31.5, 3)],
    )


def test_export_windows_starting_at_previous_run_have_no_gaps(spark):
    first_ts, late_write_ts, second_ts = (
        datetime(2025, 3, day, hour, tzinfo=UTC)
        for day, hour in ((1, 20), (1, 22), (3, 20))
    )
    writes_df = create_control_df(
        spark, [(1, late_write_ts, "put", "i1", *[None] * 4)], SCHEMAS["item_writes"]
    )
    assert export_windows.assign_export_windows(
        writes_df, [ExportRun("a", first_ts), ExportRun("b", second_ts)]
    ).isEmpty()
    assigned_df = export_windows.assign_export_windows(
        writes_df, [ExportRun("a", first_ts), ExportRun("b", second_ts, since=first_ts)]
    )
    assert [row.export_id for row in assigned_df.collect()] == ["b"]


def test_single_day_backfill_overwrites_only_that_day(spark, location):
    orders_df = small_shop.make_order_table(spark)
    assert reporting.backfill(orders_df, location).count() == 2
    assert_same_rows(
        reporting.backfill(
            orders_df.filter("order_id IN ('o1', 'o3')"), location, DAY
        ).select("order_date", "earnings", "top_order_id"),
        [(DAY, Decimal("40.99"), None), (date(2024, 10, 21), Decimal("105.00"), "o3")],
    )


def test_full_backfill_overwrites_previous_and_partial_output(spark, location):
    orders_df = small_shop.make_order_table(spark)
    reporting.backfill(orders_df, location)
    with stopping_before_move(2), pytest.raises(Stopped):
        reporting.backfill(orders_df.filter("order_id = 'o3'"), location)
    no_customers_df = orders_df.filter("order_id IN ('o1', 'o2')")
    assert_same_rows(
        reporting.backfill(no_customers_df, location),
        [(DAY, Decimal("100.96"), *[None] * 4)],
    )


def test_daily_run_leaves_no_staged_files_in_shared_dir(spark, root):
    shared_dir = Path(staging.get_shared_dir(spark))
    files_before = set(shared_dir.rglob("*.parquet"))
    with settings(spark, LARGE_INPUT_CONF):
        full_export.run_full_export(
            root,
            small_shop.make_order_table(spark),
            small_shop.make_item_table(spark),
            DAY,
        )
    assert set(shared_dir.rglob("*.parquet")) == files_before


def test_run_sql_binds_parameters_and_rejects_non_queries(spark, location):
    reporting.register_tables(
        small_shop.make_order_table(spark), small_shop.make_item_table(spark)
    )
    sql = (
        "WITH named AS (SELECT * FROM item WHERE name = ?) SELECT item_id FROM named; "
    )
    assert_same_rows(reporting.run_sql(spark, sql, ["Pen"], location), [("i1",)])
    assert reporting.run_sql(spark, sql, ["x' OR 'a' = 'a"], location).isEmpty()
    with pytest.raises(ParseException):
        reporting.run_sql(spark, "DROP VIEW item", [], location)
    with pytest.raises(AnalysisException, match="colour"):
        reporting.run_sql(spark, "SELECT colour FROM item", [], location)
