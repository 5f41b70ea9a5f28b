"""Daily pipeline for deployments that use incremental exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit, when

from exportlake import sizing
from exportlake.functions import images
from exportlake.operators import (
    entities,
    envelopes,
    export_windows,
    joins,
    reports,
    writes,
)
from exportlake.operators.entities import Entities
from exportlake.operators.export_windows import ExportRun
from exportlake.operators.reports import DAILY_EARNINGS, ITEM_COUNT
from exportlake.session import run_concurrently
from exportlake.sources import ion_reader, ion_writer
from exportlake.sources.catalog import ExportCatalog
from exportlake.sources.export_root import ExportRoot, change_export_id
from exportlake.sources.quarantine import Quarantine
from exportlake.sources.report_store import ReportStore
from exportlake.sources.stored_table import StoredTable
from exportlake.staging import job_scope, stage, stage_partitioned, stage_if_large
from exportlake.streaming.change_files import DecodedChangeFiles
from exportlake.tables import (
    CUSTOMER,
    CUSTOMER_ORDER,
    ORDER,
    ORDER_ITEM,
    TOTAL_TYPE,
    KeyValueTable,
)


@dataclass(frozen=True)
class TableFeed:
    """Export inputs for one table: its `base` snapshot, the `queue` of later writes, and the export `runs`.

    The order table's queue holds checkout requests; the item table's holds puts, updates and deletes.
    """

    table: KeyValueTable
    base: DataFrame
    queue: DataFrame
    runs: Sequence[ExportRun]

    def valid_writes(self, quarantine: Quarantine) -> DataFrame:
        """Return the queue's valid writes, sending rows that the store would reject to `quarantine`."""
        if self.table == CUSTOMER_ORDER:
            return writes.encode_requests(
                quarantine.sift(writes.validate_requests(self.queue))
            )
        return quarantine.sift(writes.validate_writes(self.queue, self.table))


def run_change_export(
    root: ExportRoot, feeds: Sequence[TableFeed], database: str | None = None
) -> DataFrame:
    """Incrementally export the writes to one or both tables and publish each run's reports.

    Each run reports on its own day, using the change log as of that run: earnings and top order for
    the order table, and the item count for the item table. Reports are written to `<root>/results`.

    Returns a summary with one row per `table_name` and completed run: its `report_day`, its `inserts`,
    `updates` and `deletes` excluding customers, and its published `earnings` or `total_items`. The summary is
    written last, so every run in it is fully processed, and repeating an interrupted call resumes the work.
    """
    catalog = ExportCatalog(root, database)

    def export_and_report(feed: TableFeed) -> DataFrame:
        valid_writes = feed.valid_writes(
            Quarantine(root.spark, f"{root.path}/rejected/{feed.table.sql_name}")
        )
        export_changes(root, feed.table, feed.base, valid_writes, feed.runs)
        catalog.ensure_change_log(feed.table)
        return _report_pending_runs(root, feed.table).select(
            lit(feed.table.name).alias("table_name"), "*"
        )

    with job_scope(root.spark):
        return joins.union_all(run_concurrently(root.spark, export_and_report, feeds))


def export_changes(
    root: ExportRoot,
    table: KeyValueTable,
    base: DataFrame,
    queue: DataFrame,
    runs: Sequence[ExportRun],
) -> None:
    """Append the net changes in each run's window to the shared directory, skipping completed runs.

    `queue` contains the valid writes made after the `base` snapshot.
    """
    writes_with_images = writes.with_new_image(queue, table)
    runs_by_id = {run.export_id: run for run in export_windows.sort_runs(runs)}
    markers = {run.export_id: build_window_metadata(run) for run in runs_by_id.values()}

    def compute_changes(export_ids: list[str]) -> DataFrame:
        return export_windows.compute_net_changes(
            base,
            writes_with_images,
            table,
            [runs_by_id[export_id] for export_id in export_ids],
        )

    ion_writer.append_changes(root, table, markers, compute_changes)


def append_export(
    root: ExportRoot, table: KeyValueTable, changes: DataFrame, export_id: str
) -> None:
    """Append precomputed changes to the shared directory as one export, unless it has already completed."""
    changes_with_id = changes.withColumn("export_id", lit(export_id))
    ion_writer.append_changes(root, table, {export_id: {}}, lambda _: changes_with_id)


def read_exported_changes(
    root: ExportRoot, table: KeyValueTable, export_ids: list[str] | None = None
) -> DataFrame:
    """Read the given exports, or all files, as a change log with full old and new images. Fails on invalid lines."""
    decoded = ion_reader.decode(
        ion_reader.read_change_lines(root, table, export_ids), table.whole_change_shape
    )
    return _to_change_log(ion_reader.get_valid_records(decoded), table)


def build_window_metadata(run: ExportRun) -> dict:
    """Return the window bounds to record in a run's marker."""
    return {"from": run.window_start.isoformat(), "to": run.run_time.isoformat()}


def runs_from_markers(markers: Sequence[dict]) -> list[ExportRun]:
    """Return the sorted runs whose markers contain the window bounds from `build_window_metadata`."""
    runs = [
        ExportRun(
            marker["exportId"],
            datetime.fromisoformat(marker["to"]),
            since=datetime.fromisoformat(marker["from"]),
        )
        for marker in markers
        if "to" in marker
    ]
    return export_windows.sort_runs(runs)


def _to_change_log(records: DataFrame, table: KeyValueTable) -> DataFrame:
    return envelopes.unwrap_changes(
        records, table, change_export_id(col("file")).alias("export_id")
    )


def _report_pending_runs(root: ExportRoot, table: KeyValueTable) -> DataFrame:
    """Publish reports for completed runs missing from the table's summary, and return the full summary."""
    completed_runs = runs_from_markers(root.markers(table))
    summary = StoredTable(root.spark, f"{root.path}/results/runs/{table.sql_name}")
    current_version = summary.current()
    if current_version is None:
        return summary.replace(
            _publish_run_reports(root, table, completed_runs, 0)
        ).read()

    pending_runs = _build_numbered_runs(root, completed_runs).join(
        current_version.read(), "export_id", "left_anti"
    )
    (first_day,) = pending_runs.agg(F.min("order_date")).first()
    if first_day is None:
        return current_version.read()
    # A run backfilled out of order changes the input of later runs, so recompute those too.
    recomputed = _publish_run_reports(
        root, table, completed_runs, sum(run.day < first_day for run in completed_runs)
    )
    return summary.replace(
        current_version.read()
        .filter(col("report_day") < first_day)
        .unionByName(recomputed)
    ).read()


def _build_numbered_runs(root: ExportRoot, runs: list[ExportRun]) -> DataFrame:
    rows = [(run.export_id, run_no, run.day) for run_no, run in enumerate(runs)]
    return sizing.create_control_df(
        root.spark, rows, "export_id string, run_no int, order_date date"
    )


def _publish_run_reports(
    root: ExportRoot,
    table: KeyValueTable,
    completed_runs: list[ExportRun],
    start_run_no: int,
) -> DataFrame:
    """Publish reports for all runs from `start_run_no` onward in one pass, and return their summary."""
    all_runs = _build_numbered_runs(root, completed_runs)
    days = {run.day for run in completed_runs[start_run_no:]}
    pending_runs = all_runs.filter(col("run_no") >= start_run_no)
    change_log = _to_change_log(DecodedChangeFiles(root, table).catch_up(), table)
    change_log = change_log.join(
        broadcast(all_runs.selectExpr("export_id", "run_no AS since")), "export_id"
    )
    store = ReportStore(root.spark, f"{root.path}/results")

    changes_to_count = change_log.filter(col("since") >= start_run_no)
    if table == CUSTOMER_ORDER:
        order_reports = reports.build_order_reports(
            _get_entities_as_of_runs(
                pending_runs, days, change_log.select("since", "new_image.*")
            ),
            always_stage=True,
        )
        dated_reports = {
            name: df.withColumn("report_day", col("order_date"))
            for name, df in order_reports.items()
        }
        run_concurrently(
            root.spark,
            lambda name: store.publish(name, dated_reports[name], days),
            dated_reports,
        )
        changes_to_count = changes_to_count.filter(
            col("new_image.entity_type").isin(ORDER, ORDER_ITEM)
        )
        report_name = DAILY_EARNINGS
        metric_schema = f"total {TOTAL_TYPE}"
        metric_expr = "total AS earnings"
    else:
        item_counts = _count_inserted_items_by_run(all_runs, change_log).filter(
            col("run_no") >= start_run_no
        )
        store.publish(ITEM_COUNT, item_counts.drop("run_no"), days)
        report_name = ITEM_COUNT
        metric_schema = "totalItems bigint"
        metric_expr = "totalItems AS total_items"

    op_conditions = {
        "inserts": images.is_insert(),
        "updates": images.is_update(),
        "deletes": images.is_delete(),
    }
    counts = changes_to_count.groupBy("export_id").agg(
        *(count_if(condition).alias(name) for name, condition in op_conditions.items())
    )
    published = store.published(report_name, f"exportId string, {metric_schema}", days)
    return (
        pending_runs.selectExpr("export_id", "order_date AS report_day")
        .join(counts, "export_id", "left")
        .fillna(0)
        .join(
            published.selectExpr("coalesce(exportId, '') AS export_id", metric_expr),
            "export_id",
            "left",
        )
    )


def _count_inserted_items_by_run(runs: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the cumulative count of distinct items exported as inserts, as of each run."""
    first_inserts = (
        change_log.filter(images.is_insert())
        .groupBy("item_id")
        .agg(F.min("since").alias("run_no"))
    )
    running_total = coalesce(
        F.sum("count").over(Window.orderBy("run_no")), lit(0)
    ).alias("total_items")
    counts_by_run = runs.join(first_inserts.groupBy("run_no").count(), "run_no", "left")
    return counts_by_run.select(
        "export_id", "run_no", col("order_date").alias("report_day"), running_total
    )


def _get_entities_as_of_runs(
    runs: DataFrame, days: set[date], versions: DataFrame
) -> Entities:
    """Return the distinct entity versions related to each run's same-day orders, as of that run.

    `days` are the dates of the runs. Each run has a `run_no`, and a version's `since` is the number of the run
    that exported it. The change log is scanned once for the orders and once for their customers and order
    lines; the reports read only staged tables.
    """
    order_versions = entities.orders(
        versions.filter(entities.is_in_date_range(days)), "since"
    )
    orders = stage(
        order_versions.join(broadcast(runs), "order_date")
        .filter("since <= run_no")
        .drop("since")
        .distinct()
    )
    id_columns = [col("customer_id").alias(CUSTOMER), col("order_id").alias(ORDER_ITEM)]
    join_keys = ["entity_type", "id"]
    lookup_keys = orders.unpivot(["export_id", "run_no"], id_columns, *join_keys)

    related = joins.bloom_prefilter(
        _get_customer_and_line_versions(versions), lookup_keys.select(join_keys)
    )
    first_seen = stage_if_large(
        related.groupBy(related.drop("since").columns).agg(
            F.min("since").alias("since")
        )
    )
    joined = joins.HotKeys(first_seen, join_keys).join(
        first_seen, lookup_keys.distinct()
    )
    visible_versions = stage_partitioned(
        joined.filter("since <= run_no").drop("since", "run_no"), "entity_type"
    )
    visible_versions = visible_versions.withColumns(
        {"customer_id": col("id"), "order_id": col("id")}
    )
    return Entities(
        customers=entities.customers(visible_versions, "export_id"),
        orders=orders.drop("run_no"),
        lines=entities.lines(visible_versions, "export_id"),
        scope=("export_id",),
    )


def _get_customer_and_line_versions(versions: DataFrame) -> DataFrame:
    """Return customer and order line versions, with `id` as the join key to their orders.

    Attributes of the other entity type are set to null so that they do not affect deduplication.
    """
    join_key = when(entities.is_entity_type(CUSTOMER), col("customer_id")).when(
        entities.is_entity_type(ORDER_ITEM), col("order_id")
    )
    entity_by_column = dict.fromkeys(
        entities.CUSTOMER_COLUMNS, CUSTOMER
    ) | dict.fromkeys(entities.LINE_COLUMNS, ORDER_ITEM)
    entity_columns = (
        when(entities.is_entity_type(entity), col(name)).alias(name)
        for name, entity in entity_by_column.items()
    )
    keyed_versions = versions.select(
        "since", "entity_type", join_key.alias("id"), *entity_columns
    )
    return keyed_versions.filter("id IS NOT NULL").drop("customer_id", "order_id")
