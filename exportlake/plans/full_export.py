"""Daily pipeline for deployments that use full table exports."""

from __future__ import annotations

import hashlib
import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from exportlake.functions import times
from exportlake.operators import reports
from exportlake.operators.entities import Entities
from exportlake.operators.joins import union_all
from exportlake.operators.reports import DAILY_EARNINGS, ITEM_COUNT, TOP_ORDER
from exportlake.session import run_concurrently
from exportlake.sources import ion_writer
from exportlake.sources.catalog import ExportCatalog
from exportlake.sources.decoded_snapshots import DecodedSnapshots
from exportlake.sources.export_root import ExportRoot, new_export_id
from exportlake.sources.report_store import ReportStore
from exportlake.staging import job_scope
from exportlake.tables import CUSTOMER_ORDER, ITEM, TOTAL_TYPE, KeyValueTable


def run_full_export(
    root: ExportRoot,
    order_table: DataFrame,
    item_table: DataFrame,
    day: date | str | None = None,
    database: str | None = None,
    as_of: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export both tables, register the exports in the catalog, and publish the three daily reports.

    Reports are written to `<root>/results`, overwriting any for the same day. Returns a one-row summary of
    the published reports. `as_of` and `run_id` are passed to `export_snapshot`: every call creates new
    exports, unless it resumes a run by reusing its `run_id`.
    """
    day = times.report_day(day)
    catalog = ExportCatalog(root, database)
    store = ReportStore(root.spark, f"{root.path}/results")
    sources = {CUSTOMER_ORDER: order_table, ITEM: item_table}

    def publish_report(report: tuple[str, DataFrame]) -> None:
        name, df = report
        store.publish(name, df.withColumn("report_day", lit(day)), [day])

    def export_and_report(table: KeyValueTable) -> None:
        export_id = export_snapshot(root, table, sources[table], as_of, run_id)
        catalog.replace_snapshot(table, get_latest_snapshot_id(root, table))
        snapshot = DecodedSnapshots(
            root, table, f"{root.path}/decoded/{table.sql_name}"
        ).decode([export_id])
        run_concurrently(
            root.spark,
            publish_report,
            _build_table_reports(table, snapshot, day).items(),
        )

    with job_scope(root.spark):
        run_concurrently(root.spark, export_and_report, sources)
    return read_published_summary(store, day)


def export_snapshot(
    root: ExportRoot,
    table: KeyValueTable,
    df: DataFrame,
    as_of: datetime | None = None,
    run_id: str | None = None,
) -> str:
    """Export `df` to a new snapshot directory and return the export ID.

    The marker records that the snapshot reflects all writes before `as_of` (default: now). If `run_id`
    already has a completed snapshot of this table, nothing is written and the existing ID is returned.
    """
    if run_id and (existing_id := get_latest_snapshot_id(root, table, run_id)):
        return existing_id
    return export_lines(
        root,
        table,
        ion_writer.encode_item_lines(df, table),
        as_of or datetime.now(UTC),
        run_id,
    )


def export_lines(
    root: ExportRoot,
    table: KeyValueTable,
    lines: DataFrame,
    as_of: datetime,
    run_id: str | None,
    **metadata,
) -> str:
    """Write serialized lines as a new snapshot, add `metadata` to its marker, and return the export ID."""
    if as_of.tzinfo is None:
        raise ValueError("The instant of a snapshot needs a time zone.")
    export_id = new_export_id(_hash_run_id(run_id or uuid.uuid4().hex))
    ion_writer.write_snapshot(
        root, table, lines, export_id, {"asOf": as_of.isoformat(), **metadata}
    )
    return export_id


def get_latest_snapshot_id(
    root: ExportRoot, table: KeyValueTable, run_id: str | None = None
) -> str | None:
    """Return the ID of the completed snapshot with the latest start time, optionally filtered by `run_id`."""
    for export_id in sorted(root.export_ids(table), reverse=True):
        is_candidate = (
            run_id is None or export_id.endswith(_hash_run_id(run_id))
        ) and root.is_finished(table, export_id)
        # Skip incremental exports in the same root, which have no snapshot directory.
        if is_candidate and root.files.exists(root.snapshot_folder(table, export_id)):
            return export_id
    return None


def get_snapshot_time(
    root: ExportRoot, table: KeyValueTable, export_id: str
) -> datetime:
    """Return a completed snapshot's as-of timestamp. The snapshot reflects all writes before that time."""
    if not root.is_finished(table, export_id):
        raise FileNotFoundError(
            f"{table.name} has no finished export {export_id} in {root.path}"
        )
    marker = root.read_marker(table, export_id)
    if "asOf" not in marker:
        raise ValueError(
            f"The marker of export {export_id} does not give the instant of a snapshot."
        )
    return datetime.fromisoformat(marker["asOf"])


def read_published_summary(store: ReportStore, day: date) -> DataFrame:
    """Return one row with the key metrics from the JSON records published for `day`."""

    def read_report(report_name: str, schema: str) -> DataFrame:
        return store.published(report_name, schema, [day]).drop(store.by, "value")

    earnings = read_report(DAILY_EARNINGS, f"total {TOTAL_TYPE}").toDF("earnings")
    top_order = read_report(
        TOP_ORDER, f"orderId string, customerName string, total {TOTAL_TYPE}"
    )
    # A top order always has an ID, so a missing field means that an empty string was omitted.
    top_order = top_order.fillna({"orderId": ""}).toDF(
        "top_order_id", "top_customer_name", "top_total"
    )
    item_count = read_report(ITEM_COUNT, "totalItems bigint").toDF("total_items")
    metrics = union_all([earnings, top_order, item_count])
    return metrics.agg(
        lit(day).alias("report_day"),
        *(F.max(name).alias(name) for name in metrics.columns),
    )


def _hash_run_id(run_id: str) -> str:
    return hashlib.sha256(run_id.encode()).hexdigest()[:16]


def _build_table_reports(
    table: KeyValueTable, snapshot: DataFrame, day: date
) -> dict[str, DataFrame]:
    if table == ITEM:
        return {ITEM_COUNT: reports.item_count(snapshot)}
    return reports.build_order_reports(Entities.of_table(snapshot, day))
