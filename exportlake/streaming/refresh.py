"""Streaming jobs that refresh a table's reports whenever one of its exports completes.

They consume object-created notifications (`object_key`, `event_time`, `export_type`) from an
event queue or from `ExportRoot.notice_stream`. All exports in a micro-batch are processed together.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    json_object_keys,
    lit,
    sort_array,
    unix_micros,
)
from pyspark.sql.types import StructType

from exportlake import sizing
from exportlake.functions import object_keys, times
from exportlake.functions.cells import to_camel_case
from exportlake.operators import changes, entities, envelopes, inventory, reports
from exportlake.operators.entities import Entities
from exportlake.operators.joins import union_all
from exportlake.operators.reports import DAILY_EARNINGS, ITEM_COUNT, TOP_ORDER
from exportlake.session import run_concurrently
from exportlake.sources.catalog import ExportCatalog
from exportlake.sources.decoded_snapshots import DecodedSnapshots
from exportlake.sources.export_root import ExportRoot
from exportlake.sources.report_store import ReportStore
from exportlake.staging import stage_if_large
from exportlake.streaming.change_files import DecodedChangeFiles
from exportlake.streaming.job import StreamJob
from exportlake.tables import (
    CUSTOMER_ORDER,
    FULL_EXPORT,
    INCREMENTAL_EXPORT,
    ITEM,
    TABLES,
    TOTAL_TYPE,
    KeyValueTable,
)

log = logging.getLogger(__name__)

FinishTimes = dict[str, datetime]
"""Mapping of export ID to finish time for a single table."""

_SUMMARY_SCHEMA = (
    f"table_name string, export_id string, finish_time timestamp, earnings {TOTAL_TYPE}, "
    f"top_order_id string, top_total {TOTAL_TYPE}, total_items bigint"
)
_ERRORS_SCHEMA = "table_name string, export_id string, error string"
_METRICS_BY_REPORT = {
    DAILY_EARNINGS: ["total AS earnings"],
    TOP_ORDER: ["order_id AS top_order_id", "total AS top_total"],
    ITEM_COUNT: ["total_items"],
}
_TABLE_BY_REPORT = {
    DAILY_EARNINGS: CUSTOMER_ORDER,
    TOP_ORDER: CUSTOMER_ORDER,
    ITEM_COUNT: ITEM,
}
_REPORT_COLUMN_TYPES = {
    **dict.fromkeys(
        ("order_date", "order_id", "customer_id", "customer_name"), "string"
    ),
    "total": TOTAL_TYPE,
    "items": "array<struct<item_id string, item_name string, quantity int, price double>>",
    "total_items": "bigint",
}
_RECORD_FIELDS = ", ".join(
    f"{to_camel_case(column)} {dtype}" for column, dtype in _REPORT_COLUMN_TYPES.items()
)
_RAW_RECORD_SCHEMA = "table_name string, export_id string, report string, value string"


class ReportRefresh(StreamJob):
    """Publishes each export's reports as tables and JSON under `<location>/results`, and maintains a summary.

    The summary is written last and also tracks which exports have been processed. An export's report date
    comes from its earliest notification, so one with an earlier event time triggers reprocessing.
    """

    export_type: str

    def __init__(self, root: ExportRoot, location: str, database: str | None = None):
        super().__init__(root.spark, location)
        self.root = root
        self.catalog = ExportCatalog(root, database)
        self.store = ReportStore(root.spark, f"{location}/results", by="export_id")
        self.summary = self.table("summary")
        self.errors = self.table("errors")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        matches_export_type = col("export_type") == self.export_type
        return stream_df.filter(
            matches_export_type & object_keys.is_marker_file(col("object_key"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        summary = self.summary.current()
        exports = inventory.get_completed_exports(batch_df)
        updates = _collect_finish_times(
            _filter_new_or_earlier_exports(exports, summary.read())
            if summary
            else exports
        )
        pending_by_table = {table: updates.pop(table.name, {}) for table in TABLES}
        self._report_unknown(updates, batch_id)

        def refresh_table(table: KeyValueTable) -> list[DataFrame]:
            self.register(table, pending_by_table[table])
            return self._publish_reports(table, pending_by_table[table])

        metrics = run_concurrently(
            self.spark,
            refresh_table,
            [table for table in TABLES if pending_by_table[table]],
        )
        if metrics or not summary:
            self.summary.replace(
                self._summarised(pending_by_table, list(chain(*metrics))), batch_id
            )

    def result(self) -> DataFrame:
        summary_df = self.summary.read().withColumn(
            "finish_time", times.utc_day(col("finish_time"))
        )
        return summary_df.withColumnRenamed("finish_time", "report_day")

    def published(self) -> DataFrame:
        """Read all published JSON records with their source export, `report`, JSON keys (`fields`) and values."""
        dfs = [
            sizing.create_empty_df(
                self.spark,
                StructType.fromDDL(f"{_RAW_RECORD_SCHEMA}, {_RECORD_FIELDS}"),
            )
        ]
        for report_name, table in _TABLE_BY_REPORT.items():
            if self.store.records(report_name).current():
                source_cols = {
                    "table_name": lit(table.name),
                    "report": lit(report_name),
                }
                dfs.append(
                    self.store.published(report_name, _RECORD_FIELDS).withColumns(
                        source_cols
                    )
                )
        return union_all(dfs).select(
            lit(self.export_type).alias("export_type"),
            *("table_name", "export_id", "report"),
            sort_array(json_object_keys("value")).alias("fields"),
            *(
                col(to_camel_case(column)).alias(column)
                for column in _REPORT_COLUMN_TYPES
            ),
        )

    @abstractmethod
    def register(self, table: KeyValueTable, pending: FinishTimes) -> None:
        """Update the catalog for the newly completed exports in `pending`."""

    @abstractmethod
    def reports_on(
        self, table: KeyValueTable, pending: FinishTimes
    ) -> dict[str, DataFrame]:
        """Build the table's reports for the pending exports, keyed by report name."""

    def report_days(self, pending: FinishTimes) -> DataFrame:
        """Return a DataFrame mapping each `export_id` to the `order_date` its reports cover."""
        report_dates = [
            (export_id, finish_time.date())
            for export_id, finish_time in pending.items()
        ]
        return sizing.create_control_df(
            self.spark, report_dates, "export_id string, order_date date"
        )

    def _publish_reports(
        self, table: KeyValueTable, pending: FinishTimes
    ) -> list[DataFrame]:
        report_dfs = self.reports_on(table, pending)

        def publish_and_get_metrics(report_name: str) -> DataFrame:
            df = (
                report_dfs[report_name].drop("order_date")
                if report_name == TOP_ORDER
                else report_dfs[report_name]
            )
            stored_df = self.store.publish(report_name, df, pending)
            metrics_df = stored_df.selectExpr(
                "export_id", *_METRICS_BY_REPORT[report_name]
            )
            return metrics_df.withColumn("table_name", lit(table.name))

        return run_concurrently(self.spark, publish_and_get_metrics, report_dfs)

    def _summarised(
        self,
        pending_by_table: dict[KeyValueTable, FinishTimes],
        metrics: list[DataFrame],
    ) -> DataFrame:
        """Return the summary with one row upserted per pending export, even if its reports are empty."""
        placeholder_rows = [
            (table.name, export_id, finish_time, None, None, None, None)
            for table, exports in pending_by_table.items()
            for export_id, finish_time in exports.items()
        ]
        key_cols = ["table_name", "export_id"]
        pending_df = sizing.create_control_df(
            self.spark, placeholder_rows, _SUMMARY_SCHEMA
        )
        agg_exprs = (
            F.max(name).alias(name)
            for name in pending_df.columns
            if name not in key_cols
        )
        updates_df = (
            union_all([pending_df, *metrics]).groupBy(*key_cols).agg(*agg_exprs)
        )
        summary = self.summary.current()
        return (
            updates_df.unionByName(
                summary.read().join(pending_df, key_cols, "left_anti")
            )
            if summary
            else updates_df
        )

    def _report_unknown(
        self, unknown_tables: dict[str, FinishTimes], batch_id: int
    ) -> None:
        errors = [
            (
                table_name,
                export_id,
                f"Export {export_id} is of the unknown table {table_name}",
            )
            for table_name, exports in unknown_tables.items()
            for export_id in exports
        ]
        for *_, message in errors:
            log.error(message)
        if errors:
            errors_df = sizing.create_control_df(self.spark, errors, _ERRORS_SCHEMA)
            self.errors.replace(self.errors.plus(errors_df).distinct(), batch_id)


class SnapshotRefresh(ReportRefresh):
    """Builds reports for each completed snapshot independently and registers the latest as the catalog table."""

    export_type = FULL_EXPORT

    def register(self, table: KeyValueTable, pending: FinishTimes) -> None:
        finish_times = dict(pending)
        if summary := self.summary.current():
            processed_df = summary.read().filter(
                (col("table_name") == table.name) & ~col("export_id").isin(*pending)
            )
            latest_processed_df = processed_df.orderBy(
                desc("finish_time"), desc("export_id")
            ).limit(1)
            finish_times |= _collect_finish_times(latest_processed_df).get(
                table.name, {}
            )
        latest_export_id = max(
            finish_times, key=lambda export_id: (finish_times[export_id], export_id)
        )
        self.catalog.replace_snapshot(table, latest_export_id)

    def reports_on(
        self, table: KeyValueTable, pending: FinishTimes
    ) -> dict[str, DataFrame]:
        df = self._decoded(table).decode(pending)
        dates_df = self.report_days(pending)
        if table == ITEM:
            counts_df = dates_df.select("export_id").join(
                reports.item_count(df, "export_id"), "export_id", "left"
            )
            return {ITEM_COUNT: counts_df.fillna(0)}
        snapshot_entities = Entities.of_table(df, scope=["export_id"])
        orders_df = stage_if_large(
            snapshot_entities.orders.join(
                broadcast(dates_df), dates_df.columns, "left_semi"
            )
        )
        return reports.build_order_reports(snapshot_entities.with_orders(orders_df))

    def quarantined(self, table: KeyValueTable) -> DataFrame:
        """Return the malformed lines from the table's completed snapshots."""
        return self._decoded(table).quarantined()

    def _decoded(self, table: KeyValueTable) -> DecodedSnapshots:
        return DecodedSnapshots(
            self.root, table, f"{self.location}/decoded/{table.sql_name}"
        )


class ChangeRefresh(ReportRefresh):
    """Builds reports for each completed export from the full change log, counting every record version."""

    export_type = INCREMENTAL_EXPORT

    def register(self, table: KeyValueTable, pending: FinishTimes) -> None:
        self.catalog.ensure_change_log(table)

    def reports_on(
        self, table: KeyValueTable, pending: FinishTimes
    ) -> dict[str, DataFrame]:
        records_df = self._decoded(table).catch_up()
        if table == ITEM:
            count_df = reports.count_inserted_items(
                changes.get_inserted_rows_from_records(records_df, table)
            )
            return {
                ITEM_COUNT: count_df.withColumn(
                    "export_id", explode(lit(list(pending)))
                )
            }

        dates_df = self.report_days(pending)
        images_df = envelopes.unwrap_changes(records_df, table).select("new_image.*")
        orders_df = entities.orders(
            images_df.filter(
                entities.is_in_date_range({ts.date() for ts in pending.values()})
            )
        )
        report_orders_df = stage_if_large(
            orders_df.join(broadcast(dates_df), "order_date", "left_semi")
        )
        report_dfs = reports.build_order_reports(
            Entities.of_table(images_df).with_orders(report_orders_df).distinct()
        )
        return {
            name: df.join(broadcast(dates_df), "order_date")
            for name, df in report_dfs.items()
        }

    def quarantined(self, table: KeyValueTable) -> DataFrame:
        """Return the malformed lines from the table's change files."""
        return self._decoded(table).quarantine.read().select("file", "reason", "line")

    def _decoded(self, table: KeyValueTable) -> DecodedChangeFiles:
        return DecodedChangeFiles(
            self.root, table, f"{self.location}/decoded/{table.sql_name}"
        )


def _collect_finish_times(exports_df: DataFrame) -> dict[str, FinishTimes]:
    finish_times_df = exports_df.select(
        "table_name", "export_id", unix_micros("finish_time")
    )
    finish_times_by_table: dict[str, FinishTimes] = {}
    for table_name, export_id, finish_time in sizing.collect_control_rows(
        finish_times_df, "exports"
    ):
        finish_times_by_table.setdefault(table_name, {})[export_id] = times.from_micros(
            finish_time
        )
    return finish_times_by_table


def _filter_new_or_earlier_exports(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return the exports in `df` that are new or have an earlier finish time than the one in `summary_df`."""
    processed_df = summary_df.selectExpr(
        "table_name", "export_id", "finish_time AS known_time"
    )
    return df.join(processed_df, ["table_name", "export_id"], "left").filter(
        "(finish_time >= known_time) IS NOT TRUE"
    )
