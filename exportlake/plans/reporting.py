"""Daily reports, backfills and ad hoc SQL over snapshots and change logs already loaded as tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from exportlake.functions import times
from exportlake.operators import changes, entities, reports
from exportlake.operators.entities import Entities
from exportlake.plans.query_history import QueryHistory
from exportlake.session import run_concurrently
from exportlake.sources.quarantine import Quarantine
from exportlake.sources.report_store import ReportStore
from exportlake.sources.stored_table import TableVersion
from exportlake.staging import job_scope
from exportlake.tables import CUSTOMER_ORDER, ITEM


def get_snapshot_entities_for_day(
    snapshot: DataFrame, quarantine: Quarantine, day: date | str | None = None
) -> Entities:
    """Return the entities needed to report on `day` (default: today), quarantining orders without a valid date."""
    undated_orders = snapshot.filter(entities.is_undated_order()).select(
        "pk", "sk", "date_text"
    )
    quarantine.sift(undated_orders.withColumn("reason", lit("bad_date")))
    return Entities.of_table(snapshot, times.report_day(day))


def get_log_entities_for_day(
    change_log: DataFrame, day: date | str | None = None
) -> Entities:
    """Return every distinct entity version needed to report on `day` (default: today) from the change log alone."""
    return Entities.of_log(change_log, times.report_day(day))


def build_current_reports(
    base: DataFrame, change_log: DataFrame, day: date | str | None = None
) -> DataFrame:
    """Merge `change_log` into `base` and return the top order and `day_total` for `day` (default: today)."""
    day = times.report_day(day)
    order_reports = reports.build_order_reports(
        Entities.of_table(changes.merge_changes_for_day(change_log, base, day), day)
    )
    earnings = order_reports[reports.DAILY_EARNINGS].withColumnRenamed(
        "total", "day_total"
    )
    return earnings.join(order_reports[reports.TOP_ORDER], "order_date")


def backfill(snapshot: DataFrame, location: str, day: date | None = None) -> DataFrame:
    """Recompute and overwrite the stored earnings and top orders from a snapshot, for all days or only `day`.

    Returns one row per stored day, read back from `location`.
    """
    store = ReportStore(snapshot.sparkSession, location, by="order_date")

    def overwrite_report(report: tuple[str, DataFrame]) -> TableVersion:
        return store.store(*report, [day]) if day else store.store_whole(*report)

    with job_scope(snapshot.sparkSession):
        run_concurrently(
            snapshot.sparkSession,
            overwrite_report,
            reports.build_order_reports(Entities.of_table(snapshot, day)).items(),
        )

    earnings, top_orders = (
        store.table(name).read() for name in (reports.DAILY_EARNINGS, reports.TOP_ORDER)
    )
    top_order_summary = top_orders.select(
        "order_date",
        *(
            col(name).alias(f"top_{name}")
            for name in ("order_id", "customer_id", "total")
        ),
        size("items").cast("long").alias("top_lines"),
    )
    return earnings.withColumnRenamed("total", "earnings").join(
        top_order_summary, "order_date", "left"
    )


def register_tables(
    order_table: DataFrame, item_table: DataFrame | None = None
) -> None:
    """Register snapshots as the temporary views `customer_order` and `item`."""
    order_table.createOrReplaceTempView(CUSTOMER_ORDER.sql_name)
    if item_table is not None:
        item_table.createOrReplaceTempView(ITEM.sql_name)


def run_sql(
    spark: SparkSession, statement: str, parameters: Sequence, location: str
) -> DataFrame:
    """Run a query with positional `?` parameters, add it to the history at `location`, and return its rows."""
    history = QueryHistory(spark, location)
    return history.result(history.run(statement, parameters))
