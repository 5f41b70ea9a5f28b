"""Daily reports computed from a snapshot, from a change log only, or from both merged.

`day` defaults to a day that the example datasets cover; pass None for today in UTC.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline

from exportlake.functions.times import ISO_TIMESTAMP_PATTERN
from exportlake.operators import changes, reports
from exportlake.operators.entities import Entities
from exportlake.plans import reporting, scans
from exportlake.plans.query_history import QueryHistory
from exportlake.queries.workspace import place, restored_snapshots
from exportlake.sources.catalog import ExportCatalog
from exportlake.sources.datasets import load
from exportlake.sources.quarantine import Quarantine
from exportlake.tables import ITEM, TOTAL_TYPE

SNAPSHOT_TIME = datetime(2025, 2, 28, 20, tzinfo=UTC)
SNAPSHOT_DAY = SNAPSHOT_TIME.date()
LOG_DAY = date(2025, 3, 14)

CATEGORY_EARNINGS_BY_DAY_SQL = f"""
    WITH orders AS (
        SELECT order_id, try_cast(left(date_text, 10) AS date) AS order_date, count(*) AS copies
        FROM customer_order
        WHERE entity_type = 'ORDER' AND date_text RLIKE r'{ISO_TIMESTAMP_PATTERN}'
          AND try_cast(left(date_text, 10) AS date) BETWEEN ? AND ?
        GROUP BY ALL
    ), amounts AS (
        SELECT line.order_id, sum(line.price * line.quantity) AS amount
        FROM customer_order AS line JOIN item USING (item_id)
        WHERE line.entity_type = 'ORDER_ITEM' AND item.category = ?
        GROUP BY ALL
    )
    SELECT order_date, count(*) AS order_count, CAST(sum(amount * copies) AS decimal(31,2)) AS total
    FROM orders JOIN amounts USING (order_id)
    GROUP BY order_date
"""

RECORDS_BY_DAY_SQL = """
    SELECT Item.entity_type AS "entity", date(parse_datetime(Item."date", ?)) AS "day",
           count(*) AS "records", sum(Item.price * Item.quantity) AS "amount"
    FROM "customer_order"
    GROUP BY "entity", "day"
"""

ORDERS_BY_TOTAL_SQL = (
    "SELECT order_id, SUM(price * quantity) AS order_total FROM customer_order WHERE entity_type = ? "
    "GROUP BY order_id ORDER BY order_total DESC NULLS LAST, order_id NULLS LAST"
)


def daily_earnings_full(
    spark: SparkSession,
    data_dir: str,
    day: date | None = SNAPSHOT_DAY,
    location: str | None = None,
) -> DataFrame:
    """Compute the day's revenue from a snapshot of the order table.

    Orders with an invalid date are excluded, logged and quarantined at `location`.
    """
    return reports.daily_earnings(
        _load_snapshot_entities(spark, data_dir, day, location)
    )


def top_order_full(
    spark: SparkSession,
    data_dir: str,
    day: date | None = SNAPSHOT_DAY,
    location: str | None = None,
) -> DataFrame:
    """Return the day's most expensive order from a snapshot, with its customer and all its lines.

    Orders with an invalid date are excluded, logged and quarantined at `location`.
    """
    return reports.get_top_orders(
        _load_snapshot_entities(spark, data_dir, day, location)
    ).drop("order_date")


def item_count_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items in a snapshot of the item table."""
    return reports.item_count(load(spark, data_dir, "item_catalog"))


def daily_earnings_changes(
    spark: SparkSession, data_dir: str, day: date | None = LOG_DAY
) -> DataFrame:
    """Compute the day's revenue from the change log only, counting every distinct version and ignoring deletes."""
    return reports.daily_earnings(_load_log_entities(spark, data_dir, day))


def top_order_changes(
    spark: SparkSession, data_dir: str, day: date | None = LOG_DAY
) -> DataFrame:
    """Return the day's most expensive order from the change log only, counting every distinct version."""
    return reports.get_top_orders(_load_log_entities(spark, data_dir, day)).drop(
        "order_date"
    )


def item_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all inserted items from the change log only, ignoring deletes."""
    return reports.count_inserted_items(
        changes.get_inserted_rows(load(spark, data_dir, "item_changes"), ITEM)
    )


def live_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items that remain after applying all changes, with and without the base snapshot."""
    change_log = load(spark, data_dir, "item_changes")
    catalog = load(spark, data_dir, "item_catalog")
    return changes.count_live_keys(change_log, ITEM, catalog)


def current_order_reports(
    spark: SparkSession, data_dir: str, day: date | None = LOG_DAY
) -> DataFrame:
    """Compute the day's actual earnings and top order after merging all changes into the snapshot."""
    change_log = load(spark, data_dir, "order_changes")
    snapshot = load(spark, data_dir, "customer_order")
    return reporting.build_current_reports(snapshot, change_log, day)


def write_results(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Backfill daily earnings and top orders, or recompute one `day`. Output is partitioned by report and day."""
    return reporting.backfill(
        load(spark, data_dir, "customer_order"), place(spark, location), day
    )


def parameterized_sql(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run ad hoc SQL with positional parameters to compute January's daily earnings from books."""
    reporting.register_tables(
        load(spark, data_dir, "customer_order"), load(spark, data_dir, "item_catalog")
    )
    parameters = [date(2025, 1, 1), date(2025, 1, 31), "Books"]
    return reporting.run_sql(
        spark, CATEGORY_EARNINGS_BY_DAY_SQL, parameters, place(spark, location)
    )


def publish_query_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run three statements, one of which fails, and return the query history with each run's published records."""
    reporting.register_tables(load(spark, data_dir, "customer_order"))
    history = QueryHistory(spark, place(spark, location))
    history.run_all(
        [
            (ORDERS_BY_TOTAL_SQL, ["ORDER_ITEM"]),
            ("SELECT no_such_column FROM customer_order", []),
            (ORDERS_BY_TOTAL_SQL, ["x' OR '1'='1"]),
        ]
    )
    record = from_json("record", f"orderId string, orderTotal {TOTAL_TYPE}")
    return history.with_records().select(
        *("run_no", "row_no", "statement", "parameters", "state"),
        inline(array(record)).alias("order_id", "order_total"),
    )


def query_export_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run ad hoc standard SQL directly on the latest snapshot's files to aggregate records by entity and day."""
    catalog = ExportCatalog(restored_snapshots(spark, data_dir))
    scans.register_current_snapshots(catalog, load(spark, data_dir, "bucket_events"))
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
    return reporting.run_sql(
        catalog.sql_session(),
        RECORDS_BY_DAY_SQL,
        [timestamp_format],
        place(spark, location),
    )


def _load_snapshot_entities(
    spark: SparkSession, data_dir: str, day: date | None, location: str | None
) -> Entities:
    quarantine = Quarantine(spark, place(spark, location))
    return reporting.get_snapshot_entities_for_day(
        load(spark, data_dir, "customer_order"), quarantine, day
    )


def _load_log_entities(
    spark: SparkSession, data_dir: str, day: date | None
) -> Entities:
    return reporting.get_log_entities_for_day(
        load(spark, data_dir, "order_changes"), day
    )
