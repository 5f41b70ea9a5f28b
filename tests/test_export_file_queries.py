"""Tests for the export file queries, with line-by-line Python reference implementations."""

import re
from collections import defaultdict, namedtuple
from datetime import datetime
from functools import cache

import pytest

from exportlake.functions.times import from_micros
from exportlake.queries import exports
from exportlake.sizing import create_control_df
from exportlake.tables import ITEM, TABLES
from tests import plain_ion
from tests.support import read_rows

Line = namedtuple("Line", "object_key line_no line table export_id reason record")
TABLE_BY_NAME = {table.name: table for table in TABLES}


@cache
def all_lines(data_dir) -> list[Line]:
    """Read and decode all non-blank export lines. `export_id` is None for change files."""
    lines = []
    for row in read_rows(data_dir, "export_lines"):
        path_match = re.match(
            "(CustomerOrder|Item)/AWSDynamoDB/(?:data/|([^/]+)/data/)",
            row["object_key"],
        )
        table = None
        export_id = None
        decoded = ("path", None)
        if path_match:
            table = TABLE_BY_NAME[path_match[1]]
            export_id = path_match[2]
            decoded = plain_ion.decode(
                row["line"], table.snapshot_shape if export_id else table.change_shape
            )
        if row["line"].strip(" \t"):
            lines.append(Line(*row.values(), table, export_id, *decoded))
    return lines


def flat(struct, attributes):
    return {
        attribute.column: (struct or {}).get(attribute.stored)
        for attribute in attributes
    }


def read_snapshot_rows(data_dir):
    return [
        {
            "table_name": line.table.name,
            "export_id": line.export_id,
            **flat(line.record, line.table.declared),
        }
        for line in all_lines(data_dir)
        if line.export_id and not line.reason
    ]


def read_change_lines(data_dir):
    return [
        line for line in all_lines(data_dir) if not line.export_id and not line.reason
    ]


def to_change_row(line):
    key = list(flat(line.record["Keys"], line.table.key).values())
    return {
        **flat(line.record["NewImage"], line.table.declared),
        **dict(zip(("pk", "sk"), key, strict=False)),
        "write_time": from_micros(
            (line.record["Metadata"] or {}).get("WriteTimestampMicros")
        ),
    }


def read_finish_times(data_dir, export_type):
    times_by_export = defaultdict(list)
    for event in read_rows(data_dir, "bucket_events"):
        manifest_match = re.fullmatch(
            r"(CustomerOrder|Item)/AWSDynamoDB/([^/]+)/.*manifest-files\.json",
            event["object_key"],
        )
        if manifest_match and event["export_type"] == export_type:
            times_by_export[manifest_match.groups()].append(event["event_time"])
    return {export: min(event_times) for export, event_times in times_by_export.items()}


def read_current_rows(data_dir):
    finish_times = read_finish_times(data_dir, "FULL_EXPORT")
    latest_exports = dict(
        sorted(finish_times, key=lambda export: (finish_times[export], export))
    )
    return [
        row
        for row in read_snapshot_rows(data_dir)
        if latest_exports.get(row["table_name"]) == row["export_id"]
    ]


def parse_date(text):
    """Return the date of an ISO timestamp, or None if invalid. Ignores case, as date patterns do."""
    text = (text or "").upper()
    try:
        timestamp = datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError:
        return None
    return (
        timestamp.date()
        if timestamp.isoformat(timespec="milliseconds") + "Z" == text
        else None
    )


def total(amounts):
    non_null = [amount for amount in amounts if amount is not None]
    return sum(non_null) if non_null else None


def compute_order_metrics(rows, day, collection_type):
    reports = compute_order_reports(rows, day, collection_type)
    earnings = reports.get("earnings", {})
    top_order = reports.get("top_order", {})
    return {
        "earnings": earnings.get("total"),
        "top_total": top_order.get("total"),
        "top_order_id": top_order.get("order_id"),
    }


def nulls_first(values):
    return [(value is not None, value) for value in values]


def compute_order_reports(rows, day, collection_type):
    """Compute the earnings and top order reports using nested loop joins.

    Pass `list` as `collection_type` to keep duplicate row versions, or `set` to deduplicate them.
    """

    def select_entities(entity_type, *columns, predicate=lambda row: True):
        return collection_type(
            tuple(map(row.get, columns))
            for row in rows
            if row["entity_type"] == entity_type and predicate(row)
        )

    day_pattern = re.compile(rf"{day}T([01]\d|2[0-3])(:[0-5]\d){{2}}\.\d{{3}}Z")
    orders = select_entities(
        "ORDER",
        "order_id",
        "customer_id",
        predicate=lambda row: day_pattern.fullmatch(row["date_text"] or ""),
    )
    lines = select_entities(
        "ORDER_ITEM", "order_id", "item_id", "item_name", "quantity", "price"
    )
    joined_lines = [
        (order_id, customer_id, line)
        for order_id, customer_id in orders
        for line_order_id, *line in lines
        if order_id is not None and order_id == line_order_id
    ]
    groups = defaultdict(list)
    for customer_key, name, _ in select_entities(
        "CUSTOMER", "customer_id", "name", "email"
    ):
        for order_id, customer_id, line in joined_lines:
            if customer_id is not None and customer_id == customer_key:
                groups[order_id, customer_id, name].append(line)

    def sum_line_amounts(order_lines):
        return total(
            None if None in (price, quantity) else price * quantity
            for *_, quantity, price in order_lines
        )

    def to_report_item(item_id, item_name, quantity, price):
        fits_int32 = quantity is not None and abs(quantity) < 2**31
        return (
            item_id,
            item_name,
            int(quantity) if fits_int32 else None,
            None if price is None else float(price),
        )

    reports = {}
    if joined_lines:
        reports["earnings"] = {
            "order_date": f"{day}T00:00:00.000Z",
            "total": sum_line_amounts(line for *_, line in joined_lines),
        }
    if groups:
        totals = {
            group: sum_line_amounts(group_lines)
            for group, group_lines in groups.items()
        }
        top_group = min(
            totals,
            key=lambda group: (
                totals[group] is None,
                -(totals[group] or 0),
                nulls_first(group),
            ),
        )
        items = sorted(
            (to_report_item(*line) for line in groups[top_group]), key=nulls_first
        )
        order_fields = dict(
            zip(("order_id", "customer_id", "customer_name"), top_group, strict=True)
        )
        reports["top_order"] = order_fields | {
            "total": totals[top_group],
            "items": items,
        }
    return reports


def count_inserted_items(data_dir) -> int:
    id_pairs = [
        [(line.record[image] or {}).get("itemId") for image in ("OldImage", "NewImage")]
        for line in read_change_lines(data_dir)
        if line.table == ITEM
    ]
    return len({new_id for old_id, new_id in id_pairs if new_id not in (old_id, None)})


@pytest.mark.parametrize("scan", [exports.scan_full_export, exports.scan_change_export])
def test_strict_scan_fails_on_malformed_line(spark, awkward_dir, scan):
    with pytest.raises(Exception, match="Unreadable export line"):
        scan(spark, str(awkward_dir), strict=True).count()
