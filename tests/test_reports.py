"""Test reports against hand-computed results, including how change log counts differ from the current table state."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from exportlake.functions import images, times
from exportlake.operators import changes, reports
from exportlake.operators.entities import Entities
from exportlake.plans import reporting
from exportlake.queries import building_blocks, sales
from exportlake.sizing import create_control_df
from exportlake.sources.datasets import SCHEMAS
from exportlake.sources.quarantine import Quarantine
from exportlake.tables import CUSTOMER_ORDER, ITEM
from tests.small_shop import (
    DAY,
    ROWS,
    change,
    customer,
    make_item_table,
    line,
    order,
    make_order_table,
)
from tests.support import assert_same_rows

INSERTS = [change(1, None, row) for row in ROWS]
EDITS = [
    change(2, line("o1", "i1", 2), line("o1", "i1", 4)),
    change(2, line("o2", "i2", 3), None),
]
# The email address is synthetic.
EMAIL_UPDATES = [change(3, ROWS[0], customer("c1", "Ada", "ada@example.org"))]


def compute_report_metrics(entities):
    """Return daily earnings followed by each top order's ID, total and item count, as strings."""
    earnings = reports.daily_earnings(entities).collect()
    top_orders = reports.get_top_orders(entities).collect()
    return [str(row.total) for row in earnings] + [
        f"{row.order_id} {row.total} {len(row['items'])}" for row in top_orders
    ]


@pytest.mark.parametrize(
    "day, expected",
    [
        (DAY, ["300.96", "o2 59.97 1"]),
        (date(2024, 10, 21), ["105.00", "o3 105.00 1"]),
        (date(2024, 10, 22), []),
    ],
)
def test_snapshot_reports_match_expected_metrics(spark, day, expected):
    assert (
        compute_report_metrics(Entities.of_table(make_order_table(spark), day))
        == expected
    )


def test_top_order_tie_is_broken_by_lowest_order_id(spark):
    tied_rows = [order("o0", "c2", "2024-10-20T10:00:00.000Z"), line("o0", "i2", 3)]
    assert (
        compute_report_metrics(
            Entities.of_table(make_order_table(spark, ROWS + tied_rows), DAY)
        )[1]
        == "o0 59.97 1"
    )


@pytest.mark.parametrize(
    "rows, from_the_log, true",
    [
        (INSERTS + INSERTS, ["300.96", "o2 59.97 1"], ["300.96", "o2 59.97 1"]),
        (INSERTS + EDITS, ["342.96", "o1 82.99 3"], ["261.99", "o1 61.99 2"]),
        (INSERTS + EMAIL_UPDATES, ["300.96", "o1 81.98 4"], ["300.96", "o2 59.97 1"]),
    ],
    ids=["replayed", "edited", "new email"],
)
def test_log_counts_all_versions_and_merged_table_counts_only_latest(
    spark, rows, from_the_log, true
):
    log_df = create_control_df(spark, rows, SCHEMAS["order_changes"])
    assert compute_report_metrics(Entities.of_log(log_df, DAY)) == from_the_log
    assert (
        compute_report_metrics(
            Entities.of_table(changes.merge_changes(log_df, CUSTOMER_ORDER), DAY)
        )
        == true
    )


def test_inserted_item_count_differs_from_live_key_count(spark):
    ops_by_item = {"A": "I", "B": "IU", "C": "ID", "D": "IDI", "E": "U", "F": "U"}
    image = (None, None, None)
    rows = [
        (
            f"e{step}",
            item_id,
            datetime(2025, 1, 1, step, tzinfo=UTC),
            None if op == "D" else image,
            None if op == "I" else image,
        )
        for item_id, ops in ops_by_item.items()
        for step, op in enumerate(ops)
    ]
    log_df = create_control_df(spark, rows, SCHEMAS["item_changes"])
    assert_same_rows(
        reports.count_inserted_items(log_df.filter(images.is_insert())), [(4,)]
    )
    assert_same_rows(
        changes.count_live_keys(log_df, ITEM, make_item_table(spark)), [(8, 5)]
    )


def test_orders_with_invalid_dates_are_quarantined(spark, location):
    quarantine = Quarantine(spark, location)
    reporting.get_snapshot_entities_for_day(
        make_order_table(spark, [*ROWS, order("o7", "c1", "2024-10-20")]),
        quarantine,
        DAY,
    )
    assert_same_rows(
        quarantine.read(), [("CUSTOMER#c1", "ORDER#o7", "2024-10-20", "bad_date")]
    )


def test_parses_only_valid_timestamps_in_storage_format(spark):
    valid = [
        "2024-02-29T23:59:59.999Z",
        "2025-03-09T02:30:00.000Z",
        "0001-01-01T00:00:00.010Z",
        "9999-12-31T00:00:00.000Z",
    ]
    invalid = [
        *(
            "2025-02-29T10:00:00.000Z",
            "2025-13-01T10:00:00.000Z",
            "2025-02-28T24:00:00.000Z",
            "2025-02-28T23:59:60.000Z",
        ),
        *(
            "2025-02-28T10:00:00Z",
            "2025-02-28T10:00:00.000z",
            "2025-02-28T10:00:00.000+00:00",
            "2025-02-28 10:00:00.000Z",
        ),
        *(
            " 2025-02-28T10:00:00.000Z",
            "2025-02-28T10:00:00.000Z\n",
            "2025-02-28",
            "",
            None,
        ),
    ]
    text_col = col("text")
    parsed_df = create_control_df(spark, zip(valid + invalid), "text string").select(
        text_col,
        times.format_instant(times.parse_timestamp(text_col)),
        times.parse_day(text_col),
    )
    expected = [(value, value, date.fromisoformat(value[:10])) for value in valid] + [
        (value, None, None) for value in invalid
    ]
    assert_same_rows(parsed_df, expected)


@pytest.mark.parametrize("query", [building_blocks.sort_by_day, sales.earnings_trend])
def test_results_are_sorted_by_date_ascending(spark, data_root, query):
    days = [
        row.order_date for row in query(spark, str(data_root / "sf0.001")).collect()
    ]
    assert len(days) > 1 and days == sorted(days)
