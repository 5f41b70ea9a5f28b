"""A sample shop dataset small enough to verify reports by hand. Names and emails are fictional."""

from datetime import UTC, date, datetime
from decimal import Decimal

from exportlake.sizing import create_control_df
from exportlake.sources.datasets import SCHEMAS

DAY = date(2024, 10, 20)
ITEMS = {
    "i1": ("Pen", Decimal("10.50")),
    "i2": ("Book", Decimal("19.99")),
    "i3": ("Lamp", Decimal("200.00")),
}


def customer(customer_id, name, email):
    key = f"CUSTOMER#{customer_id}"
    return (
        key,
        key,
        customer_id,
        None,
        "CUSTOMER",
        None,
        email,
        name,
        None,
        None,
        None,
        None,
    )


def order(order_id, customer_id, date_text):
    return (
        f"CUSTOMER#{customer_id}",
        f"ORDER#{order_id}",
        customer_id,
        date_text,
        "ORDER",
        order_id,
        *[None] * 6,
    )


def line(order_id, item_id, quantity):
    key = f"ORDER#{order_id}", f"ORDER_ITEM#{item_id}"
    return (
        *key,
        None,
        None,
        "ORDER_ITEM",
        order_id,
        None,
        None,
        item_id,
        *ITEMS[item_id],
        Decimal(quantity),
    )


ROWS = [
    customer("c1", "Ada", "ada@example.com"),
    customer("c2", "Bo", "bo@example.com"),
    order("o1", "c1", "2024-10-20T00:00:00.000Z"),
    line("o1", "i1", 2),
    line("o1", "i2", 1),
    order("o2", "c2", "2024-10-20T23:59:59.999Z"),
    line("o2", "i2", 3),
    order("o3", "c1", "2024-10-21T00:00:00.000Z"),
    line("o3", "i1", 10),
    order("o4", "nobody", "2024-10-20T12:00:00.000Z"),
    line("o4", "i3", 1),
    order("o5", "c2", "2024-10-20T08:00:00.000Z"),
    line("o9", "i1", 1),
]


def make_order_table(spark, rows=ROWS):
    return create_control_df(spark, rows, SCHEMAS["customer_order"])


def make_order_changelog(spark, changes):
    return create_control_df(spark, changes, SCHEMAS["order_changes"])


def make_item_table(spark):
    rows = [
        (item_id, None, name, price, "blue") for item_id, (name, price) in ITEMS.items()
    ]
    return create_control_df(spark, rows, SCHEMAS["item_catalog"])


def change(export_no, old_row, new_row):
    """Build a change record. `old_row` is None for an insert and `new_row` is None for a delete."""
    write_time = datetime(2024, 10, 20, export_no, tzinfo=UTC)
    return (
        f"e{export_no}",
        *(new_row or old_row)[:2],
        write_time,
        new_row and new_row[2:],
        old_row and old_row[2:],
    )
