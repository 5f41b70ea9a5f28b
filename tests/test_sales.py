"""Test the category rollup's aggregates at each grouping level and its shuffle volume."""

from datetime import date
from decimal import Decimal

import pytest

from exportlake.operators import sales
from exportlake.operators.entities import Entities
from exportlake.sizing import create_control_df
from tests.small_shop import order, make_order_table
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    measured_work,
    force_full_sampling,
    settings,
)

OCTOBER = date(2024, 10, 1)
NOVEMBER = date(2024, 11, 1)
CATALOG = [("book", "Books"), ("shirt", "Clothing"), ("pen", None), ("mug", "Unlisted")]


def make_order_in_month(month, order_id, customer_id="c1"):
    return order(order_id, customer_id, f"{month}T10:00:00.000Z")


def line(order_id, item_id, price, quantity):
    decimal_values = (
        None if value is None else Decimal(value) for value in (price, quantity)
    )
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
        None,
        *decimal_values,
    )


def rollup(spark, orders_df):
    catalog_df = create_control_df(spark, CATALOG, "item_id string, category string")
    return sales.compute_category_rollup(Entities.of_table(orders_df), catalog_df)


@pytest.mark.parametrize("large", [False, True], ids=["small", "as if large"])
def test_rollup_counts_distinct_orders_across_months_categories_and_nulls(spark, large):
    # Synthetic rows. The first order appears three times across two months.
    rows = [
        make_order_in_month(OCTOBER, "o1"),
        make_order_in_month(OCTOBER, "o1", "c2"),
        make_order_in_month(NOVEMBER, "o1", "c3"),
        line("o1", "book", 10, 1),
        line("o1", "book", 10, 1),
        line("o1", "shirt", 5, None),
        make_order_in_month(NOVEMBER, ""),
        line("", "pen", None, 3),
        line("", "mug", 2, -3),
        line("", None, 7, 1),
        make_order_in_month(OCTOBER, None),
        line(None, "book", 10, 1),
        make_order_in_month(OCTOBER, "without lines"),
        order("undated", "c1", None),
        line("undated", "book", 10, 1),
    ]
    expected = [
        (OCTOBER, "Books", 1, 4, 40),
        (OCTOBER, "Clothing", 1, 0, 0),
        (OCTOBER, None, 1, 4, 40),
        (NOVEMBER, "Books", 1, 2, 20),
        (NOVEMBER, "Clothing", 1, 0, 0),
        (NOVEMBER, "Other", 1, 0, -6),
        (NOVEMBER, "Unlisted", 1, 1, 7),
        (NOVEMBER, None, 2, 3, 21),
        (None, "Books", 1, 6, 60),
        (None, "Clothing", 1, 0, 0),
        (None, "Other", 1, 0, -6),
        (None, "Unlisted", 1, 1, 7),
        (None, None, 2, 7, 61),
    ]
    with settings(spark, LARGE_INPUT_CONF if large else {}), force_full_sampling():
        assert_same_rows(rollup(spark, make_order_table(spark, rows)), expected)
        assert rollup(spark, make_order_table(spark, rows[-5:])).isEmpty()


def test_rollup_shuffles_three_rows_per_order_regardless_of_line_count(spark, location):
    rows = [make_order_in_month(OCTOBER, f"o{i}") for i in range(500)]
    rows += [
        line(f"o{i}", item_id, 1, 1)
        for i in range(500)
        for item_id in ("book", "shirt")
    ]
    rows += [line("o0", f"i{i}", 1, 1) for i in range(1000)]
    make_order_table(spark, rows).coalesce(1).write.parquet(location)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured_work(
        spark
    ) as metrics:
        assert (None, None, 500, 2000, 2000) in rollup(
            spark, spark.read.parquet(location)
        ).collect()
    assert metrics["shuffled"] < 3.1 * 500
