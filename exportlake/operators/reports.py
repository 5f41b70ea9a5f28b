"""The three daily reports and their underlying joins and aggregations.

Ids may be duplicated, in which case every combination of order, line and customer counts. The reports
avoid this join fan-out by pre-aggregating lines per order and multiplying by the duplicate counts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc_nulls_last,
    flatten,
    sort_array,
    struct,
)

from exportlake.functions.lines import line_amount, line_struct
from exportlake.functions.times import parse_timestamp
from exportlake.operators import entities, joins
from exportlake.operators.entities import Entities
from exportlake.staging import stage, stage_if_large
from exportlake.tables import ORDER, TOTAL_TYPE

DAILY_EARNINGS = "daily_earnings"
TOP_ORDER = "top_order"
ITEM_COUNT = "item_count"


def daily_earnings(shop: Entities) -> DataFrame:
    """Compute the exact `total` for each `order_date` with at least one order line."""
    return _sum_by_day(shop.order_days(), shop)


def compute_order_totals(shop: Entities) -> DataFrame:
    """Compute the exact `total` per day, order, customer and `customer_name`."""
    hot_customer_keys = joins.HotKeys(shop.orders, [*shop.scope, "customer_id"])
    joined = hot_customer_keys.join(
        _compute_totals_by_customer_id(shop), _count_customer_names(shop)
    )
    return _scale_by_customer_rows(joined, shop).drop("copies")


def get_top_orders(shop: Entities) -> DataFrame:
    """Return each day's most expensive order, with its customer and sorted `items`."""
    return _get_top_order_per_day(
        stage_if_large(_compute_totals_by_customer_id(shop)), shop
    )


def build_order_reports(
    shop: Entities, always_stage: bool = False
) -> dict[str, DataFrame]:
    """Build the daily earnings and top order reports, keyed by name, from one join of orders and lines.

    For small inputs the join is recomputed for each report unless `always_stage` is set.
    """
    totals = _compute_totals_by_customer_id(shop)
    totals = stage(totals) if always_stage else stage_if_large(totals)
    return {
        DAILY_EARNINGS: _sum_by_day(totals, shop),
        TOP_ORDER: _get_top_order_per_day(totals, shop),
    }


def get_most_expensive_order(totals: DataFrame) -> DataFrame:
    """Return the row of `compute_order_totals` with the highest total across all days."""
    tiebreakers = ["order_id", "customer_id", "customer_name", "order_date"]
    return totals.orderBy(desc_nulls_last("total"), *tiebreakers).limit(1)


def item_count(items: DataFrame, *scope: str) -> DataFrame:
    """Count the items in a snapshot as `total_items`."""
    return items.groupBy(*scope).agg(count("item_id").alias("total_items"))


def count_inserted_items(inserted: DataFrame) -> DataFrame:
    """Count the distinct item ids inserted in a change log as `total_items`, ignoring deletes."""
    return inserted.agg(count_distinct("item_id").alias("total_items"))


def order_lines(shop: Entities) -> DataFrame:
    """Join orders to their lines and add each line's exact `amount`."""
    joined = joins.lookup_join(shop.lines, shop.orders, [*shop.scope, "order_id"])
    return joined.withColumn("amount", line_amount())


def build_order_line_facts(shop: Entities) -> DataFrame:
    """Build one denormalized row for each combination of order, line and customer."""
    customers = shop.customers.withColumnRenamed("name", "customer_name")
    enriched_orders = joins.lookup_join(
        shop.orders, customers, [*shop.scope, "customer_id"]
    )
    order_cols = ["order_date", "order_id", "customer_id", "customer_name", "email"]
    line_cols = ["item_id", "item_name", "price", "quantity", "amount"]
    return order_lines(replace(shop, orders=enriched_orders)).select(
        *shop.scope, *order_cols, *line_cols
    )


def build_order_documents(df: DataFrame) -> DataFrame:
    """Build one nested document per order row, with its `total` and sorted `items`.

    Orphan lines are filtered out first, so only lines that appear in a document are collected.
    """
    order_rows = df.filter(entities.is_entity_type(ORDER)).select(
        "pk",
        "sk",
        "order_id",
        "customer_id",
        parse_timestamp(col("date_text")).alias("order_time"),
    )
    lines_by_order = (
        joins.semi_join(entities.lines(df), order_rows.select("order_id"))
        .groupBy("order_id")
        .agg(
            F.sum(line_amount()).alias("total"),
            sort_array(collect_list(line_struct())).alias("items"),
        )
    )
    documents = joins.HotKeys(order_rows, ["order_id"]).join(
        order_rows, lines_by_order, "left"
    )
    items = coalesce("items", array()).alias("items")
    return documents.select(*order_rows.columns, "total", items)


def _compute_totals_by_customer_id(shop: Entities) -> DataFrame:
    """Sum `total` per day, order id and customer id; `copies` is the number of times each line is counted."""
    by_order = shop.orders_with_totals().groupBy(
        *shop.scope, "order_date", "order_id", "customer_id"
    )
    return by_order.agg(F.sum("total").alias("total"), count("*").alias("copies"))


def _sum_by_day(totals: DataFrame, shop: Entities) -> DataFrame:
    return totals.groupBy(*shop.scope, "order_date").agg(
        F.sum("total").cast(TOTAL_TYPE).alias("total")
    )


def _get_top_order_per_day(totals: DataFrame, shop: Entities) -> DataFrame:
    day_key = [*shop.scope, "order_date"]
    # Only a customer's largest order of the day can be the top order, so reduce to one row
    # per customer and day before the customer join to limit skew.
    candidates = _get_top_row_per_group(totals, [*day_key, "customer_id"], ["order_id"])
    customer_key = [*shop.scope, "customer_id"]
    filtered_shop = replace(
        shop,
        customers=joins.bloom_prefilter(shop.customers, totals.select(customer_key)),
    )
    joined = candidates.join(_count_customer_names(filtered_shop), customer_key)
    tiebreakers = ["order_id", "customer_id", "customer_name"]
    top_orders = _get_top_row_per_group(
        _scale_by_customer_rows(joined, shop), day_key, tiebreakers
    )

    # There is one top order per reported day, so broadcast them to avoid a shuffle on the second
    # scan of the lines. Only the lines of those orders are collected.
    top_order_lines = shop.lines.join(broadcast(top_orders), [*shop.scope, "order_id"])
    repeated_lines = array_repeat(line_struct(), col("copies").cast("int"))
    items = sort_array(flatten(collect_list(repeated_lines)))
    return top_order_lines.groupBy(*day_key, *tiebreakers, "total").agg(
        items.alias("items")
    )


def _count_customer_names(shop: Entities) -> DataFrame:
    by_name = shop.customers.groupBy(
        *shop.scope, "customer_id", col("name").alias("customer_name")
    )
    return by_name.agg(count("*").alias("customer_rows"))


def _scale_by_customer_rows(totals: DataFrame, shop: Entities) -> DataFrame:
    total = (col("total") * col("customer_rows")).cast(TOTAL_TYPE).alias("total")
    copies = (col("copies") * col("customer_rows")).alias("copies")
    return totals.select(
        *shop.scope,
        "order_date",
        "order_id",
        "customer_id",
        "customer_name",
        total,
        copies,
    )


def _get_top_row_per_group(
    totals: DataFrame, per: list[str], tiebreakers: list[str]
) -> DataFrame:
    """Return the row with the highest total per group, with nulls last and `tiebreakers` ascending."""
    total = col("total").cast(TOTAL_TYPE)
    value_cols = [*tiebreakers, "total", "copies"]
    sort_key = struct(
        total.isNull().alias("unpriced"), (-total).alias("negated"), *value_cols
    )
    top_rows = totals.groupBy(*per).agg(F.min(sort_key).alias("best"))
    return top_rows.select(*per, *(f"best.{name}" for name in value_cols))
