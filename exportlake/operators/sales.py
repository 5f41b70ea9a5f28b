"""Sales analyses over snapshots of the order and item tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    grouping,
    lead,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    trunc,
    when,
)

from exportlake.functions import times
from exportlake.functions.lines import line_amount, total_or_zero
from exportlake.operators import changes, joins, ordered
from exportlake.operators.entities import Entities
from exportlake.tables import CATEGORIES, ORDER_ITEM


def compute_earnings_trend(shop: Entities) -> DataFrame:
    """Compute gap-filled daily earnings in date order, with trailing 7-day and month-to-date totals.

    The window functions process only one row per day.
    """
    next_order_date = lead("order_date").over(Window.orderBy("order_date"))
    date_range = sequence(
        "order_date", coalesce(date_sub(next_order_date, 1), "order_date")
    )
    had_sales = col("day") == col("order_date")
    daily_totals = (
        shop.order_days()
        .groupBy("order_date")
        .agg(count("*").alias("order_count"), F.sum("total").alias("total"))
        .withColumn("days", date_range)
        .withColumn("day", explode("days"))
        .select(
            col("day").alias("order_date"),
            when(had_sales, col("order_count")).otherwise(0).alias("order_count"),
            total_or_zero(when(had_sales, col("total"))).alias("total"),
        )
    )
    week_window = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    month_window = Window.partitionBy(trunc("order_date", "month")).orderBy(
        "order_date"
    )
    return daily_totals.select(
        "*",
        total_or_zero(F.sum("total").over(week_window)).alias("week_total"),
        total_or_zero(F.sum("total").over(month_window)).alias("month_total"),
    ).orderBy("order_date")


def compute_category_rollup(shop: Entities, catalog: DataFrame) -> DataFrame:
    """Aggregate orders, units and earnings by month and category, with subtotals and a grand total.

    An order counts towards a subtotal only in its first month or category. This keeps the counts additive
    and avoids shuffling order ids for a distinct count.
    """
    category = when(col("category").isin(*CATEGORIES), col("category")).otherwise(
        "Other"
    )
    categories = catalog.select("item_id", category.alias("category"))
    lines = joins.lookup_join(
        _get_line_amounts(shop), categories, ["item_id"], "left"
    ).fillna({"category": "Unlisted"})
    order_category_totals = _sum_by_order_and_category(
        lines, [*CATEGORIES, "Other", "Unlisted"]
    )

    dimensions = ["order_month", "category"]
    order_window = Window.partitionBy("order_id")
    first_flags = {
        f"first_{name}": col(name) == F.min(name).over(order_window)
        for name in dimensions
    }
    is_first_month, is_first_category = map(col, first_flags)
    all_months, all_categories = (grouping(name) == 1 for name in dimensions)
    order_count = (
        when(all_months & all_categories, count_if(is_first_month & is_first_category))
        .when(all_months, count_if(is_first_month))
        .when(all_categories, count_if(is_first_category))
        .otherwise(count("*"))
    )
    return (
        order_category_totals.join(_count_by_order_and_month(shop), "order_id")
        .withColumns(first_flags)
        .cube(*dimensions)
        .agg(order_count.alias("order_count"), *_units_and_total_aggs())
    )


def get_top_items(shop: Entities, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` items by earnings in each month and category.

    Spark applies the rank limit in every task before the shuffle, so no task ranks a whole category.
    """
    rank_window = Window.partitionBy("order_month", "category").orderBy(
        desc("total"), "item_id"
    )
    return (
        joins.lookup_join(
            _get_line_amounts(shop).dropna(),
            _count_by_order_and_month(shop),
            ["order_id"],
        )
        .groupBy("order_month", "item_id")
        .agg(*_units_and_total_aggs())
        .join(catalog.filter(col("category").isin(*CATEGORIES)), "item_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "order_month", "category", "position", "item_id", "name", "units", "total"
        )
    )


def compute_customer_totals(shop: Entities) -> DataFrame:
    """Compute `order_count`, `first_date`, `last_date` and `total` for each customer id with an order."""
    return (
        shop.orders_with_totals("left")
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            total_or_zero(F.sum("total")).alias("total"),
        )
    )


def rank_customers(shop: Entities) -> DataFrame:
    """Rank `compute_customer_totals` by spend, with a running total to show spend concentration."""
    return ordered.rank_with_running_total(
        compute_customer_totals(shop), [desc("total"), asc("customer_id")], "total"
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by first-order week.

    Each customer's set of weeks is partially aggregated before the shuffle, and its size is bounded
    by the number of calendar weeks.
    """
    first_week = array_min("weeks")
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_week"))
    return (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(collect_set(trunc("order_date", "week")).alias("weeks"))
        .select(first_week.alias("cohort_week"), explode("weeks").alias("week"))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("customers") / col("cohort_size"))
    )


def find_unsold_items(
    shop: Entities, catalog: DataFrame, as_of_date: date, lookback_days: int = 30
) -> DataFrame:
    """Return catalog items unsold in the `lookback_days` ending on `as_of_date`, with their `last_sold` date."""
    order_dates = (
        shop.orders.filter(col("order_date") <= as_of_date)
        .groupBy("order_id")
        .agg(F.max("order_date").alias("order_date"))
    )
    last_sales = (
        joins.lookup_join(
            shop.lines.select("order_id", "item_id"), order_dates, ["order_id"]
        )
        .groupBy("item_id")
        .agg(F.max("order_date").alias("last_sold"))
    )
    is_recent = col("last_sold") > as_of_date - timedelta(days=lookback_days)
    return (
        catalog.join(last_sales, "item_id", "left")
        .filter(~is_recent.eqNullSafe(True))
        .select("item_id", "category", "name", "price", "last_sold")
    )


def compute_repricing_effects(
    item_changelog: DataFrame,
    order_changelog: DataFrame,
    duration: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Sum the units ordered within `duration` before and after each item price change."""
    price_changes = (
        changes.latest(item_changelog, ["item_id", "write_time"], "old_image")
        .selectExpr(
            "item_id",
            "write_time",
            "old_image.price AS old_price",
            "new_image.price AS new_price",
        )
        .filter("old_price != new_price")
    )
    image = col("new_image")
    sale = struct(
        image.item_id.alias("item_id"),
        times.parse_timestamp(image.date_text).alias("moment"),
        image.quantity.cast("long").alias("amount"),
    )
    sales_changelog = order_changelog.withColumn(
        "new_image", when(image.entity_type == ORDER_ITEM, sale)
    )
    sales = changes.latest(sales_changelog, ["pk", "sk"]).select("new_image.*").dropna()
    hot_item_keys = joins.HotKeys(
        order_changelog.select("new_image.item_id").dropna(), ["item_id"]
    )
    effects = ordered.add_sums_before_and_after(
        price_changes, "write_time", sales, hot_item_keys, duration
    )
    return effects.withColumnsRenamed(
        {"before": "units_before", "after": "units_after"}
    )


def _get_line_amounts(shop: Entities) -> DataFrame:
    return shop.lines.select(
        "order_id", "item_id", "quantity", line_amount().alias("amount")
    )


def _sum_by_order_and_category(lines: DataFrame, categories: list[str]) -> DataFrame:
    """Sum `quantity` and `amount` per order id and category, omitting categories with no lines.

    The few `categories` are pivoted into columns, summed and then unpivoted. This preserves partial
    aggregation and shuffles by order id alone, the partitioning needed for the join to orders.
    """
    quantity = coalesce(col("quantity").cast("long"), lit(0))
    agg_exprs, stack_args = [], []
    for name in categories:
        in_category = col("category") == name
        agg_exprs.append(F.sum(when(in_category, quantity)).alias(f"{name}_quantity"))
        agg_exprs.append(
            F.sum(when(in_category, col("amount"))).alias(f"{name}_amount")
        )
        stack_args += [lit(name), f"{name}_quantity", f"{name}_amount"]
    stacked = stack(lit(len(categories)), *stack_args).alias(
        "category", "quantity", "amount"
    )
    return (
        lines.groupBy("order_id")
        .agg(*agg_exprs)
        .select("order_id", stacked)
        .filter("quantity IS NOT NULL")
    )


def _count_by_order_and_month(shop: Entities) -> DataFrame:
    """Count the order rows per order id and month as `copies`."""
    by_month = shop.orders.groupBy(
        "order_id", trunc("order_date", "month").alias("order_month")
    )
    return by_month.agg(count("*").alias("copies"))


def _units_and_total_aggs() -> list[Column]:
    copies = col("copies")
    return [
        coalesce(F.sum(col("quantity") * copies), lit(0)).cast("long").alias("units"),
        total_or_zero(F.sum(col("amount") * copies)).alias("total"),
    ]
