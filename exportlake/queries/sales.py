"""Exact and approximate sales analytics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from exportlake.functions.times import report_day
from exportlake.operators import sales, sketches
from exportlake.operators.entities import Entities
from exportlake.queries.reports import SNAPSHOT_DAY
from exportlake.queries.workspace import stored
from exportlake.sources.datasets import load
from exportlake.tables import CUSTOMER_ORDER


def earnings_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute earnings for every calendar day, with rolling 7-day and month-to-date totals."""
    return sales.compute_earnings_trend(_load_entities(spark, data_dir))


def category_earnings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up earnings and units by month and category, with subtotals and a grand total."""
    return sales.compute_category_rollup(
        _load_entities(spark, data_dir), load(spark, data_dir, "item_catalog")
    )


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by earnings for each category and month."""
    return sales.get_top_items(
        _load_entities(spark, data_dir), load(spark, data_dir, "item_catalog")
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime spend, with a running total."""
    return sales.rank_customers(_load_entities(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention for cohorts defined by first-order week."""
    return sales.compute_cohort_retention(_load_entities(spark, data_dir).orders)


def unsold_items(
    spark: SparkSession, data_dir: str, day: date | None = SNAPSHOT_DAY
) -> DataFrame:
    """Return catalog items with no orders in the 30 days up to `day`, along with their last sale."""
    catalog = load(spark, data_dir, "item_catalog")
    return sales.find_unsold_items(
        _load_entities(spark, data_dir), catalog, report_day(day)
    )


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the units ordered in the three days before and after each item price change."""
    item_log = load(spark, data_dir, "item_changes")
    order_log = load(spark, data_dir, "order_changes")
    return sales.compute_repricing_effects(item_log, order_log)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers for each order date."""
    return sketches.estimate_active_customers(_load_entities(spark, data_dir).orders)


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's maximum order total with the approximate median and upper quantiles."""
    return sketches.estimate_order_total_quantiles(_load_entities(spark, data_dir))


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate per-export and cumulative distinct key counts from stored per-export sketches."""
    key_sketches = sketches.build_key_sketches(
        load(spark, data_dir, "order_changes"), CUSTOMER_ORDER
    )
    return sketches.estimate_distinct_keys(stored(key_sketches, location))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot partition keys that each account for at least 0.1% of the order table's changes."""
    return sketches.find_frequent_values(load(spark, data_dir, "order_changes"), "pk")


def _load_entities(spark: SparkSession, data_dir: str) -> Entities:
    return Entities.of_table(load(spark, data_dir, "customer_order"))
