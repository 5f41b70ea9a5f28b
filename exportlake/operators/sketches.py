"""Approximate aggregations that use fixed-size sketches to avoid shuffling the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from exportlake.operators.entities import Entities
from exportlake.tables import TOTAL_TYPE, KeyValueTable

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
_REGISTER_BITS = 14
# Quantiles have a relative rank error of at most 1 / 10,000.
_QUANTILE_ACCURACY = 10_000
# The count error is at most 3.5 / 16,384 of the total row count, or about 0.02%.
_TRACKED_KEYS = 10_000
_MERGE_TASKS = 256


def build_key_sketches(changelog: DataFrame, table: KeyValueTable) -> DataFrame:
    """Compute each export's row count and a mergeable HyperLogLog `sketch` of its distinct keys."""
    key_hash = xxhash64(*table.key_columns)
    return changelog.groupBy("export_id").agg(
        count("*").alias("change_rows"),
        hll_sketch_agg(key_hash, _REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate per-export and cumulative distinct key counts using only `build_key_sketches` output."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("export_id"))
    return sketches.select(
        "export_id",
        "change_rows",
        hll_sketch_estimate("sketch").alias("export_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def estimate_distinct_keys_between(
    sketches: DataFrame, first_id: str, last_id: str
) -> DataFrame:
    """Estimate the distinct `keys` in an inclusive export range using only `build_key_sketches` output."""
    sketches_in_range = sketches.filter(col("export_id").between(first_id, last_id))
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("keys")
    )


def estimate_active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers for each order date and its trailing 7-day and 30-day windows."""
    sketch = hll_sketch_agg(xxhash64("customer_id"), _REGISTER_BITS)

    def estimate_rolling_count(days: int) -> Column:
        window = Window.orderBy(unix_date("order_date")).rangeBetween(
            1 - days, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("order_date")
        .agg(count("*").alias("order_count"), sketch.alias("sketch"))
        .select(
            "order_date",
            "order_count",
            hll_sketch_estimate("sketch").alias("day_customers"),
            estimate_rolling_count(7).alias("week_customers"),
            estimate_rolling_count(30).alias("month_customers"),
        )
    )


def estimate_order_total_quantiles(shop: Entities) -> DataFrame:
    """Compute the exact count and maximum of each day's order totals, plus approximate p50, p90 and p99."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        col("total").cast("double"), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        shop.orders_with_totals()
        .filter("total IS NOT NULL")
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            F.max("total").cast(TOTAL_TYPE).alias("max_total"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.001
) -> DataFrame:
    """Find all values whose relative frequency is at least `min_support`.

    False positives are possible, but none has a frequency below half of `min_support`.
    Partial sketches are merged in two stages, so no single task has to merge them all.
    """
    if min_support < 10 / _TRACKED_KEYS:
        raise ValueError(
            f"A share of {min_support} is too small for {_TRACKED_KEYS} tracked values."
        )
    accumulate_expr = f"approx_top_k_accumulate({column}, {_TRACKED_KEYS})"
    combine_expr = f"approx_top_k_combine(summary, {_TRACKED_KEYS})"
    return (
        df.withColumn("merger", spark_partition_id() % _MERGE_TASKS)
        .groupBy("merger")
        .agg(expr(accumulate_expr).alias("summary"), count("*").alias("rows"))
        .groupBy(lit(True).alias("any_rows"))
        .agg(expr(combine_expr).alias("summary"), F.sum("rows").alias("all_rows"))
        .selectExpr(
            "all_rows",
            f"inline(approx_top_k_estimate(summary, {int(2 / min_support)}))",
        )
        .filter(col("count") >= 0.75 * min_support * col("all_rows"))
        .selectExpr(f"item AS {column}", "count AS estimated_rows", "all_rows")
    )
