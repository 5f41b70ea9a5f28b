"""Anomaly scoring of orders against each customer's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    var_pop,
    when,
)

from exportlake.functions.lines import line_amount
from exportlake.operators import joins, reports
from exportlake.operators.entities import Entities
from exportlake.staging import stage

ORDER_METRICS = ("total", "line_count", "max_quantity", "max_price", "unfamiliar_items")

# Number of pseudo-observations that shrink each customer's baseline toward the global distribution.
_PRIOR_ORDER_COUNT = 5.0
# Variance floor, so deviations of about 10% are never anomalous, even for very consistent customers.
_MIN_VARIANCE = 0.01


def score_order_anomalies(entities: Entities) -> DataFrame:
    """Return each order that has lines, with its `ORDER_METRICS`, `score` and top metric (`main_reason`).

    Each log-transformed metric is standardized against the customer's *other* orders (leave-one-out),
    so an outlier cannot mask itself by shifting its own baseline. The score is the root mean
    square of these z-scores: about 1 for a typical order, and above 3 for an anomalous one.
    """
    orders = stage(_compute_order_metrics(entities))
    log_metrics = {name: log1p(greatest(col(name), lit(0))) for name in ORDER_METRICS}
    global_stats_df = orders.agg(
        *(avg(value).alias(f"{name}_mean") for name, value in log_metrics.items()),
        *(
            var_pop(value).alias(f"{name}_variance")
            for name, value in log_metrics.items()
        ),
    )
    global_stats = global_stats_df.fillna(0.0).first()
    centred = orders.withColumns(
        {
            f"{name}_offset": log_metrics[name] - global_stats[f"{name}_mean"]
            for name in log_metrics
        }
    )
    customer_stats = centred.groupBy("customer_id").agg(
        count("*").alias("orders"),
        *(F.sum(f"{name}_offset").alias(f"{name}_sum") for name in ORDER_METRICS),
        *(
            F.sum(col(f"{name}_offset") ** 2).alias(f"{name}_squares")
            for name in ORDER_METRICS
        ),
    )

    squared_z_scores = {
        f"{name}_surprise": _surprise(name, global_stats[f"{name}_variance"])
        for name in ORDER_METRICS
    }
    score = sqrt(sum(map(col, squared_z_scores)) / len(ORDER_METRICS))
    reasons = (
        when(col(f"{name}_surprise") == greatest(*squared_z_scores), name)
        for name in ORDER_METRICS
    )
    return (
        joins.lookup_join(centred, customer_stats, ["customer_id"], "left")
        .withColumns(squared_z_scores)
        .select(
            *orders.columns,
            score.alias("score"),
            coalesce(*reasons).alias("main_reason"),
        )
    )


def _compute_order_metrics(entities: Entities) -> DataFrame:
    """Compute `ORDER_METRICS` per order. An item is unfamiliar if it is in none of the customer's other orders."""
    line_metrics = entities.lines.groupBy("order_id").agg(
        F.sum(line_amount()).alias("total"),
        count("*").alias("line_count"),
        F.max("quantity").alias("max_quantity"),
        F.max("price").alias("max_price"),
    )
    unfamiliar_counts = (
        reports.order_lines(entities)
        .groupBy("customer_id", "item_id")
        .agg(
            F.min("order_id").alias("order_id"),
            F.max("order_id").alias("other_order_id"),
        )
        .filter("order_id = other_order_id")
        .groupBy("customer_id", "order_id")
        .agg(count("*").alias("unfamiliar_items"))
    )
    orders = joins.lookup_join(entities.orders, line_metrics, ["order_id"])
    return orders.join(unfamiliar_counts, ["order_id", "customer_id"], "left").fillna(
        {"unfamiliar_items": 0}
    )


def _surprise(metric: str, global_variance: float) -> Column:
    """Return the squared z-score of an order's metric relative to the customer's other orders."""
    offset = col(f"{metric}_offset")
    effective_count = coalesce(col("orders") - 1, lit(0)) + _PRIOR_ORDER_COUNT
    mean = coalesce(col(f"{metric}_sum") - offset, lit(0)) / effective_count
    sum_of_squares = coalesce(col(f"{metric}_squares") - offset**2, lit(0))
    variance = (
        sum_of_squares + _PRIOR_ORDER_COUNT * global_variance
    ) / effective_count - mean**2
    return (offset - mean) ** 2 / greatest(variance, lit(_MIN_VARIANCE))
