"""Recommend items based on the product families that a customer buys from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from exportlake import sizing
from exportlake.operators import item_graph, joins, ordered
from exportlake.operators.baskets import Baskets
from exportlake.staging import stage

# ID of the group containing the whole catalog. All other groups are families, which have non-negative IDs.
_GLOBAL_GROUP_ID = -1
# Customers with many purchases have long candidate ranges, which are split into chunks of this size.
_SLOTS_PER_CHUNK = 1024


def recommend(purchases: DataFrame, catalog: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the `top_k` catalog items that each customer in `purchases` has not already bought.

    `purchases` has `customer_id`, `order_id` and `item_id`. An item's score is its share of all sales,
    plus its share of its family's sales times that family's share of the customer's items.

    Within a group (a family or the whole catalog, identified by `shelf`), the ranking is therefore the same
    for all customers. Only the top `top_k` + n items per group need scoring, where n is the number the
    customer bought from that group. This pruning is exact and keeps the work linear in the purchases.
    """
    purchases = stage(purchases.select("customer_id", "order_id", "item_id").dropna())
    item_families = item_graph.detect_families(Baskets.of_lines(purchases))
    ranked_items = stage(_rank_items_by_group(catalog, item_families))
    purchased = stage(purchases.select("customer_id", "item_id").distinct())
    customer_groups = joins.lookup_join(purchased, item_families, ["item_id"]).select(
        "customer_id", _explode_item_groups()
    )
    purchase_counts = stage(
        customer_groups.groupBy("customer_id", "shelf").agg(count("*").alias("bought"))
    )

    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "item_id")
    return (
        joins.lookup_join(
            stage(_get_candidate_slots(purchase_counts, ranked_items, top_k)),
            ranked_items,
            ["slot"],
        )
        .groupBy("customer_id", "item_id")
        .agg(F.max(col("score_per_sale") * col("orders")).alias("score"))
        .join(purchased, ["customer_id", "item_id"], "left_anti")
        .select(
            "customer_id", row_number().over(rank_window).alias("position"), "item_id"
        )
        .filter(col("position") <= top_k)
    )


def _explode_item_groups() -> Column:
    return explode(array_compact(array("family", lit(_GLOBAL_GROUP_ID)))).alias("shelf")


def _rank_items_by_group(catalog: DataFrame, item_families: DataFrame) -> DataFrame:
    """Return one row per catalog item and group. `slot` is a global row number by group, then descending sales."""
    items = (
        catalog.select("item_id")
        .join(item_families, "item_id", "left")
        .fillna({"orders": 0})
    )
    sort_order = [asc("shelf"), desc("orders"), asc("item_id")]
    ranked = ordered.rank_with_running_total(
        items.select("item_id", "orders", _explode_item_groups()), sort_order, "orders"
    )
    return ranked.select("item_id", "orders", "shelf", col("position").alias("slot"))


def _get_candidate_slots(
    purchase_counts: DataFrame, ranked_items: DataFrame, top_k: int
) -> DataFrame:
    """Return every `slot` that could be in a customer's `top_k`, with its `score_per_sale`."""
    group_stats = ranked_items.groupBy("shelf").agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        F.sum("orders").alias("shelf_sales"),
    )
    is_global_group = col("shelf") == _GLOBAL_GROUP_ID
    (total_sales,) = ranked_items.filter(is_global_group).agg(F.sum("orders")).first()
    customer_totals = purchase_counts.filter(is_global_group).selectExpr(
        "customer_id", "bought AS all_bought"
    )
    family_weight = when(is_global_group, 0).otherwise(
        expr("bought / all_bought / nullif(shelf_sales, 0)")
    )
    score_per_sale = coalesce(family_weight, lit(0)) + 1 / (total_sales or 1)
    chunk_slots = sequence("start", least("last", col("start") + _SLOTS_PER_CHUNK - 1))
    return (
        joins.HotKeys(purchase_counts, ["shelf"])
        .join(
            joins.lookup_join(purchase_counts, customer_totals, ["customer_id"]),
            group_stats,
        )
        .withColumn("last", least("last", col("first") + col("bought") + top_k - 1))
        .withColumn("start", explode(sequence("first", "last", lit(_SLOTS_PER_CHUNK))))
        .repartition(
            sizing.get_shuffle_partitions(ranked_items.sparkSession),
            "customer_id",
            "start",
        )
        .select(
            "customer_id",
            score_per_sale.alias("score_per_sale"),
            explode(chunk_slots).alias("slot"),
        )
    )
