"""Market basket analysis, co-purchase graph analysis and customer identity resolution."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from exportlake.operators import baskets, entities, identity, item_graph
from exportlake.operators.baskets import Baskets
from exportlake.sources.datasets import load
from exportlake.staging import compute_and_stage


def items_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return co-purchased item pairs with their lift."""
    return _run_basket_analysis(
        spark,
        data_dir,
        lambda order_baskets: baskets.compute_pair_lifts(order_baskets, min_orders),
    )


def frequent_item_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 10
) -> DataFrame:
    """Find all frequent itemsets of any size as candidates for product bundles."""
    return _run_basket_analysis(
        spark,
        data_dir,
        lambda order_baskets: baskets.find_frequent_itemsets(order_baskets, min_orders),
    )


def item_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank centrality in the co-purchase graph."""

    def compute_ranks(order_baskets: Baskets) -> DataFrame:
        scores = item_graph.page_rank(order_baskets).join(
            order_baskets.neighbour_counts(), "item"
        )
        return scores.join(order_baskets.items, "item").select(
            "item_id", "neighbours", "score"
        )

    return _run_basket_analysis(spark, data_dir, compute_ranks)


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchased item to a product family (graph community), labeled by its best seller."""
    return _run_basket_analysis(
        spark,
        data_dir,
        lambda order_baskets: item_graph.label_families_by_best_seller(
            item_graph.detect_families(order_baskets)
        ),
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs linked directly or transitively by a current or historical email address."""
    snapshot = load(spark, data_dir, "customer_order")
    change_log = load(spark, data_dir, "order_changes")
    return compute_and_stage(
        spark,
        lambda: identity.resolve_identity_groups(
            identity.get_customer_emails(snapshot, change_log)
        ),
    )


def _run_basket_analysis(
    spark: SparkSession, data_dir: str, analysis_fn: Callable[[Baskets], DataFrame]
) -> DataFrame:
    lines = entities.lines(load(spark, data_dir, "customer_order"))
    return compute_and_stage(spark, lambda: analysis_fn(Baskets.of_lines(lines)))
