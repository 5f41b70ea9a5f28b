"""Test basket and graph operators against brute-force results, including baskets too large to explode into pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from exportlake.operators import baskets, entities, identity, item_graph
from exportlake.operators.baskets import LARGE_BASKET_THRESHOLD, Baskets
from exportlake.sizing import create_control_df
from exportlake.sources.datasets import load
from tests.support import LARGE_INPUT_CONF, assert_same_rows, read_rows, settings


def make_baskets(spark, orders):
    lines = [(f"o{i}", item) for i, items in enumerate(orders) for item in items]
    return Baskets.of_lines(
        create_control_df(spark, lines, "order_id string, item_id string")
    )


def read_orders(data_dir):
    items_by_order = defaultdict(set)
    for row in read_rows(data_dir, "customer_order"):
        if row["entity_type"] == "ORDER_ITEM" and None not in (
            row["order_id"],
            row["item_id"],
        ):
            items_by_order[row["order_id"]].add(row["item_id"])
    return list(items_by_order.values())


def count_cooccurrences(orders, size=2):
    return Counter(
        itemset for items in orders for itemset in combinations(sorted(items), size)
    )


def solve_page_rank(orders):
    """Return (neighbour count, PageRank score) for each non-isolated item, using the dense adjacency matrix."""
    pair_counts = count_cooccurrences(orders)
    index = {
        item: i
        for i, item in enumerate(
            sorted({item for pair in pair_counts for item in pair})
        )
    }
    weights = np.zeros((len(index), len(index)))
    for (a, b), count in pair_counts.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = count
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(index), 0.15) / len(index),
    )
    return {
        item: (np.count_nonzero(weights[i]), scores[i]) for item, i in index.items()
    }


@pytest.fixture(scope="module")
def mixed_orders():
    """Return many small baskets and five overlapping large ones."""
    rng = random.Random(5)
    items = [f"i{i}" for i in range(4 * LARGE_BASKET_THRESHOLD)]
    large_baskets = [
        rng.sample(items, LARGE_BASKET_THRESHOLD + 1 + 30 * i) for i in range(5)
    ]
    return large_baskets + [
        rng.sample(items[:60], rng.randint(1, 5)) for _ in range(400)
    ]


@pytest.mark.parametrize("min_orders", [1, 3])
def test_pair_counts_are_exact_without_exploding_large_baskets(
    spark, mixed_orders, min_orders
):
    with settings(spark, LARGE_INPUT_CONF):
        pairs_df = baskets.compute_pair_lifts(
            make_baskets(spark, mixed_orders), min_orders
        ).select("item_a", "item_b", "together")
        assert_same_rows(
            pairs_df,
            [
                (*pair, count)
                for pair, count in count_cooccurrences(mixed_orders).items()
                if count >= min_orders
            ],
        )


def test_neighbour_counts_are_exact_without_exploding_large_baskets(
    spark, mixed_orders
):
    order_baskets = make_baskets(spark, mixed_orders)
    counts_df = (
        order_baskets.neighbour_counts()
        .join(order_baskets.items, "item")
        .select("item_id", "neighbours")
    )
    assert_same_rows(
        counts_df,
        [(item, count) for item, (count, _) in solve_page_rank(mixed_orders).items()],
    )


def test_very_large_baskets_are_not_exploded_into_pairs(spark):
    all_items = [f"i{i}" for i in range(60_000)]
    order_baskets = make_baskets(
        spark,
        [all_items, all_items, *zip(all_items[::2], all_items[1::2], strict=True)],
    )
    assert order_baskets.frequent_pairs(3).count() == 30_000
    assert_same_rows(
        order_baskets.neighbour_counts().select("neighbours").distinct(), [(59_999,)]
    )


@pytest.mark.parametrize("shift", [0, 10], ids=["identical", "nearly identical"])
def test_neighbour_counts_for_six_very_large_baskets(spark, shift):
    size = 60_000
    large_baskets_df = spark.range(6 * size).selectExpr(
        f"-1 - id div {size}", f"id % {size} + id div {size} * {shift}"
    )
    two_item_baskets_df = spark.range(size).selectExpr("id div 2", "id")
    order_baskets = Baskets.of_lines(
        large_baskets_df.union(two_item_baskets_df).toDF("order_id", "item_id")
    )
    counts_df = (
        order_baskets.neighbour_counts()
        .join(order_baskets.items, "item")
        .select("item_id", "neighbours")
    )

    def count_neighbours(item: int) -> int:
        starts = [i * shift for i in range(6) if 0 <= item - i * shift < size]
        return max(starts) - min(starts) + size - 1

    assert_same_rows(
        counts_df, [(item, count_neighbours(item)) for item in range(size + 5 * shift)]
    )


def test_hub_candidates_are_exact_and_distributed_across_partitions(spark):
    hub, neighbours = 0, range(1, 1201)
    triangles = [(n, n + 1) for n in neighbours[:-1:2]]
    pairs_df = create_control_df(
        spark,
        zip([*([hub, n] for n in neighbours), *map(list, triangles)]),
        "items array<long>",
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert_same_rows(
            baskets._generate_candidates(pairs_df, 2),
            [((hub, a), b) for a, b in triangles],
        )
        unpruned_counts_df = (
            baskets._generate_candidates(pairs_df, 1)
            .groupBy(spark_partition_id())
            .count()
        )
        partition_sizes = [count for _, count in unpruned_counts_df.collect()]
    assert (
        sum(partition_sizes) == 1200 * 1199 // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_frequent_itemsets_have_no_size_limit(spark):
    rng = random.Random(2)
    orders = [list("abcdefg")] * 3 + [
        rng.sample("abcdefghijkl", rng.randint(1, 6)) for _ in range(60)
    ]
    expected = [
        (items, size, count)
        for size in range(2, 9)
        for items, count in count_cooccurrences(orders, size).items()
        if count >= 3
    ]
    assert_same_rows(
        baskets.find_frequent_itemsets(make_baskets(spark, orders), 3), expected
    )


def test_page_rank_converges_on_path_and_star_graphs(spark):
    orders = (
        [(f"c{n}", f"c{n + 1}") for n in range(60)]
        + [("hub", f"s{n}") for n in range(300)]
        + [("a", "b")] * 50
    )
    order_baskets = make_baskets(spark, orders)
    expected = solve_page_rank(orders)
    scores_df = (
        item_graph.page_rank(order_baskets)
        .join(order_baskets.items, "item")
        .select("item_id", "score")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        {item: score for item, (_, score) in expected.items()}, rel=1e-3
    )


def test_detects_ground_truth_families_despite_hub_item(spark):
    rng = random.Random(4)
    true_families = [[f"f{family}-{i}" for i in range(10)] for family in range(15)]
    orders = [
        rng.sample(rng.choice(true_families), rng.randint(2, 4)) for _ in range(1200)
    ]
    orders = [items + ["best seller"] * (rng.random() < 0.3) for items in orders]
    orders += [sum(true_families, []), ["loner"]]
    family_by_item = dict(
        item_graph.detect_families(make_baskets(spark, orders))
        .select("item_id", "family")
        .collect()
    )

    detected_pairs = {
        pair
        for pair in combinations(sorted(sum(true_families, [])), 2)
        if family_by_item[pair[0]] == family_by_item[pair[1]]
    }
    true_pairs = set(count_cooccurrences(true_families))
    assert len(detected_pairs & true_pairs) >= 0.9 * len(detected_pairs | true_pairs)
    assert list(family_by_item.values()).count(family_by_item["loner"]) == 1


def test_extra_pass_leaves_converged_families_unchanged(spark, data_root):
    order_baskets = Baskets.of_lines(
        entities.lines(load(spark, data_root / "sf0.01", "customer_order"))
    )
    converged_df = item_graph.detect_families(order_baskets)
    with patch.object(item_graph, "_MAX_FAMILY_PASSES", 1):
        assert_same_rows(
            item_graph.detect_families(order_baskets, start=converged_df), converged_df
        )


def test_family_detection_raises_if_not_converged(spark):
    with patch.object(item_graph, "_MAX_FAMILY_PASSES", 1), pytest.raises(
        ArithmeticError, match="did not settle"
    ):
        item_graph.detect_families(make_baskets(spark, ["ab", "cd", "ef"]))


def test_identity_resolution_handles_long_chains_and_widely_shared_emails(spark):
    # The email addresses are synthetic.
    chain_rows = [
        (f"c{n:03d}", f"link{n + step}@example.com")
        for n in range(300)
        for step in (0, 1)
    ]
    shared_email_rows = [(f"w{n:04d}", "office@example.com") for n in range(5000)]
    with settings(spark, LARGE_INPUT_CONF):
        emails_df = create_control_df(
            spark,
            [*chain_rows, *shared_email_rows, ("x", None), ("y", None)],
            "customer_id string, email string",
        )
        groups_df = (
            identity.resolve_identity_groups(emails_df)
            .groupBy("group_id", "group_size")
            .count()
        )
        assert_same_rows(
            groups_df,
            [("c000", 300, 300), ("w0000", 5000, 5000), ("x", 1, 1), ("y", 1, 1)],
        )
