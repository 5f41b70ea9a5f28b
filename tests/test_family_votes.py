"""Votes that are corrected equal votes that are counted anew, and cost only what has moved."""

import random
from collections import Counter, defaultdict
from unittest.mock import patch

from pyspark.sql.functions import collect_list, expr, sort_array, xxhash64

from exportlake.operators import family_votes, item_graph, joins
from exportlake.operators.baskets import LARGE_BASKET_THRESHOLD, Baskets
from exportlake.sizing import create_control_df
from exportlake.staging import scratch_folder, stage
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    measured_work,
    force_full_sampling,
    settings,
)

NUM_LINES = 60_000


def brute_force_votes(orders, family_of, lots):
    """Each item's proposed families with its own votes and theirs. `lots` break ties."""
    sums = defaultdict(Counter)
    for items in orders:
        tally = Counter(family_of[item] for item in items)
        for item in items:
            own = family_of[item]
            proposed = min(
                set(tally) - {own},
                key=lambda family: (-tally[family], lots[family]),
                default=None,
            )
            for name, count in (("own", tally[own] - 1), ("other", tally[proposed])):
                sums[item, proposed][name] += int(
                    count * family_votes.UNITS_PER_VOTE / (len(items) - 1) + 0.5
                )
    return [(*key, votes["own"], votes["other"] or None) for key, votes in sums.items()]


def make_triple_baskets(spark, couples: int = 0):
    """Baskets of fixed triples and of some `couples`, and a start in which only the triples have met."""
    triples = spark.range(NUM_LINES).selectExpr(
        "id div 3 AS order_id", "id % 90 AS item_id"
    )
    ordered = Baskets.of_lines(
        triples.union(spark.range(2 * couples).selectExpr("-1 - id div 2", "90 + id"))
    )
    met = expr("IF(item_id < 90, min(item) OVER (PARTITION BY item_id div 3), item)")
    return ordered, stage(ordered.items.withColumn("family", met))


def test_corrected_votes_equal_a_new_count(spark):
    chance = random.Random(7)
    items = range(1, 2 * LARGE_BASKET_THRESHOLD)
    orders = [
        {1, *chance.sample(items[1:20], chance.randint(1, 4))} for _ in range(150)
    ]
    orders += [
        set(items),
        set(items[: LARGE_BASKET_THRESHOLD + 1]),
        set(items[-LARGE_BASKET_THRESHOLD:]),
    ]
    degrees = Counter(item for order in orders for item in order)
    lots = dict(spark.range(items.stop).select("id", xxhash64("id")).collect())
    members = [
        (basket, len(order), item)
        for basket, order in enumerate(orders)
        for item in order
    ]
    links = stage(
        create_control_df(spark, members, "basket long, size long, item long")
    )

    family_of = {item: chance.randint(1, 6) for item in items} | {2: 9}
    with (
        settings(spark, LARGE_INPUT_CONF),
        force_full_sampling(),
        patch.multiple(family_votes, _BALLOTS_PER_PART=40, _MAX_LAYERS=3),
        scratch_folder(spark) as scratch,
        family_votes.VoteCounter(links, scratch) as poll,
    ):
        for moves in ({}, {2: 1, 3: 7, 200: 7}, {}, {1: 7, 3: 2}, {4: 7}):
            former, family_of = family_of, family_of | moves
            rows = [
                (item, degrees[item], family_of[item], former[item]) for item in items
            ]
            state = create_control_df(
                spark, rows, "item long, degree long, family long, former long"
            )
            found = poll.votes(state, 0).select(
                "item", "proposed", "own_votes", "votes"
            )
            assert_same_rows(found, brute_force_votes(orders, family_of, lots))


def test_passes_for_a_few_restless_items_do_not_shuffle_the_settled_lines(spark):
    ordered, start = make_triple_baskets(spark, couples=8)
    with settings(spark, LARGE_INPUT_CONF), measured_work(spark) as work:
        found = item_graph.detect_families(ordered, start=start)
    expected = [range(at, at + 3) for at in range(0, 90, 3)] + [
        range(at, at + 2) for at in range(90, 106, 2)
    ]
    members = (
        found.groupBy("family").agg(sort_array(collect_list("item_id"))).drop("family")
    )
    assert_same_rows(members, [(list(family),) for family in expected])
    assert work["shuffled"] < 9 * NUM_LINES


def test_a_repeated_lookup_without_hot_keys_does_not_shuffle_its_rows_again(spark):
    rows = stage(spark.range(NUM_LINES).selectExpr("id % 5000 AS item"))
    with (
        settings(spark, LARGE_INPUT_CONF),
        joins.repeated_lookup(rows, ["item"]) as per_item,
    ):
        assert per_item(spark.range(5000).toDF("item")).count() == NUM_LINES
        with measured_work(spark) as work:
            assert per_item(spark.range(50).toDF("item")).count() == NUM_LINES // 100
    assert work["shuffled"] < 100


def test_a_full_pass_shuffles_each_line_once_per_step(spark):
    ordered, settled = make_triple_baskets(spark)
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        measured_work(spark) as work,
    ):
        found = item_graph.detect_families(ordered, start=settled)
    expected = [
        (item, item - item % 3, 3, NUM_LINES // 90 + (item < NUM_LINES % 90))
        for item in range(90)
    ]
    assert_same_rows(item_graph.label_families_by_best_seller(found), expected)
    # A line goes to its item's family, then to its basket, and as a ballot back to its item.
    assert work["shuffled"] < 3.1 * NUM_LINES
