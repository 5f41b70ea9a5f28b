"""Market basket analysis: item co-occurrence, lift and frequent itemsets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    asc,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from exportlake import sizing
from exportlake.operators import joins, ordered
from exportlake.staging import scratch_folder, stage

# Baskets up to this size are expanded into pairs directly, which yields a bounded number of rows per line.
LARGE_BASKET_THRESHOLD = 128
# Number of each item's largest baskets left unexpanded when counting its neighbours. Each one costs a
# lookup for every neighbour that the item has in other baskets.
_UNEXPANDED_BASKETS_PER_ITEM = 4
_ITEMSETS_PER_CHUNK = 128


@dataclass(frozen=True)
class Baskets:
    """The distinct items of every order, with ids encoded as integers to reduce shuffle size.

    `members` has `basket`, its `size` and `item`. `items` has `item`, `item_id` and the number of
    `orders` containing it. Items are numbered by ascending frequency, regardless of input order. `count`
    is the number of baskets and `largest` is the maximum basket size.
    """

    members: DataFrame
    items: DataFrame
    count: int
    largest: int

    @classmethod
    def of_lines(cls, lines: DataFrame) -> Baskets:
        """Build baskets from rows with `order_id` and `item_id`."""
        with scratch_folder(lines.sparkSession) as scratch:
            order_items = stage(
                lines.select("order_id", "item_id").dropna().distinct(), scratch
            )
            item_counts = order_items.groupBy("item_id").agg(
                F.count("*").alias("orders")
            )
            ranked_items = ordered.rank_with_running_total(
                item_counts, [asc("orders"), asc("item_id")], "orders"
            )
            items = stage(
                ranked_items.select("item_id", "orders", col("position").alias("item"))
            )

            # The generated basket ids are non-deterministic, so materialize them before use.
            sizes = order_items.groupBy("order_id").agg(F.count("*").alias("size"))
            baskets = stage(
                sizes.withColumn("basket", monotonically_increasing_id()), scratch
            )
            basket_count, max_size = baskets.agg(F.count("*"), F.max("size")).first()

            hot_order_keys = joins.HotKeys(order_items, ["order_id"])
            members = hot_order_keys.join(
                joins.lookup_join(order_items, items, ["item_id"]), baskets
            )
            return cls(
                stage(members.select("basket", "size", "item")),
                items,
                basket_count,
                max_size or 0,
            )

    def frequent_pairs(self, min_orders: int) -> DataFrame:
        """Return the pairs (`item` < `partner`) whose co-occurrence count, `together`, is at least `min_orders`.

        A frequent pair must also co-occur outside the item's `min_orders - 1` largest baskets, so those
        need not be expanded. They are only probed for the partners found in other baskets.
        """
        frequent_items = self.items.filter(col("orders") >= min_orders).select("item")
        members = joins.lookup_join(self.members, frequent_items, ["item"], "left_semi")
        pair_counts = self._meetings(
            members,
            self._largest_of_each_item(members, min_orders - 1),
            "item < partner",
        )
        support_count = (col("expanded") + col("looked_up")).alias("together")
        return pair_counts.select("item", "partner", support_count).filter(
            col("together") >= min_orders
        )

    def neighbour_counts(self) -> DataFrame:
        """Return the exact number of other items that share a basket with each `item`.

        Distinct pairs are enumerated only if they co-occur in a small basket and in no large one. Neighbours
        in large baskets are counted without enumerating their pairs.
        """
        small = self.members.filter(col("size") <= LARGE_BASKET_THRESHOLD).select(
            "basket", "item"
        )
        pairs = (
            small.join(small.toDF("basket", "partner"), "basket")
            .filter("item < partner")
            .drop("basket")
            .distinct()
        )
        counts = []
        if self.largest > LARGE_BASKET_THRESHOLD:
            large = self._distinct_large_baskets()
            pairs = stage(pairs)
            candidates = joins.lookup_join(
                pairs, large.select("item", "basket"), ["item"]
            )
            overlap = candidates.join(
                large.selectExpr("basket", "item AS partner"),
                ["basket", "partner"],
                "left_semi",
            )
            pairs = joins.anti_join(
                pairs, stage(overlap.select(pairs.columns)), unique=True
            )
            counts.append(self._neighbours_within(large))
        counts.append(
            pairs.select(
                explode(array("item", "partner")).alias("item"), lit(1).alias("others")
            )
        )
        return (
            joins.union_all(counts)
            .groupBy("item")
            .agg(F.sum("others").alias("neighbours"))
        )

    def _distinct_large_baskets(self) -> DataFrame:
        """Return the members of large baskets, deduplicating baskets with identical items."""
        large = self.members.filter(col("size") > LARGE_BASKET_THRESHOLD)
        distinct_baskets = (
            _group_duplicates(large, "basket", "item")
            .filter("basket = twin")
            .select("basket")
        )
        return stage(
            joins.lookup_join(large, distinct_baskets, ["basket"], "left_semi")
        )

    def _neighbours_within(self, large: DataFrame) -> DataFrame:
        """Count the neighbours of each `item` in its `large` baskets, as `others`.

        Items in exactly the same large baskets have the same neighbours. Each such group is collapsed to one
        representative with the group size as its `weight`, so a few baskets of any size reduce to a few rows.
        """
        item_groups = _group_duplicates(large, "item", "basket")
        weights = item_groups.filter("item = twin").select("item", "weight")
        members = stage(joins.lookup_join(large, weights, ["item"]))
        unexpanded = self._largest_of_each_item(
            members.drop("weight"), _UNEXPANDED_BASKETS_PER_ITEM
        )
        pairs = stage(
            self._meetings(
                members.drop("weight"), unexpanded, "item != partner"
            ).filter("looked_up = 0")
        )
        expanded_counts = joins.lookup_join(
            pairs, weights.toDF("partner", "others"), ["partner"]
        ).select("item", "others")
        group_counts = (
            expanded_counts.unionByName(
                _find_additional_neighbours(unexpanded, members)
            )
            .groupBy("item")
            .agg(F.sum("others"))
        )
        return joins.lookup_join(
            item_groups, stage(group_counts.toDF("twin", "others")), ["twin"]
        ).select("item", "others")

    def _largest_of_each_item(self, members: DataFrame, top_n: int) -> DataFrame | None:
        """Return each item's rows for its `top_n` large baskets by size, or None if no basket is large."""
        if self.largest <= LARGE_BASKET_THRESHOLD:
            return None
        size_rank = row_number().over(_basket_size_desc_window())
        ranked_members = members.filter(
            col("size") > LARGE_BASKET_THRESHOLD
        ).withColumn("place", size_rank)
        return stage(ranked_members.filter(col("place") <= top_n).drop("place"))

    @staticmethod
    def _meetings(
        members: DataFrame, unexpanded: DataFrame | None, pair_filter: str
    ) -> DataFrame:
        """Return the pairs matching `pair_filter` that co-occur outside the item's `unexpanded` baskets.

        `expanded` counts those co-occurrences; `looked_up` counts the unexpanded baskets containing the partner.
        """
        partners = members.withColumnRenamed("item", "partner")
        if unexpanded is None:
            pair_counts = (
                members.join(partners, "basket")
                .filter(pair_filter)
                .groupBy("item", "partner")
                .count()
            )
            return pair_counts.selectExpr(
                "item", "partner", "count AS expanded", "0 AS looked_up"
            )

        # Salt the join key so that large baskets that still need expanding are spread across tasks.
        salt = pmod(xxhash64("item"), ceil(col("size") / LARGE_BASKET_THRESHOLD))
        salted = members.join(unexpanded, ["basket", "item"], "left_anti").withColumn(
            "strip", salt
        )
        replicated = joins.lookup_join(
            partners, salted.select("basket", "strip").distinct(), ["basket"]
        )
        pair_counts = (
            salted.join(replicated, ["basket", "strip"])
            .filter(pair_filter)
            .groupBy("item", "partner")
            .count()
        )
        large_basket_partners = partners.filter(col("size") > LARGE_BASKET_THRESHOLD)
        return (
            joins.lookup_join(
                stage(pair_counts),
                unexpanded.select("item", "basket"),
                ["item"],
                "left",
            )
            .join(large_basket_partners, ["basket", "partner"], "left")
            .groupBy("item", "partner", col("count").alias("expanded"))
            .agg(F.count("size").alias("looked_up"))
        )


def _basket_size_desc_window() -> WindowSpec:
    return Window.partitionBy("item").orderBy(desc("size"), "basket")


def _group_duplicates(
    members: DataFrame, id_column: str, value_column: str
) -> DataFrame:
    """Group ids with identical value sets, returning each id with its group's minimum (`twin`) and size (`weight`)."""
    digest = struct(
        *(
            bit_xor(xxhash64(lit(half), value_column)).alias(half)
            for half in ("high", "low")
        )
    )
    digests = stage(members.groupBy(id_column).agg(digest.alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min(id_column).alias("twin"), F.count("*").alias("weight")
    )
    return stage(
        joins.HotKeys(digests, ["digest"]).join(digests, groups).drop("digest")
    )


def _find_additional_neighbours(unexpanded: DataFrame, members: DataFrame) -> DataFrame:
    """For each of an item's `unexpanded` baskets, count the neighbours (`others`) in none of its larger ones.

    The count depends only on the baskets involved, so it is computed once per combination of baskets.
    """
    larger_baskets = collect_list("basket").over(
        _basket_size_desc_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    item_baskets = stage(unexpanded.withColumn("larger", larger_baskets))
    comparisons = (
        item_baskets.select("basket", "larger")
        .distinct()
        .withColumn("other", explode("larger"))
    )
    overlaps = (
        joins.lookup_join(members, comparisons, ["basket"])
        .join(
            members.selectExpr("basket AS other", "item"),
            ["other", "item"],
            "left_semi",
        )
        .select("basket", "larger", "item", "weight")
        .distinct()
        .groupBy("basket", "larger")
        .agg(F.sum("weight").alias("counted"))
    )
    # An item's largest basket has no overlap to subtract, so exclude only the item itself.
    additional_count = (col("size") - coalesce("counted", lit(1))).alias("others")
    return joins.lookup_join(
        item_baskets, overlaps, ["basket", "larger"], "left"
    ).select("item", additional_count)


def compute_pair_lifts(baskets: Baskets, min_orders: int) -> DataFrame:
    """Return frequent pairs by item id with their `lift`, the ratio of observed to expected co-occurrence."""
    pairs = stage(baskets.frequent_pairs(min_orders))
    for join_key, alias in (("partner", "other"), ("item", "one")):
        item_lookup = baskets.items.selectExpr(
            f"item AS {join_key}", f"struct(item_id, orders) AS {alias}"
        )
        pairs = joins.lookup_join(pairs, item_lookup, [join_key])
    a = least("one", "other")
    b = greatest("one", "other")
    return pairs.select(
        a.item_id.alias("item_a"),
        b.item_id.alias("item_b"),
        "together",
        a.orders.alias("orders_a"),
        b.orders.alias("orders_b"),
        (
            col("together")
            * float(baskets.count)
            / (a.orders.cast("double") * b.orders)
        ).alias("lift"),
    )


def find_frequent_itemsets(baskets: Baskets, min_orders: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_orders` baskets.

    Uses Apriori, extending itemsets by one item per level. A candidate joins two frequent itemsets that
    differ only in their last item, and is counted by looking up its new item in the baskets that contain
    its prefix. Items are ordered by ascending frequency, so a popular item ends many itemsets but is the
    shared prefix of few. No basket or full item list is ever collected.
    """
    with scratch_folder(baskets.members.sparkSession) as scratch:
        pairs = baskets.frequent_pairs(min_orders)
        pair_itemsets = pairs.selectExpr(
            "array(item, partner) AS items", "together AS order_count"
        )
        levels = [stage(pair_itemsets, scratch)]
        singletons = baskets.members.select("basket", array("item").alias("items"))
        occurrences = stage(
            _extend_occurrences(
                singletons, _split_last_item(levels[0], "items"), baskets
            ),
            scratch,
        )
        while not levels[-1].isEmpty():
            candidates = stage(
                _generate_candidates(levels[-1], len(levels) + 1), scratch
            )
            occurrences = stage(
                _extend_occurrences(occurrences, candidates, baskets), scratch
            )
            support_counts = occurrences.groupBy("items").agg(
                F.count("*").alias("order_count")
            )
            levels.append(
                stage(support_counts.filter(col("order_count") >= min_orders), scratch)
            )

        exploded_itemsets = joins.union_all(levels).withColumn("item", explode("items"))
        return stage(
            joins.lookup_join(exploded_itemsets, baskets.items, ["item"])
            .groupBy("items", "order_count")
            .agg(sort_array(collect_list("item_id")).alias("item_ids"))
            .select("item_ids", F.size("item_ids").alias("set_size"), "order_count")
        )


def _generate_candidates(itemsets: DataFrame, size: int) -> DataFrame:
    """Pair frequent `items` of length `size` with each extra `item` for which all subsets of that size are frequent.

    The self-join on the prefix is salted, so each task produces a bounded number of rows per itemset.
    """
    split_itemsets = _split_last_item(itemsets, "start")
    salt_counts = split_itemsets.groupBy("start").agg(
        ceil(F.count("*") / _ITEMSETS_PER_CHUNK).alias("strips")
    )
    split_itemsets = joins.HotKeys(split_itemsets, ["start"]).join(
        split_itemsets, salt_counts
    )
    salted = split_itemsets.select(
        "start",
        pmod(xxhash64("item"), "strips").alias("strip"),
        col("item").alias("end"),
    )
    replicated = split_itemsets.select(
        "start", explode(sequence(lit(0), col("strips") - 1)).alias("strip"), "item"
    )
    # Repartition explicitly: the inputs are far smaller than the output, so AQE would use too few tasks.
    num_partitions = sizing.get_shuffle_partitions(itemsets.sparkSession)
    join_keys = ["start", "strip"]
    pairs = (
        salted.repartition(num_partitions, *join_keys)
        .join(replicated.repartition(num_partitions, *join_keys), join_keys)
        .filter("end < item")
    )

    candidates = pairs.select(array_append("start", col("end")).alias("items"), "item")
    for drop_index in range(size - 1):
        subset = array_append(
            array_remove("items", col("items")[drop_index]), col("item")
        )
        candidates = candidates.withColumn("subset", subset).join(
            itemsets.selectExpr("items AS subset"), "subset", "left_semi"
        )
    return candidates.select("items", "item")


def _split_last_item(itemsets: DataFrame, prefix_column: str) -> DataFrame:
    return itemsets.selectExpr(
        f"slice(items, 1, size(items) - 1) AS {prefix_column}",
        "element_at(items, -1) AS item",
    )


def _extend_occurrences(
    occurrences: DataFrame, candidates: DataFrame, baskets: Baskets
) -> DataFrame:
    """Extend each occurrence of `items` in a `basket` with every candidate `item` that the basket also contains."""
    extensions = joins.lookup_join(occurrences, candidates, ["items"])
    matched = extensions.join(baskets.members, ["basket", "item"], "left_semi")
    return matched.select("basket", array_append("items", col("item")).alias("items"))
