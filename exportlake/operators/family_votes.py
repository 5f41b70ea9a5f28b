"""Incremental aggregation of the basket votes that items receive as they move between families."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from exportlake import sizing
from exportlake.operators import joins
from exportlake.operators.baskets import LARGE_BASKET_THRESHOLD
from exportlake.staging import stage

# Votes are fixed-point integers (millionths), so totals do not depend on summation order.
UNITS_PER_VOTE = 1_000_000

# An incremental update counts its baskets twice (before and after), so it is only cheaper below this fraction.
_MAX_INCREMENTAL_FRACTION = 0.5
# Every iteration reads all layers, so a full recount replaces them once there are this many.
_MAX_LAYERS = 40
# Votes for an item in more baskets than this are split across tasks by proposed family.
_BALLOTS_PER_PART = 20_000


class VoteCounter(ExitStack):
    """Count votes across iterations over `links`, the basket-item rows of multi-item baskets.

    Larger datasets need more iterations to converge, but few items move in the extra ones. At that point
    the last full count is cached and only baskets containing moved items are recounted, with the delta
    appended as a layer. All layers are staged and cached with the same partitioning, so summing them
    needs no shuffle. The caches are released when the `with` block exits.
    """

    def __init__(self, links: DataFrame, scratch_dir: str):
        super().__init__()
        self._links, self._scratch = links, scratch_dir
        self.lines, self._mean_size, self._largest = links.agg(
            count("*"), avg("size"), F.max("size")
        ).first()
        self._best_sellers = joins.HotKeys(links, ["item"])
        self._long_orders = joins.HotKeys(links, ["basket"])
        self._per_item = self.enter_context(joins.repeated_lookup(links, ["item"]))
        self._per_basket = self.enter_context(joins.repeated_lookup(links, ["basket"]))
        self._layers: list[DataFrame] = []
        self.callback(self._forget)

    def votes(self, state: DataFrame, moved_lines: float) -> DataFrame:
        """Return the `votes` and `own_votes` per `item`, `degree` and `proposed` family.

        `state` holds each `item` with its `degree`, its `family` and its `former` family from the previous call.
        `moved_lines` estimates the total degree of the moved items and only affects the query plan.
        """
        needs_full_count = (
            moved_lines * (self._mean_size or 0)
            >= _MAX_INCREMENTAL_FRACTION * self.lines
        )
        if needs_full_count or sizing.is_small(self._links):
            self._forget()
            return self._full_count(state)
        if len(self._layers) >= _MAX_LAYERS:
            self._forget()
        self._keep(self._correction(state) if self._layers else self._full_count(state))
        return _sum_votes(joins.union_all(self._layers)).filter("baskets > 0")

    def _full_count(self, state: DataFrame) -> DataFrame:
        return _sum_votes(
            _repartition_by_item(self._ballots(self._per_item(state.drop("former")), 1))
        )

    def _correction(self, state: DataFrame) -> DataFrame:
        """Compute the vote deltas caused by the latest moves."""
        moved_items = state.filter("family != former").select("item")
        affected_links = self._per_basket(
            self._per_item(moved_items).select("basket").distinct()
        )
        members = stage(self._best_sellers.join(affected_links, state), self._scratch)
        retractions = self._ballots(members.withColumn("family", col("former")), -1)
        deltas = _sum_votes(self._ballots(members, 1).unionByName(retractions))
        return deltas.filter("own_votes != 0 OR votes != 0 OR baskets != 0")

    def _ballots(self, members: DataFrame, sign: int) -> DataFrame:
        """Compute the votes each basket contributes to its `members`, multiplied by `sign`."""
        ranked = _rank_families_by_window(
            members.filter(col("size") <= LARGE_BASKET_THRESHOLD)
        )
        if (self._largest or 0) > LARGE_BASKET_THRESHOLD:
            large_basket_members = members.filter(col("size") > LARGE_BASKET_THRESHOLD)
            ranked = ranked.unionByName(
                _rank_families_by_join(large_basket_members, self._long_orders)
            )
        proposed = when(col("first.family") == col("family"), col("second")).otherwise(
            col("first")
        )

        def to_vote_units(item_count: Column) -> Column:
            return sign * F.round(item_count * UNITS_PER_VOTE / (col("size") - 1)).cast(
                "long"
            )

        return ranked.select(
            "item",
            "degree",
            pmod(
                xxhash64(proposed.family), ceil(col("degree") / _BALLOTS_PER_PART)
            ).alias("part"),
            proposed.family.alias("proposed"),
            to_vote_units(col("count") - 1).alias("own_votes"),
            to_vote_units(proposed["count"]).alias("votes"),
            lit(sign).alias("baskets"),
        )

    def _keep(self, votes: DataFrame) -> None:
        # Spark loses track of the layers' partitioning if a join adds a null filter on the item, or if
        # any of the caches is empty or not yet materialized.
        staged = stage(votes, self._scratch).withColumn(
            "item", coalesce("item", lit(0))
        )
        self._layers.append(_repartition_by_item(staged).persist())
        if not self._layers[-1].count():
            self._layers.pop().unpersist()

    def _forget(self) -> None:
        while self._layers:
            self._layers.pop().unpersist()


def _repartition_by_item(votes: DataFrame) -> DataFrame:
    return votes.repartition(
        sizing.get_shuffle_partitions(votes.sparkSession), "item", "part"
    )


def _sum_votes(votes: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("own_votes", "votes", "baskets"))
    return votes.groupBy("item", "degree", "part", "proposed").agg(*sum_exprs)


def _rank_families_by_window(members: DataFrame) -> DataFrame:
    """Add the `count` of each member's family in its basket, and the basket's top families, `first` and `second`.

    Requires a single shuffle, which sends each basket to one task.
    """
    basket_window = Window.partitionBy("basket")
    tally = struct("count", "family")
    sort_key = struct(-col("count"), xxhash64("family"))
    return (
        members.repartition(
            sizing.get_shuffle_partitions(members.sparkSession), "basket"
        )
        .withColumn("count", count("*").over(Window.partitionBy("basket", "family")))
        .withColumn("first", min_by(tally, sort_key).over(basket_window))
        .withColumn(
            "second",
            min_by(tally, when(col("family") != col("first.family"), sort_key)).over(
                basket_window
            ),
        )
    )


def _rank_families_by_join(members: DataFrame, hot_baskets: joins.HotKeys) -> DataFrame:
    """Rank families like `_rank_families_by_window`, for baskets that may be too large for one task."""
    family_counts = members.groupBy("basket", "family").count()
    rank_window = Window.partitionBy("basket").orderBy(
        desc("count"), xxhash64("family")
    )

    def get_family_at_rank(rank: int) -> Column:
        return F.max(when(col("place") == rank, struct("count", "family")))

    top_families = (
        family_counts.withColumn("place", row_number().over(rank_window))
        .filter("place <= 2")
        .groupBy("basket")
        .agg(
            get_family_at_rank(1).alias("first"), get_family_at_rank(2).alias("second")
        )
    )
    return hot_baskets.join(
        members.join(family_counts, ["basket", "family"]), top_families
    )
