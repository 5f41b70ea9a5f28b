"""The network of items that are ordered together.

Its edges are never listed, since a basket of n items would make n² of them. Whatever an item needs
from its neighbours is summed per basket and passed back, so a pass is linear in the lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from exportlake.operators import joins
from exportlake.operators.baskets import Baskets
from exportlake.operators.family_votes import UNITS_PER_VOTE, VoteCounter
from exportlake.staging import scratch_folder, stage

_MAX_SOLVER_PASSES = 200
_MAX_FAMILY_PASSES = 1000
# If all items moved at once, two that share a basket would swap families for ever.
_MAX_MOVE_FRACTION = 0.75


def page_rank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """The PageRank `score` of every `item` with a neighbour; an edge weighs its shared baskets.

    In terms of `flow`, an item's score per unit of its total edge `weight`, the PageRank equations
    are symmetric and positive definite. Conjugate gradients solve them in a fraction of the passes
    that power iteration takes. Once no `residual` exceeds `tolerance` of the teleport term, no
    score is off by more than that share of itself.
    """
    members = baskets.members.filter("size > 1")
    links = members.select("basket", "item")
    weight = col("weight")
    flow = col("flow")
    residual = col("residual")
    direction = col("direction")
    effect = col("effect")
    start = (
        members.groupBy("item")
        .agg(F.sum(col("size") - 1).alias("weight"), count("*").alias("baskets"))
        .withColumns({"flow": lit(0.0), "residual": lit(1.0), "direction": 1 / weight})
    )
    # What an item receives from its baskets includes its own share once per basket.
    from_neighbours = col("received") - col("baskets") * direction
    effect_of_direction = weight * direction - damping * from_neighbours
    measures = [
        F.max(F.abs(residual)).alias("worst"),
        F.sum(flow * weight).alias("scores"),
        F.sum(residual * residual / weight).alias("misfit"),
        F.sum(direction * effect).alias("curvature"),
        F.sum(effect * effect / weight).alias("effect_size"),
    ]

    with (
        scratch_folder(links.sparkSession) as scratch,
        joins.repeated_lookup(links, ["item"]) as per_item,
        joins.repeated_lookup(links, ["basket"]) as per_basket,
    ):
        state = stage(start, scratch)
        for _ in range(_MAX_SOLVER_PASSES):
            sent = per_item(state.select("item", "direction"))
            pooled = sent.groupBy("basket").agg(F.sum(direction).alias("pooled"))
            received = (
                per_basket(pooled)
                .groupBy("item")
                .agg(F.sum("pooled").alias("received"))
            )
            moved = state.join(received, "item").withColumn(
                "effect", effect_of_direction
            )
            state = stage(moved.drop("received"), scratch)

            sums = state.agg(*measures).first()
            if (sums.worst or 0) <= tolerance:
                return stage(
                    state.select(
                        "item", (flow * weight / (sums.scores or 1)).alias("score")
                    )
                )
            step = sums.misfit / sums.curvature
            # Successive residuals are orthogonal, which gives the next misfit without another job.
            misfit_ratio = max(step * step * sums.effect_size / sums.misfit - 1, 0.0)
            state = state.withColumns(
                {"flow": flow + step * direction, "residual": residual - step * effect}
            )
            state = state.withColumn(
                "direction", residual / weight + misfit_ratio * direction
            )
    raise ArithmeticError(f"PageRank did not settle in {_MAX_SOLVER_PASSES} passes.")


def detect_families(
    baskets: Baskets, resolution: float = 2.0, start: DataFrame | None = None
) -> DataFrame:
    """Every `item` with its `family`, which is named by the number of some item.

    Label propagation that climbs modularity. A basket gives each of its items one vote, shared out among
    the families of the others, and proposes its most common other family. An item moves to the proposed
    family whose votes most exceed what that family's size would bring by chance, times `resolution`, so a
    best seller does not swallow the catalog. The passes end only when no item would gain by a move.

    Items begin alone, or as in `start`: a result for the same baskets, at another resolution for instance.
    """
    links = baskets.members.filter("size > 1")
    with (
        scratch_folder(links.sparkSession) as scratch,
        VoteCounter(links, scratch) as poll,
    ):
        alone = links.groupBy("item").agg(
            count("*").alias("degree"), col("item").alias("family")
        )
        begun = (
            alone
            if start is None
            else alone.drop("family").join(start.select("item", "family"), "item")
        )
        state = stage(begun, scratch).withColumn("former", col("family"))
        chance = resolution / max(poll.lines, 1)

        moving_share, modularity, moved_lines = (
            _MAX_MOVE_FRACTION,
            -math.inf,
            poll.lines,
        )
        for pass_no in range(_MAX_FAMILY_PASSES):
            volumes = stage(
                state.groupBy("family").agg(F.sum("degree").alias("volume")), scratch
            )
            wishes = stage(
                _find_best_moves(
                    state, poll.votes(state, moved_lines), volumes, chance
                ),
                scratch,
            )
            restless, restless_lines, reached = wishes.agg(
                count("wish"),
                F.sum(when(isnotnull("wish"), col("degree"))),
                F.sum(col("gain").cast("decimal(28)")),
            ).first()
            if not restless:
                all_items = baskets.items.join(
                    wishes.select("item", "family"), "item", "left"
                )
                return stage(all_items.withColumn("family", coalesce("family", "item")))

            # Each move by itself raises modularity. If it fell, too many items have moved at once.
            moving_share = (
                moving_share / 2
                if reached < modularity
                else min(2 * moving_share, _MAX_MOVE_FRACTION)
            )
            lot = shiftrightunsigned(xxhash64("item", lit(pass_no)), 32) / (1 << 32)
            family = coalesce(when(lot < moving_share, col("wish")), "family").alias(
                "family"
            )
            state = wishes.select(
                "item", "degree", family, col("family").alias("former")
            )
            modularity, moved_lines = reached, moving_share * restless_lines
    raise ArithmeticError(
        f"The families did not settle in {_MAX_FAMILY_PASSES} passes."
    )


def label_families_by_best_seller(members: DataFrame) -> DataFrame:
    """The result of `families` by item id, with each family named after its best seller."""
    names = members.groupBy("family").agg(
        F.min(struct(-col("orders"), "item_id"))["item_id"].alias("community_id"),
        count("*").alias("community_size"),
    )
    named = joins.lookup_join(members, names, ["family"])
    return named.select(
        "item_id", "community_id", "community_size", col("orders").alias("order_count")
    )


def _find_best_moves(
    state: DataFrame, votes: DataFrame, volumes: DataFrame, chance: float
) -> DataFrame:
    """Each item's `gain` in its own family, and as its `wish` the best proposed one, if that is better."""

    def gain(received: str, volume: Column) -> Column:
        return col(received) - F.round(
            chance * UNITS_PER_VOTE * col("degree") * volume
        ).cast("long")

    offer = struct(gain("votes", col("volume")).alias("gain"), "proposed")
    offers = (
        joins.lookup_join(
            votes, volumes.toDF("proposed", "volume"), ["proposed"], "left"
        )
        .groupBy("item")
        .agg(F.sum("own_votes").alias("own_votes"), F.max(offer).alias("best"))
    )
    wish = when(col("best.gain") > col("gain"), col("best.proposed"))
    return (
        joins.lookup_join(state, volumes, ["family"])
        .join(offers, "item")
        .withColumn("gain", gain("own_votes", col("volume") - col("degree")))
        .select("item", "degree", "family", "gain", wish.alias("wish"))
    )
