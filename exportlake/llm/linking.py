"""Shared steps of near-duplicate detection: exact deduplication, tiled pairwise comparison and clustering.

Identical rows are collapsed into one *item* before any comparison. Each search then assigns candidate items
to the same group as its *members*. Large groups are hash-partitioned into blocks, and each pair of blocks is a
*tile* compared by a single task. A tile emits one row per item, not per link, so pairs never become rows.

By the triangle inequality, items within half the distance threshold of a common centre are all linked.
Such a *clique* is found in one pass over a large group, and its links are counted without pairwise comparison.
A dense cluster of near duplicates therefore takes linear time, regardless of its share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from exportlake.llm.components import label_connected_components, find_component_roots
from exportlake.llm.workers import prepare_workers
from exportlake.operators import joins
from exportlake.staging import stage

ITEMS_PER_BLOCK = 512
# Margin by which an item must be inside a clique's radius, so that rounding errors cannot create a false link.
CLIQUE_MARGIN = 1e-9

_MIN_CLIQUE_BLOCKS = 4
_CENTER_SAMPLE_SIZE = 32


@dataclass(frozen=True)
class Tile:
    """The `members` of two blocks and the row indices of each block. Both sides may be the same block."""

    members: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray

    def open_pairs(self) -> np.ndarray:
        """Return a `left` by `right` mask that selects each pair once, excluding pairs in the same clique."""
        pair_mask = self.left[:, None] < self.right
        if "clique" in self.members.schema.names:
            clique_ids = pc.coalesce(
                self.members["clique"], self.members["item"]
            ).to_numpy()
            pair_mask &= clique_ids[self.left, None] != clique_ids[self.right]
        return pair_mask


@dataclass(frozen=True)
class TileComparator:
    """The callbacks that a similarity search applies to a tile.

    `links` returns the row indices of both endpoints of every link that the tile is responsible for. `is_central`
    returns a mask of the members within half the distance threshold of a centre computed from the `left` rows.
    """

    links: Callable[[Tile], tuple[np.ndarray, np.ndarray]]
    is_central: Callable[[Tile], np.ndarray]


def collapse_exact_duplicates(rows: DataFrame, *content: str) -> DataFrame:
    """Deduplicate to one `item` per `digest`, with its `copies` count, `first` row and the `content` of any copy.

    `rows` must have `id`, `row_key` and `digest`. Item ids are nondeterministic, so materialize the result before use.
    """
    first_row = F.min(struct(isnull("id").alias("nameless"), "id", "row_key")).alias(
        "first"
    )
    return (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            first_row,
            *(first(name).alias(name) for name in content),
        )
        .withColumn("item", monotonically_increasing_id())
    )


def load(memory_fraction: Column | float = 0.0) -> Column:
    """Return the fraction of a block that a member fills. Pass its `memory_fraction` of a block if sizes vary."""
    return least(
        greatest(lit(1 / ITEMS_PER_BLOCK), lit(memory_fraction)), lit(1.0)
    ).alias("load")


def map_tiles(
    members: DataFrame,
    tile_fn: Callable[[Tile], pa.Table],
    schema: str,
    scratch_dir: str,
) -> DataFrame:
    """Apply `tile_fn` to every tile, without clique detection. `members` must have `group`, `item` and `load`."""
    members = _with_null_clique(members)
    return _apply_per_tile(
        _replicate_to_tiles(members, _find_large_groups(members, scratch_dir)),
        tile_fn,
        schema,
    )


def assign_clusters(
    rows: DataFrame,
    items: DataFrame,
    members: DataFrame,
    comparator: TileComparator,
    scratch_dir: str,
) -> DataFrame:
    """Return `id`, `row_key`, `class_id`, `n_links` and `kept` for each of the `rows` deduplicated into `items`.

    A cluster is a connected component of the link graph. Its `class_id` is its smallest id, and its first row
    by id is marked `kept`. Exact duplicates link to each other, and a link to an item counts once per copy.
    """
    summaries = stage(
        _summarize_links(_with_null_clique(members), comparator, scratch_dir),
        scratch_dir,
    )
    labels = label_connected_components(
        summaries.select("item", "root"), scratch_dir
    ).toDF("item", "label")
    link_counts = (
        summaries.groupBy("item")
        .agg(F.sum("links").alias("links"))
        .join(labels, "item")
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    linked_items = (
        items.select("item", "digest", "first", "copies")
        .join(link_counts, "item", "left")
        .select("digest", "first", n_links, coalesce("label", "item").alias("label"))
    )
    linked_items = stage(linked_items.filter("n_links > 0"), scratch_dir)
    representatives = linked_items.groupBy("label").agg(F.min("first").alias("head"))
    assignments = stage(
        joins.HotKeys(linked_items, ["label"])
        .join(linked_items, representatives)
        .drop("label", "first"),
        scratch_dir,
    )
    return joins.lookup_join(
        rows.select("id", "row_key", "digest"), assignments, ["digest"], "left"
    ).select(
        "id",
        "row_key",
        coalesce("head.id", "id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        (isnull("head") | (col("head.row_key") == col("row_key"))).alias("kept"),
    )


def _with_null_clique(members: DataFrame) -> DataFrame:
    return members.withColumn("clique", lit(None).cast("long"))


def _summarize_links(
    members: DataFrame, comparator: TileComparator, scratch_dir: str
) -> DataFrame:
    """Return partial `links` counts per `item`, each with a `root` that preserves those links' connectivity."""

    def summarize_tile(tile: Tile) -> pa.Table:
        src, dst = comparator.links(tile)
        item_ids = tile.members["item"].to_numpy()
        copies = tile.members["copies"].to_numpy()
        n_links = np.bincount(src, copies[dst], len(item_ids)) + np.bincount(
            dst, copies[src], len(item_ids)
        )
        root_ids = item_ids[find_component_roots(len(item_ids), src, dst)]
        has_links = n_links > 0
        return pa.table(
            {
                "item": item_ids[has_links],
                "root": root_ids[has_links],
                "links": n_links[has_links].astype(np.int64),
            }
        )

    large_groups = _find_large_groups(members, scratch_dir)
    clique_summaries = []
    skewed_groups = large_groups.filter(col("blocks") >= _MIN_CLIQUE_BLOCKS)
    if not skewed_groups.isEmpty():
        clique_summaries.append(
            _find_cliques(
                joins.lookup_join(members, skewed_groups, ["group"]),
                comparator,
                scratch_dir,
            )
        )
        cliques = clique_summaries[0].selectExpr("item", "root AS clique")
        members = joins.lookup_join(members.drop("clique"), cliques, ["item"], "left")
        large_groups = _find_large_groups(members, scratch_dir)
    tile_summaries = _apply_per_tile(
        _replicate_to_tiles(members, large_groups),
        summarize_tile,
        "item long, root long, links long",
    )
    return joins.union_all([tile_summaries, *clique_summaries])


def _find_large_groups(members: DataFrame, scratch_dir: str) -> DataFrame:
    """Return the groups that exceed one block. A group's largest clique (`core`) gets separate `core_blocks`."""
    clique_stats = members.groupBy("group", "clique").agg(
        F.sum("load").alias("load"), count("*").alias("members")
    )
    core = F.max(when(col("clique").isNotNull(), struct("load", "clique"))).alias(
        "core"
    )
    group_stats = clique_stats.groupBy("group").agg(
        core, *(F.sum(name).alias(name) for name in ("load", "members"))
    )
    core_load = coalesce("core.load", lit(0.0))
    layout_cols = {
        "group_no": monotonically_increasing_id(),
        "blocks": ceil(col("load") - core_load),
        "core_blocks": ceil(core_load),
        "core": col("core.clique"),
    }
    return stage(
        group_stats.filter("load > 1").withColumns(layout_cols).drop("load"),
        scratch_dir,
    )


def _find_cliques(
    members: DataFrame, comparator: TileComparator, scratch_dir: str
) -> DataFrame:
    """Return each clique `item`, with the clique's smallest item as `root` and its count of in-clique `links`.

    The same small sample of a group is replicated to all of its blocks, so they compute the same centre. The
    sample only affects which comparisons are skipped. An item that is central in several groups is assigned
    to the group with the most central items.
    """

    def select_central_items(tile: Tile) -> pa.Table:
        indices = (
            tile.right[comparator.is_central(tile)[tile.right]]
            if len(tile.left)
            else tile.left
        )
        return pa.table(
            tile.members.select(["group_no", "item", "copies"]).take(indices)
        )

    sample = members.filter(pmod(F.hash("item"), col("members")) < _CENTER_SAMPLE_SIZE)
    replicated_sample = sample.withColumn(
        "high", explode(sequence(lit(0), col("blocks") - 1))
    )
    partitioned = members.withColumns(
        {"high": pmod(xxhash64("item"), col("blocks")), "is_right": lit(True)}
    )
    tiles = partitioned.unionByName(
        replicated_sample.withColumn("is_right", lit(False))
    ).withColumn("low", lit(-1))
    central_items = stage(
        _apply_per_tile(
            tiles, select_central_items, "group_no long, item long, copies long"
        ),
        scratch_dir,
    )

    def with_group_aggs(rows: DataFrame, *aggs: Column) -> DataFrame:
        return joins.lookup_join(
            rows, stage(rows.groupBy("group_no").agg(*aggs), scratch_dir), ["group_no"]
        )

    largest_group = F.max(struct("size", "group_no"))["group_no"].alias("group_no")
    assignments = stage(
        with_group_aggs(central_items, count("*").alias("size"))
        .groupBy("item", "copies")
        .agg(largest_group),
        scratch_dir,
    )
    clique_items = with_group_aggs(
        assignments, F.min("item").alias("root"), F.sum("copies").alias("all_copies")
    )
    return stage(
        clique_items.selectExpr("item", "root", "all_copies - copies AS links"),
        scratch_dir,
    )


def _replicate_to_tiles(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Replicate each member to every tile of its block. Core blocks come last and are not paired with each other."""
    blocks = coalesce("blocks", lit(1))
    core_blocks = coalesce("core_blocks", lit(0))
    is_core = col("clique") == col("core")
    item_hash = xxhash64("item")
    other_block = col("other_block")
    own_block = when(is_core, blocks + pmod(item_hash, core_blocks)).otherwise(
        pmod(item_hash, blocks)
    )
    n_tiles = when(is_core, blocks).otherwise(blocks + core_blocks)
    return (
        joins.lookup_join(members, large_groups, ["group"], "left")
        .withColumn(
            "other_block", explode(when(n_tiles > 0, sequence(lit(0), n_tiles - 1)))
        )
        .withColumns(
            {
                "low": least(own_block, other_block),
                "high": greatest(own_block, other_block),
                "is_right": own_block > other_block,
            }
        )
        .select(*members.drop("load").columns, "low", "high", "is_right")
    )


def _apply_per_tile(
    tiles: DataFrame, tile_fn: Callable[[Tile], pa.Table], schema: str
) -> DataFrame:
    def process_tile(table: pa.Table) -> pa.Table:
        (batch,) = table.sort_by("is_right").combine_chunks().to_batches()
        left, right = np.split(np.arange(len(batch)), [batch["is_right"].false_count])
        return tile_fn(
            Tile(batch, left, left if batch["low"][0] == batch["high"][0] else right)
        )

    prepare_workers(tiles.sparkSession)
    return tiles.groupBy("group", "low", "high").applyInArrow(process_tile, schema)
