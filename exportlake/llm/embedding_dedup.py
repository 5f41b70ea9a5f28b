"""Find near-duplicate embeddings by counting collisions in one-dimensional projections (Huang et al., 2015).

Nearby unit vectors stay close in most random projections. Each projection is sorted, and two vectors
collide if one lies in the window centered on the other. Cosine similarity is verified only for pairs
with enough collisions.

A window covers a fixed fraction of all vectors, so counting over a whole label would take quadratic time.
Large labels are therefore first partitioned into cells of roughly equal size by random-hyperplane LSH,
repeated over several rounds, and collisions are counted within each cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    exists,
    forall,
    greatest,
    lit,
    log2,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from exportlake.llm import linking
from exportlake.llm.linking import Tile
from exportlake.llm.workers import Batches, map_batches
from exportlake.operators import joins
from exportlake.staging import scratch_folder, stage

_WINDOW_WIDTH_FACTOR = 1.5
_FOR_WINDOWS, _FOR_CELLS = range(2)


@dataclass(frozen=True)
class CollisionSearch:
    """Parameters for finding pairs at cosine similarity `threshold` with probability `target_recall`.

    Recall is higher for closer pairs. The false-negative budget is split evenly between cell partitioning
    and collision counting.
    """

    threshold: float = 0.98
    target_recall: float = 0.9999
    projections: int = 32
    vectors_per_cell: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.target_recall < 1):
            raise ValueError(
                "The threshold and the target recall must be between 0 and 1."
            )

    @property
    def reach(self) -> float:
        """The half-width of a collision window."""
        return _WINDOW_WIDTH_FACTOR * math.sqrt(2 - 2 * self.threshold)

    @cached_property
    def least_collisions(self) -> int:
        """The highest collision cutoff within the false-negative budget, from the binomial CDF at `threshold`."""
        n = self.projections
        p = math.erf(_WINDOW_WIDTH_FACTOR / math.sqrt(2))
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= (1 - self.target_recall) / 2 for cdf in accumulate(pmf))

    def divisions(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of partitioning rounds and of hyperplanes per round. Small inputs use one cell."""
        num_planes = max(math.ceil(math.log2(num_vectors / self.vectors_per_cell)), 1)
        split_probability = 1 - (1 - math.acos(self.threshold) / math.pi) ** num_planes
        num_rounds = math.ceil(
            math.log((1 - self.target_recall) / 2, split_probability)
        )
        return (num_rounds, num_planes) if num_rounds < 2 ** num_planes else (1, 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    The input must have `vec_id`, `embedding` and `label`. Rows are linked if their labels match and their
    double-precision cosine similarity is at least the search threshold. `component_id` is the smallest id
    in the connected component, and the row with that id is `kept`. Exact duplicates and tight clusters
    need no pairwise comparisons internally. The rest of a large cell is compared in tiles of bounded size.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different lengths never link. Each input row produces one output row, and duplicate
    rows link to each other and get the same result. Null ids sort last. Other columns are ignored, and
    empty input produces empty output.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_comparable = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    digest = concat_ws(
        ":", *(F.hex(xxhash64(lit(salt), "label", vector)) for salt in range(2))
    )
    rows = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        "label",
        vector,
        when(is_comparable, digest).alias("digest"),
    ).withColumn("row_key", concat_ws(":", "id", "digest"))

    with scratch_folder(embeddings.sparkSession) as scratch_dir:
        items = stage(
            linking.collapse_exact_duplicates(rows, "label", "embedding"), scratch_dir
        )
        comparator = linking.TileComparator(
            partial(_find_verified_pairs, search), partial(_is_near_center, search)
        )
        clusters = linking.assign_clusters(
            rows,
            items,
            _partition_into_cells(items, search, scratch_dir),
            comparator,
            scratch_dir,
        )
        renamed = clusters.withColumnsRenamed(
            {"id": "vec_id", "class_id": "component_id"}
        )
        return stage(renamed.select("vec_id", "n_links", "component_id", "kept"))


def _partition_into_cells(
    items: DataFrame, search: CollisionSearch, scratch_dir: str
) -> DataFrame:
    """Return one row per item and partitioning round, with that round's cell as `group` and all its `cells`."""
    # Rounding up to a power of two lets many labels be handled by one matrix product.
    exponent = ceil(log2(greatest(F.count("*") / search.vectors_per_cell, lit(1))))
    label_size = (
        (F.pow(2, exponent) * search.vectors_per_cell).cast("long").alias("population")
    )
    label_sizes = stage(items.groupBy("label").agg(label_size), scratch_dir)
    with_sizes = joins.lookup_join(
        items.select("item", "label", "embedding"), label_sizes, ["label"]
    ).drop("label")
    cells = stage(
        map_batches(
            with_sizes, partial(_assign_cells, search), "item long, cells array<long>"
        ),
        scratch_dir,
    )
    group_key = struct(
        "label", size("embedding").alias("length"), "division", "cell"
    ).alias("group")
    return (
        items.join(cells, "item")
        .select("*", posexplode("cells").alias("division", "cell"))
        .select(
            group_key,
            "item",
            "copies",
            "embedding",
            "division",
            "cells",
            linking.load(),
        )
    )


def _assign_cells(search: CollisionSearch, batches: Batches) -> Batches:
    for batch in batches:
        shapes = np.stack(
            [pc.list_value_length(batch["embedding"]), batch["population"]], axis=1
        )
        for length, label_size in np.unique(shapes, axis=0).tolist():
            subset = batch.filter((shapes == (length, label_size)).all(axis=1))
            num_rounds, num_planes = search.divisions(label_size)
            planes = _generate_random_projections(
                search.seed, _FOR_CELLS, length, num_rounds * num_planes
            )
            bits = (_normalize_vectors(subset["embedding"]) @ planes > 0).reshape(
                len(subset), num_rounds, num_planes
            )
            cells = (bits @ (1 << np.arange(num_planes))).ravel()
            offsets = np.arange(len(subset) + 1) * num_rounds
            yield pa.record_batch(
                {
                    "item": subset["item"],
                    "cells": pa.ListArray.from_arrays(offsets, cells),
                }
            )


def _find_verified_pairs(
    search: CollisionSearch, tile: Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's near-duplicate pairs, excluding pairs that shared a cell in an earlier round."""
    vectors = _normalize_vectors(tile.members["embedding"])
    candidates = tile.open_pairs() & (
        _count_collisions(search, vectors, tile) >= search.least_collisions
    )
    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    left = tile.left[row_mask]
    right = tile.right[col_mask]
    candidates = candidates[row_mask][:, col_mask]

    cells = tile.members["cells"].flatten().to_numpy().reshape(len(vectors), -1)
    for earlier_cells in cells.T[: tile.members["division"][0].as_py()]:
        candidates &= earlier_cells[left, None] != earlier_cells[right]
    row_idx, col_idx = np.nonzero(
        candidates & (vectors[left] @ vectors[right].T >= search.threshold)
    )
    return left[row_idx], right[col_idx]


def _is_near_center(search: CollisionSearch, tile: Tile) -> np.ndarray:
    """Flag vectors whose angular distance from the center is less than half the threshold angle.

    The center is the median of the left vectors, which is robust to a few outliers.
    """
    vectors = _normalize_vectors(tile.members["embedding"])
    center = np.median(vectors[tile.left], axis=0)
    min_cosine = math.cos(math.acos(search.threshold) / 2)
    return vectors @ center > (min_cosine + linking.CLIQUE_MARGIN) * np.linalg.norm(
        center
    )


def _count_collisions(
    search: CollisionSearch, vectors: np.ndarray, tile: Tile
) -> np.ndarray:
    """Count the projections in which each right vector falls within each left vector's window."""
    projected = (
        _generate_random_projections(
            search.seed, _FOR_WINDOWS, vectors.shape[1], search.projections
        ).T
        @ vectors.T
    )
    counts = np.zeros(
        (len(tile.left), len(tile.right)), np.min_scalar_type(search.projections)
    )
    positions = np.arange(len(tile.right), dtype=np.min_scalar_type(len(tile.right)))
    rank = np.empty_like(positions)
    for centers, values in zip(
        projected[:, tile.left], projected[:, tile.right], strict=True
    ):
        order = values.argsort()
        rank[order] = positions
        start, end = values[order].searchsorted(
            [centers - search.reach, centers + search.reach]
        )
        # With unsigned subtraction, a rank before the window wraps around to a value beyond its width.
        counts += (
            rank - start.astype(rank.dtype)[:, None]
            < (end - start).astype(rank.dtype)[:, None]
        )
    return counts


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors, rescaling first to avoid overflow or underflow when squaring."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=16)
def _generate_random_projections(
    seed: int, purpose: int, length: int, count: int
) -> np.ndarray:
    return np.random.default_rng([seed, purpose]).standard_normal((length, count))
