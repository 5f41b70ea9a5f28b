"""MinHash signatures and an LSH Forest of prefix trees over them (Bawa, Condie and Ganesan, 2005).

A signature has one path of MinHash values per tree. Two sets with Jaccard similarity s agree on a value with
probability at least s, so similar sets share long prefixes. The trees are implicit: paths are sorted, so each
node corresponds to a contiguous range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from exportlake.llm.arrays import RaggedArray
from exportlake.llm.linking import Tile

NO_COLLISION = -1
_LABEL_DTYPE = np.dtype(np.uint16)


@dataclass(frozen=True)
class LshForest:
    """An LSH Forest that reaches `target_recall` at similarity `threshold`, and higher recall above it.

    The default recall is high because one cluster of near duplicates can have thousands of pairs near the threshold.
    """

    threshold: float = 0.8
    target_recall: float = 0.999999
    trees: int = 36
    depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.trees < 64:
            raise ValueError(
                "The threshold must be in (0, 1], and the number of trees from 1 to 63."
            )
        if self.recall(1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}."
            )

    def recall(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix of this length in at least one tree."""
        return 1 - (1 - self.threshold**prefix_length) ** self.trees

    def prefix_lengths(self) -> Iterator[int]:
        """Yield prefix lengths from the full depth down to the first that reaches the target recall."""
        for prefix_length in range(self.depth, 0, -1):
            yield prefix_length
            if self.recall(prefix_length) >= self.target_recall:
                return

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Compute one MinHash signature row for each non-empty list of 64-bit shingle hashes."""
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(1 << 32, size=self.trees * self.depth, dtype=np.uint32) | 1
        )
        hashes = shingles.values.astype(np.uint32) | 1
        permuted = np.empty_like(hashes)
        min_hashes = np.empty((len(multipliers), len(shingles)), np.uint32)
        for row, multiplier in zip(min_hashes, multipliers, strict=True):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted),
                shingles.offsets[:-1],
                out=row,
            )
        return (min_hashes.T >> 1).astype(_LABEL_DTYPE, order="C")

    def subtrees(self, signature: Column) -> Column:
        """Return one bucket key per tree, identifying the largest subtree searched for this signature."""
        path_bytes = self.depth * _LABEL_DTYPE.itemsize
        prefix_bytes = min(self.prefix_lengths()) * _LABEL_DTYPE.itemsize
        starts = range(1, self.trees * path_bytes, path_bytes)
        return array(
            *(
                xxhash64(lit(start), substring(signature, start, prefix_bytes))
                for start in starts
            )
        )

    def meeting_trees(self, tile: Tile) -> np.ndarray:
        """Return the tree in which each left and right `signature` of a tile first collide, or `NO_COLLISION`.

        All trees are searched bottom-up in lockstep, shortening the prefix by one value at a time, until the
        target recall is reached or every pair has collided. The result depends only on the two signatures.
        """
        min_hashes = RaggedArray.of_bytes(tile.members["signature"]).values.view(
            _LABEL_DTYPE
        )
        paths = np.ascontiguousarray(
            min_hashes.reshape(-1, self.trees, self.depth).swapaxes(0, 1)
        )
        tree_idx = np.arange(self.trees)[:, None]
        order = paths.view(f"S{self.depth * _LABEL_DTYPE.itemsize}")[..., 0].argsort()
        sorted_paths = paths[tree_idx, order]
        common_prefix_lengths = np.logical_and.accumulate(
            sorted_paths[:, 1:] == sorted_paths[:, :-1], axis=2
        ).sum(axis=2)

        collision_trees = np.full(
            (len(tile.left), len(tile.right)), NO_COLLISION, np.int8
        )
        left, right = np.nonzero(tile.open_pairs())
        node_ids = np.zeros(
            (len(tile.members), self.trees), np.min_scalar_type(len(tile.members))
        )
        for prefix_length in self.prefix_lengths():
            node_ids[order[:, 1:], tree_idx] = np.cumsum(
                common_prefix_lengths < prefix_length, axis=1
            )
            same_node = node_ids[tile.left[left]] == node_ids[tile.right[right]]
            collided = same_node.any(axis=1)
            collision_trees[left[collided], right[collided]] = same_node[
                collided
            ].argmax(axis=1)
            left, right = left[~collided], right[~collided]
            if not len(left):
                break
        return collision_trees
