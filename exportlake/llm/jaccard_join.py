"""Self-join documents on the Jaccard similarity of their word shingles.

An LSH forest generates candidate pairs, which are verified against their full shingle sets. Only signatures
are shuffled for the whole corpus; shingles are recomputed for the few texts that share a subtree.

Near-duplicates share subtrees in most trees. To avoid shuffling their shingles once per tree, all subtrees
with the same minimum item form one group, and a pair is verified by the group of the subtree where it first
collides. Exactly one group verifies each pair, so links can be counted without being materialized.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_or,
    col,
    count,
    expr,
    posexplode,
)

from exportlake.llm import columns, linking
from exportlake.llm.arrays import (
    CharacterClassifier,
    RaggedArray,
    hash_ngrams,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    sorted_distinct,
    hash_words,
)
from exportlake.llm.linking import Tile
from exportlake.llm.lsh_forest import NO_COLLISION, LshForest
from exportlake.llm.workers import Batches, map_batches, rebatch_by_bytes
from exportlake.operators import joins
from exportlake.staging import scratch_folder, stage

_NON_WHITESPACE = CharacterClassifier(lambda char: not char.isspace())
_BATCH_BYTES = 1 << 18
_SHINGLES_PER_BLOCK = 1 << 19
_SHINGLES_PER_PRODUCT = 4096


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, forest: LshForest = LshForest()
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `class_id`, `n_links` and `kept` per row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the forest's threshold.
    A shingle is `shingle_words` consecutive words, lowercased and split on whitespace. A cluster is a
    connected component. Its `class_id` is its smallest `doc_id`, and that row is `kept`. Exact duplicates
    and tight clusters need no pairwise comparisons internally. Other candidates are compared in tiles of
    bounded size.

    A text shorter than `shingle_words` is a single shingle, so it links only to texts with the same words.
    Null, empty and blank texts are duplicates of each other. Long texts are not truncated. Each input row
    produces one output row, and duplicate rows link to each other and get the same result. Null ids sort
    last. Other columns are ignored, and empty input produces empty output.
    """
    with scratch_folder(documents.sparkSession) as scratch_dir:
        clusters = _compute_clusters(documents, shingle_words, forest, scratch_dir)
        return stage(
            clusters.select(col("id").alias("doc_id"), "class_id", "n_links", "kept")
        )


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, forest: LshForest = LshForest()
) -> DataFrame:
    """Return `doc_id`, `other_id` and `jaccard` for the distinct texts linked by `cluster_near_duplicates`.

    Each pair appears once, and exact duplicates are represented by their smallest id.
    """

    def build_pairs_table(tile: Tile) -> pa.Table:
        left, right, jaccard = _find_verified_pairs(forest, tile)
        ids = tile.members["id"]
        return pa.table(
            {"one": ids.take(left), "other": ids.take(right), "jaccard": jaccard}
        )

    with scratch_folder(documents.sparkSession) as scratch_dir:
        _, _, members = _build_candidate_groups(
            documents, shingle_words, forest, scratch_dir
        )
        pairs = linking.map_tiles(
            members,
            build_pairs_table,
            "one long, other long, jaccard double",
            scratch_dir,
        )
        ids = array_sort(array("one", "other"))
        return stage(
            pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, forest: LshForest = LshForest()
) -> DataFrame:
    """Return the kept row of each `cluster_near_duplicates` cluster unchanged, once even if it is duplicated."""
    with scratch_folder(documents.sparkSession) as scratch_dir:
        linked = _compute_clusters(
            documents, shingle_words, forest, scratch_dir
        ).filter("n_links > 0")
        duplicates = stage(
            linked.groupBy("row_key", "kept").count().filter("NOT kept OR count > 1")
        )
    rows = columns.pack_rows(documents, columns.row_key())
    deduplicated = joins.anti_join(rows, duplicates.select("row_key"))
    kept_duplicate_keys = duplicates.filter("kept").select("row_key")
    if not kept_duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            joins.semi_join(rows, kept_duplicate_keys).dropDuplicates(["row_key"])
        )
    return deduplicated.select("row.*")


def _compute_clusters(
    documents: DataFrame, shingle_words: int, forest: LshForest, scratch_dir: str
) -> DataFrame:
    signatures, items, members = _build_candidate_groups(
        documents, shingle_words, forest, scratch_dir
    )
    comparator = linking.TileComparator(
        lambda tile: _find_verified_pairs(forest, tile)[:2],
        partial(_is_near_center, forest),
    )
    return linking.assign_clusters(signatures, items, members, comparator, scratch_dir)


def _build_candidate_groups(
    documents: DataFrame, shingle_words: int, forest: LshForest, scratch_dir: str
) -> tuple[DataFrame, ...]:
    """Return all rows with their signatures, the distinct items, and the group members with their shingles."""
    texts = documents.select(
        columns.doc_id().alias("id"), columns.row_key(), columns.readable_text()
    )
    signatures = map_batches(
        texts,
        partial(_compute_signatures, shingle_words, forest),
        "id long, row_key string, digest binary, size long, signature binary",
    )
    signatures = stage(signatures, scratch_dir)
    items = stage(
        linking.collapse_exact_duplicates(signatures, "size", "signature"), scratch_dir
    )
    members = _assign_groups(items, forest, scratch_dir).join(items, "item")
    members = stage(
        members.select("*", "first.id", "first.row_key").drop("first", "digest"),
        scratch_dir,
    )

    candidates = joins.semi_join(
        texts.drop("id"), members.select("row_key")
    ).dropDuplicates(["row_key"])
    shingle_sets = map_batches(
        candidates,
        partial(_compute_shingle_sets, shingle_words),
        "row_key string, shingles binary",
    )
    members = members.select("*", linking.load(col("size") / _SHINGLES_PER_BLOCK))
    return (
        signatures,
        items,
        stage(
            members.join(shingle_sets, "row_key").drop("row_key", "size"), scratch_dir
        ),
    )


def _assign_groups(items: DataFrame, forest: LshForest, scratch_dir: str) -> DataFrame:
    """Return one row per `group` and `item`, with a `trees` bitmask of the trees that assign the item to it."""
    item_subtrees = items.select(
        "item", posexplode(forest.subtrees(col("signature"))).alias("tree", "subtree")
    )
    shared_subtrees = item_subtrees.groupBy("subtree").agg(
        F.min("item").alias("group"), count("*").alias("items")
    )
    shared_subtrees = stage(
        shared_subtrees.filter("items > 1").drop("items"), scratch_dir
    )
    return (
        joins.lookup_join(item_subtrees, shared_subtrees, ["subtree"])
        .groupBy("group", "item")
        .agg(bit_or(expr("shiftleft(1L, tree)")).alias("trees"))
    )


def _compute_signatures(
    shingle_words: int, forest: LshForest, texts: Batches
) -> Batches:
    for batch in rebatch_by_bytes(texts, _BATCH_BYTES):
        shingles = _hash_shingles(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "row_key": batch["row_key"],
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingles],
                "size": shingles.lengths,
                "signature": [
                    signature.tobytes() for signature in forest.signatures(shingles)
                ],
            }
        )


def _compute_shingle_sets(shingle_words: int, texts: Batches) -> Batches:
    for batch in rebatch_by_bytes(texts, _BATCH_BYTES):
        shingle_sets = [
            sorted_distinct(hashes).tobytes()
            for hashes in _hash_shingles(batch["text"], shingle_words)
        ]
        yield pa.record_batch({"row_key": batch["row_key"], "shingles": shingle_sets})


def _hash_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's shingle hashes in order. Short texts are zero-padded to a single shingle."""
    words = hash_words(texts, _NON_WHITESPACE)
    lengths = np.maximum(words.lengths, shingle_words)
    padded = np.insert(
        words.values, np.repeat(words.offsets[1:], lengths - words.lengths), 0
    )
    counts = lengths - shingle_words + 1
    return RaggedArray(
        hash_ngrams(padded, shingle_words)[
            concat_ranges(counts_to_offsets(lengths)[:-1], counts)
        ],
        counts_to_offsets(counts),
    )


def _find_verified_pairs(
    forest: LshForest, tile: Tile
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of near-duplicate pairs that first collide in this group."""
    first_collision_tree = forest.meeting_trees(tile)
    row_idx, col_idx = np.nonzero(first_collision_tree != NO_COLLISION)
    left = tile.left[row_idx]
    right = tile.right[col_idx]
    in_group = (
        tile.members["trees"].to_numpy()[left] >> first_collision_tree[row_idx, col_idx]
    ) & 1 == 1
    row_idx = row_idx[in_group]
    col_idx = col_idx[in_group]
    left = left[in_group]
    right = right[in_group]
    if not len(left):
        return left, right, np.zeros(0)

    shingle_sets = _decode_shingle_sets(tile)
    intersection_sizes = _compute_intersection_sizes(shingle_sets, tile)[
        row_idx, col_idx
    ]
    jaccard = intersection_sizes / (
        shingle_sets.lengths[left] + shingle_sets.lengths[right] - intersection_sizes
    )
    is_similar = jaccard >= forest.threshold
    return left[is_similar], right[is_similar], jaccard[is_similar]


def _is_near_center(forest: LshForest, tile: Tile) -> np.ndarray:
    """Flag members whose Jaccard distance from the center is less than half the threshold distance.

    The center is the set of shingles present in most left members. Jaccard distance (1 - similarity) is a metric.
    """
    shingle_sets = _decode_shingle_sets(tile)
    left_shingles, doc_freq = np.unique(
        shingle_sets.values[: shingle_sets.offsets[len(tile.left)]], return_counts=True
    )
    center = left_shingles[2 * doc_freq > len(tile.left)]
    intersection_sizes = np.add.reduceat(
        np.isin(shingle_sets.values, center), shingle_sets.offsets[:-1], dtype=np.int64
    )
    distance = 1 - intersection_sizes / (
        shingle_sets.lengths + len(center) - intersection_sizes
    )
    return distance < (1 - forest.threshold) / 2 - linking.CLIQUE_MARGIN


def _decode_shingle_sets(tile: Tile) -> RaggedArray:
    encoded = RaggedArray.of_bytes(tile.members["shingles"])
    return RaggedArray(encoded.values.view(np.uint64), encoded.offsets // 8)


def _compute_intersection_sizes(shingle_sets: RaggedArray, tile: Tile) -> np.ndarray:
    """Compute pairwise intersection sizes as products of the member-by-shingle incidence matrix.

    Shingles that occur in only one member are excluded.
    """
    order = np.argsort(shingle_sets.values)
    shingles = shingle_sets.values[order]
    member_idx = counts_to_parent_indices(shingle_sets.lengths)[order]
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    col_idx = np.cumsum(~is_duplicate[is_shared]) - 1
    member_idx = member_idx[is_shared]

    sizes = np.zeros((len(tile.left), len(tile.right)))
    num_columns = int(col_idx[-1]) + 1 if len(col_idx) else 0
    for start in range(0, num_columns, _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(col_idx, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLES_PER_PRODUCT, num_columns - start)),
            np.float32,
        )
        incidence[member_idx[chunk], col_idx[chunk] - start] = 1
        sizes += incidence[tile.left] @ incidence[tile.right].T
    return sizes
