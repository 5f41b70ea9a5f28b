import math
import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from exportlake.llm import components, embedding_dedup, jaccard_join, linking, queries
from exportlake.llm.arrays import RaggedArray
from exportlake.llm.lsh_forest import NO_COLLISION, LshForest
from exportlake.sizing import create_control_df
from exportlake.staging import scratch_folder
from tests.llm.corpora import (
    replace_words,
    brute_force_components,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, measured_work, read_rows


def shingles(text) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_text_clusters(rows) -> list[tuple]:
    shingle_sets = [shingles(row[1]) for row in rows]
    return brute_force_components(
        [row[0] for row in rows],
        lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8,
    )


def make_near_duplicate_texts() -> list[tuple]:
    """Build duplicates, a partially connected near-duplicate cluster, a chain, and pairs at and below the threshold."""
    base_text = generate_text(1, 140)
    chain_words = generate_text(2, 200).split()
    boundary_words = generate_text(3, 54).split()
    return [
        *(
            (
                100 + n,
                replace_words(
                    base_text,
                    *random.Random(n).sample(range(140), 1 + n % 3),
                    mark=f"m{n}",
                ),
            )
            for n in range(60)
        ),
        *(
            (
                200 + n,
                [base_text, base_text.replace(" ", "\n "), base_text.replace("a", "A")][
                    n % 3
                ],
            )
            for n in range(40)
        ),
        *((330 - n, " ".join(chain_words[4 * n : 4 * n + 60])) for n in range(30)),
        *(
            (400 + n, " ".join(boundary_words[:num_words]))
            for n, num_words in enumerate([54, 44])
        ),
        (402, " ".join(boundary_words[11:])),
        *enumerate(["two words", "Two  words", "two", "words two"], 500),
    ]


def test_example_corpus_clusters_match_brute_force(spark, corpus_dir):
    expected = brute_force_text_clusters(
        [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    )
    assert any(degree for _, _, degree in expected)
    result_df = queries.near_duplicate_documents(spark, corpus_dir)
    assert_same_rows(result_df, [(*row, row[0] == row[1]) for row in expected])


def test_clusters_match_brute_force_with_small_tiles_and_edge_case_rows(
    spark, large_plans
):
    rows = [
        *make_near_duplicate_texts(),
        *make_edge_case_rows(),
        (None, replace_words(generate_text(908, 60_000), 59_999)),
    ]
    with patch.object(linking, "ITEMS_PER_BLOCK", 8):
        result_df = jaccard_join.cluster_near_duplicates(documents(spark, rows))
    assert_same_rows(
        result_df, [(*row, row[0] == row[1]) for row in brute_force_text_clusters(rows)]
    )


def test_dense_text_cluster_avoids_pairwise_comparison(spark):
    template = generate_text(5, 120)
    cluster_size = 3000
    rows = [
        (n, replace_words(template, n % 120, mark=f"m{n}")) for n in range(cluster_size)
    ] + [(cluster_size, generate_text(6, 120))]
    with patch.object(linking, "ITEMS_PER_BLOCK", 16), measured_work(spark) as metrics:
        result_df = jaccard_join.cluster_near_duplicates(documents(spark, rows))
    assert_same_rows(
        result_df,
        [(n, 0, cluster_size - 1, n == 0) for n in range(cluster_size)]
        + [(cluster_size, cluster_size, 0, True)],
    )
    assert metrics["shuffled"] < cluster_size * (cluster_size / 16) / 2


def test_finds_similar_pairs_between_distinct_texts(spark):
    min_doc_ids = {
        frozenset(shingles(text)): doc_id
        for doc_id, text in sorted(make_near_duplicate_texts(), reverse=True)
    }
    pairs = combinations(sorted(min_doc_ids, key=min_doc_ids.get), 2)
    expected = [
        (min_doc_ids[a], min_doc_ids[b], jaccard(a, b))
        for a, b in pairs
        if jaccard(a, b) >= 0.8
    ]
    assert (400, 401, 0.8) in expected
    assert_same_rows(
        jaccard_join.find_similar_pairs(documents(spark, make_near_duplicate_texts())),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        *make_edge_case_rows(50),
        (7, replace_words(generate_text(904, 90), 0), "a"),
    ]
    expected = [rows[n] for n in (0, 5, 7, 8, 9, 10, 11)]
    assert_same_rows(
        jaccard_join.drop_near_duplicates(documents(spark, rows)),
        documents(spark, expected),
    )


def test_empty_corpus_returns_no_clusters(spark):
    assert jaccard_join.cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("target", "shortest"), [(0.5, 8), (0.75, 5), (0.95, 2)])
def test_lsh_forest_shortens_prefixes_to_reach_target_recall(target, shortest):
    forest = LshForest(target_recall=target, trees=4)
    num_pairs = 1000
    values = np.random.default_rng(1).integers(
        1 << 63, size=(num_pairs, 50), dtype=np.uint64
    )
    sets = RaggedArray(
        np.concatenate([values[:, :45], values[:, 5:]]).ravel(),
        np.arange(2 * num_pairs + 1) * 45,
    )
    members = pa.record_batch(
        {"signature": [row.tobytes() for row in forest.signatures(sets)]}
    )
    collisions = (
        forest.meeting_trees(
            linking.Tile(
                members, np.arange(num_pairs), num_pairs + np.arange(num_pairs)
            )
        )
        != NO_COLLISION
    )
    assert min(forest.prefix_lengths()) == shortest
    assert collisions.trace() / num_pairs == pytest.approx(
        forest.recall(shortest), abs=0.04
    )
    assert collisions.sum() == collisions.trace()


def test_connected_components_converge_over_multiple_passes(spark):
    path_vertices = random.Random(1).sample(range(1000), 300)
    edges = [
        *zip(path_vertices, path_vertices[1:], strict=False),
        *((2000, 2001 + n) for n in range(100)),
        (-1, -2),
        (-2, -1),
    ]
    with patch.object(components, "EDGES_PER_TASK", 60), scratch_folder(
        spark
    ) as scratch_dir:
        labels = components.label_connected_components(
            create_control_df(spark, edges, "a long, b long"), scratch_dir
        ).collect()
    vertices_by_label = defaultdict(list)
    for vertex, label in labels:
        vertices_by_label[label].append(vertex)
    assert sorted(map(sorted, vertices_by_label.values())) == [
        [-2, -1],
        sorted(path_vertices),
        list(range(2000, 2101)),
    ]


def make_vector_with_similarity(vector: np.ndarray, cosine: float, rng) -> list[float]:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ).tolist()


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_control_df(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


def test_finds_vectors_just_above_threshold_in_large_label_group(spark, tmp_path):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((1500, 24))
    similar_vectors = [
        make_vector_with_similarity(base, 0.9801 if n % 3 else 0.9799, rng)
        for n, base in enumerate(base_vectors)
    ]
    rows = [
        (n, vector, 0)
        for n, vector in enumerate([*base_vectors.tolist(), *similar_vectors])
    ]
    assert embedding_dedup.CollisionSearch().divisions(len(rows))[0] > 1
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet/*.parquet'"
        )
        expected = connection.sql(
            queries.get_reference_sql("near_duplicate_embeddings")
        ).fetchall()
    assert sum(row[1] for row in expected) == 2000
    assert_same_rows(queries.near_duplicate_embeddings(spark, str(tmp_path)), expected)


def test_embedding_dedup_handles_skewed_cells_and_edge_case_vectors(spark, large_plans):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(8)
    valid_rows = [
        *(
            (
                100 + n,
                make_vector_with_similarity(centre, rng.uniform(0.98, 1), rng),
                n % 5 // 4,
            )
            for n in range(150)
        ),
        *((300 + n, centre.tolist(), 0) for n in range(70)),
        *((450 - n, [math.cos(n / 6), math.sin(n / 6)], 0) for n in range(15)),
        *(
            (500, centre.tolist(), 3),
            (500, centre.tolist(), 3),
            (None, (2 * centre).tolist(), 3),
        ),
        *(
            (501, [1e300, 1e300, 0.0], 0),
            (502, [1e-300, 1e-300, -0.0], 0),
            (503, [-1.0, -1.0, 0.0], 0),
        ),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    invalid_rows = [
        *((600 + n, vector, 0) for n, vector in enumerate(2 * invalid_vectors)),
        (1, [1.0], None),
        (2, [1.0], None),
    ]
    unit_vectors = [np.array(row[1]) / math.hypot(*row[1]) for row in valid_rows]

    def is_near_duplicate(a, b):
        return (valid_rows[a][2], len(unit_vectors[a])) == (
            valid_rows[b][2],
            len(unit_vectors[b]),
        ) and unit_vectors[a] @ unit_vectors[b] >= 0.98

    clusters = brute_force_components([row[0] for row in valid_rows], is_near_duplicate)
    expected = [
        (vec_id, degree, cluster_id, vec_id == cluster_id)
        for vec_id, cluster_id, degree in clusters
        + [(r[0], r[0], 0) for r in invalid_rows]
    ]
    search = embedding_dedup.CollisionSearch(vectors_per_cell=8)
    with patch.object(linking, "ITEMS_PER_BLOCK", 16):
        result_df = embedding_dedup.find_near_duplicate_vectors(
            embeddings(spark, valid_rows + invalid_rows), search
        )
    assert_same_rows(result_df, expected)


def test_dense_vector_cluster_avoids_pairwise_comparison(spark):
    rng, cluster_size = np.random.default_rng(4), 3000
    centre = rng.standard_normal(16)
    rows = [
        (n, make_vector_with_similarity(centre, 0.998, rng), 0)
        for n in range(cluster_size)
    ] + [(cluster_size, make_vector_with_similarity(centre, 0.9, rng), 0)]
    with patch.object(linking, "ITEMS_PER_BLOCK", 64), measured_work(spark) as metrics:
        result_df = embedding_dedup.find_near_duplicate_vectors(embeddings(spark, rows))
    assert_same_rows(
        result_df,
        [(n, cluster_size - 1, 0, n == 0) for n in range(cluster_size)]
        + [(cluster_size, 0, cluster_size, True)],
    )
    assert metrics["shuffled"] < cluster_size * (cluster_size / 64)


def test_collision_counts_prune_unrelated_vectors():
    search = embedding_dedup.CollisionSearch()
    row_indices = np.arange(300)
    vectors = embedding_dedup._normalize_vectors(
        pa.array(np.random.default_rng(3).standard_normal((300, 64)).tolist())
    )
    counts = embedding_dedup._count_collisions(
        search, vectors, linking.Tile(None, row_indices, row_indices)
    )
    projected = vectors @ embedding_dedup._generate_random_projections(
        0, 0, 64, search.projections
    )
    assert (
        counts == (abs(projected[:, None] - projected) <= search.reach).sum(axis=2)
    ).all()
    assert np.count_nonzero(counts >= search.least_collisions) < len(row_indices) + 10


def test_empty_embeddings_table_returns_no_clusters(spark):
    assert (
        embedding_dedup.find_near_duplicate_vectors(embeddings(spark, [])).collect()
        == []
    )
