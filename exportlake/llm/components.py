"""Distributed connected components using graph contraction."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from exportlake.llm.workers import prepare_workers
from exportlake.operators import joins
from exportlake.staging import stage

EDGES_PER_TASK = 500_000


def label_connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Assign each `vertex` in `edges` (two long columns) a `label` that uniquely identifies its component.

    Each iteration hash-partitions the edges on both endpoints to avoid skew from high-degree vertices, and each
    task finds its local components. Every vertex is then relabelled to the lowest-hash vertex that any task
    connected it to. Vertex hashes are reseeded each iteration, so the expected number of iterations is
    logarithmic regardless of graph topology. The result is backed by tables in `scratch_dir`.
    """
    prepare_workers(edges.sparkSession)
    edges = edges.toDF("one", "other")
    label_mappings = []
    for iteration in count():
        edges = stage(edges.filter("one != other").distinct(), scratch_dir)
        num_tasks = -(-edges.count() // EDGES_PER_TASK)
        label_mappings.append(
            stage(
                _compute_label_mapping(edges, max(num_tasks, 1), iteration), scratch_dir
            )
        )
        if num_tasks <= 1:
            break
        for endpoint, other_endpoint in (("one", "other"), ("other", "one")):
            relabelled = joins.lookup_join(
                edges, label_mappings[-1].toDF(endpoint, "label"), [endpoint]
            )
            edges = relabelled.select(col("label").alias(endpoint), other_endpoint)

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = joins.lookup_join(
            mapping, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = stage(
            resolved.select("vertex", coalesce("final", "label").alias("label")),
            scratch_dir,
        )
    return labels


def find_component_roots(
    num_vertices: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the lowest vertex index in each vertex's component, given the edges `(one[i], other[i])`."""
    roots = np.arange(num_vertices)
    while len(one):
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        roots_differ = roots[one] != roots[other]
        one = roots[one[roots_differ]]
        other = roots[other[roots_differ]]
    return roots


def _compute_label_mapping(
    edges: DataFrame, num_tasks: int, iteration: int
) -> DataFrame:
    hash_cols = {
        f"{endpoint}_lot": xxhash64(lit(iteration), endpoint)
        for endpoint in ("one", "other")
    }
    return (
        edges.withColumns(
            hash_cols | {"task": pmod(xxhash64("one", "other"), lit(num_tasks))}
        )
        .groupBy("task")
        .applyInArrow(_label_local_components, "vertex long, label long, lot long")
        .groupBy("vertex")
        .agg(min_by("label", "lot").alias("label"))
    )


def _label_local_components(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["one"].to_numpy(), edges["other"].to_numpy()])
    endpoint_hashes = np.concatenate(
        [edges["one_lot"].to_numpy(), edges["other_lot"].to_numpy()]
    )
    # XXH64 is bijective on longs, so each hash uniquely identifies its vertex.
    hashes, first_indices, vertex_indices = np.unique(
        endpoint_hashes, return_index=True, return_inverse=True
    )
    roots = find_component_roots(len(hashes), *vertex_indices.reshape(2, -1))
    return pa.table(
        {
            "vertex": endpoints[first_indices],
            "label": endpoints[first_indices][roots],
            "lot": hashes[roots],
        }
    )
