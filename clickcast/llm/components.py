"""Connected components of an edge DataFrame, computed by iterative graph contraction."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, pmod, xxhash64

from clickcast.distributed.workspace import ScratchDir
from clickcast.llm.arrays import mix64
from clickcast.llm.frames import attach, settle

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, scratch: ScratchDir, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each node in the edges ``(a, b)``, with one root per component.

    Node ids are longs, and self-loops are ignored. Edges are hash-partitioned evenly regardless of node degree. Each
    task finds the components of its own edges, each node takes the lowest-ranked root assigned by any task, and the
    remaining edges between roots are processed recursively. Roots are ranked by hash, so even a long path shrinks by
    a constant factor per iteration.
    """
    edges = settle(edges.filter("a != b"), "edges", scratch)
    num_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    local_roots = (
        edges.withColumn("task", pmod(xxhash64("a", "b"), lit(num_tasks)))
        .groupBy("task")
        .applyInArrow(_merge_components, "node long, root long, rank long")
    )
    if num_tasks == 1:
        return local_roots.select("node", "root")
    roots = settle(
        local_roots.groupBy("node").agg(min_by("root", "rank").alias("root")),
        "roots",
        scratch,
    )
    root_edges = edges
    for endpoint in ("a", "b"):
        root_edges = attach(
            root_edges, roots.toDF(endpoint, f"root_of_{endpoint}"), [endpoint], "a, b"
        )
    root_cols = ("root_of_a", "root_of_b")
    root_edges = root_edges.select(
        least(*root_cols).alias("a"), greatest(*root_cols).alias("b")
    ).distinct()
    parent_roots = connected_components(root_edges, scratch, edges_per_task).toDF(
        "root", "higher"
    )
    return attach(roots, parent_roots, ["root"], "node").select(
        "node", coalesce("higher", "root").alias("root")
    )


def find_local_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent_roots := roots[roots], roots):
            roots = parent_roots
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _merge_components(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks, first_indices, local_ids = np.unique(
        mix64(endpoints.view(np.uint64)).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    roots = find_local_roots(
        local_ids[: len(edges)], local_ids[len(edges) :], len(ranks)
    )
    return pa.table(
        {
            "node": endpoints[first_indices],
            "root": endpoints[first_indices[roots]],
            "rank": ranks[roots],
        }
    )
